"""Word-level suffix automaton (Blumer et al., 1985) that matches any contiguous word sequence in a set of passages."""

import pickle
import zlib
from typing import NamedTuple

import numpy as np

from cardwarden.llm.texts import TokenizedTexts

START_STATE = 0
NO_STATE = -1

# Sentinel symbols for passage boundaries and out-of-vocabulary words. They are distinct, so neither ever matches.
SEPARATOR_ID = -1
UNKNOWN_ID = -2


class SuffixAutomaton(NamedTuple):
    """Suffix automaton storing each state's transitions by symbol (``moves``), suffix link and longest match length.

    It has at most two states and three transitions per input word.
    """

    symbols: dict[str, int]
    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]

    @classmethod
    def of(cls, passages: TokenizedTexts) -> "SuffixAutomaton":
        """Build the automaton word by word, in linear time."""
        transitions = [{}]
        links = [NO_STATE]
        lengths = [0]
        last = START_STATE

        def add_state(state_transitions: dict[int, int], link: int, length: int) -> int:
            transitions.append(state_transitions)
            links.append(link)
            lengths.append(length)
            return len(transitions) - 1

        for symbol in np.insert(
            passages.ids, passages.offsets[1:], SEPARATOR_ID
        ).tolist():
            state = last
            last = add_state({}, START_STATE, lengths[last] + 1)
            while state != NO_STATE and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = links[state]
            if state == NO_STATE:
                continue
            links[last] = target = transitions[state][symbol]
            if lengths[target] > lengths[state] + 1:
                links[last] = links[target] = add_state(
                    transitions[target].copy(), links[target], lengths[state] + 1
                )
                while state != NO_STATE and transitions[state][symbol] == target:
                    transitions[state][symbol] = links[last]
                    state = links[state]
        return cls(
            {
                word: symbol
                for symbol, word in enumerate(passages.vocabulary.to_pylist())
            },
            transitions,
            links,
            lengths,
        )

    @classmethod
    def unpack(cls, serialized: bytes) -> "SuffixAutomaton":
        """Deserialize the output of ``pack``. Unpickling can execute code, so only pass bytes from this application."""
        return cls(*pickle.loads(zlib.decompress(serialized)))

    def pack(self) -> bytes:
        """Serialize the automaton to compressed bytes that can be sent to other tasks."""
        return zlib.compress(pickle.dumps(tuple(self)), level=1)

    def matching_statistics(self, words: TokenizedTexts) -> np.ndarray:
        """Return the length of the longest match ending at each word, treating ``words`` as a single stream."""
        symbols = np.array(
            [
                self.symbols.get(word, UNKNOWN_ID)
                for word in words.vocabulary.to_pylist()
            ],
            np.int64,
        )
        _, transitions, links, lengths = self
        state, length, match_lengths = START_STATE, 0, []
        for symbol in symbols[words.ids].tolist():
            while (
                target := transitions[state].get(symbol)
            ) is None and state != START_STATE:
                state = links[state]
                length = lengths[state]
            if target is not None:
                state, length = target, length + 1
            match_lengths.append(length)
        return np.array(match_lengths, np.int64)
