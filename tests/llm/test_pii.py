"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm.pii import BootstrapSettings, learn_patterns, redact_personal_data
from cardwarden.llm.pii_formats import find_formatted_spans
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, make_prose
from tests.support.frames import values

FRAGMENTS = [
    "4111",
    "1111",
    "1",
    "0",
    "255",
    "256",
    ".",
    ".",
    " ",
    "-",
    "+",
    "(",
    "@",
    "a",
    "a.b",
    "é",
    "🏦",
    "٣",
    "\n",
]

# Phone numbers seed the "reach me" pattern, whose other matches seed "badge". Only "badge" detects the last identifier.
CHAINED_PII_TEXTS = [
    f"reach me +1 (000) 555-01{i:02} today{'s' * i}" for i in range(20)
]
CHAINED_PII_TEXTS += [f"reach me QX-00{i}-Z" for i in range(5)] + [
    f"badge QX-00{i}-Z" for i in range(5)
]
CHAINED_PII_TEXTS += ["Her badge: 77ZZ1234!"]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*FRAGMENTS, "4111 1111 1111 1111", "1.2.3.4", "+1 000 555 0100"]
        ),
        max_size=20,
    )
)
def test_formatted_spans_match_brute_force(fragments):
    assert find_formatted_spans("".join(fragments)) == brute_force.formatted_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("🏦 a@b.c_d@e.f@g.h", [("email", 2, 7), ("email", 7, 13)]),
        ("256.1.1.1.1 0255.0.0.1", [("ip", 12, 22)]),
        (
            "4111-1111-1111-1111, 4111 1111 1111 1112, 9 4111111111111111",
            [("card", 0, 19)],
        ),
        (
            "+192.168.100.200@example.org",
            [("email", 0, 28), ("phone", 0, 16), ("ip", 1, 16)],
        ),
    ],
)
def test_invalid_matches_are_not_retried_and_pii_types_may_overlap(text, spans):
    assert find_formatted_spans(text) == spans


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    assert not any(
        find_formatted_spans(fragment * 200_000)
        for fragment in ("a", "1", "1 ", "+1", "a@", " @a.b", "999.")
    )
    assert time.process_time() - start_time < 10


def test_bootstrapped_patterns_detect_identifiers_in_unknown_formats(
    spark, at_both_sizes
):
    distractors = [f"the model XR{i}000 is out" for i in range(5)] + [
        "mail the x@example.org"
    ]
    distractors += [f"{make_prose(n, 1)} the {n}@example.org" for n in range(9)] + [
        "the way " * 500,
        "see the ISO8601 form",
    ]
    texts = dict(enumerate(CHAINED_PII_TEXTS + distractors))
    redacted = collect_by_id(
        redact_personal_data(
            documents(spark, texts), BootstrapSettings(min_confidence=0.5)
        ),
        "text",
    )
    assert redacted[0] == "reach me <PHONE> today"
    assert redacted[20] == "reach me <IDENTIFIER>"
    assert redacted[30] == "Her badge: <IDENTIFIER>!"
    assert all(
        redacted[doc_id] == text
        for doc_id, text in texts.items()
        if text in distractors and "@" not in text
    )


def test_each_bootstrap_iteration_expands_patterns_by_one_hop(spark):
    docs = documents(spark, dict(enumerate(CHAINED_PII_TEXTS)))
    one_hop_df, two_hop_df = (
        learn_patterns(docs, BootstrapSettings(min_confidence=0.5, iterations=n))
        for n in (1, 2)
    )
    assert values(one_hop_df, "pattern") == ["me _", "reach me _"]
    assert values(two_hop_df, "pattern") == ["badge _", "me _", "reach me _"]


def test_redaction_accepts_custom_seeds_and_uses_one_placeholder_for_overlapping_spans(
    spark,
):
    texts = {
        1: 'token = "0123abcd4567"; PASSWORD=made4test',
        2: "case AB12345 +192.168.100.200@example.org end",
    }
    redacted_df = redact_personal_data(
        documents(spark, texts), BootstrapSettings(seed_values=("AB12345",))
    )
    expected = {
        1: 'token = "<IDENTIFIER>"; PASSWORD=<IDENTIFIER>',
        2: "case <IDENTIFIER> <EMAIL> end",
    }
    assert collect_by_id(redacted_df, "text") == expected
    assert [span.kind for span in collect_by_id(redacted_df, "pii_spans")[2]] == [
        "identifier",
        "email",
        "phone",
        "ip",
    ]
