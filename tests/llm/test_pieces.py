"""Test encoding against the reference SentencePiece library, and decoding by round trip."""

import os
import re
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cardwarden.llm.piece_encoding import decode, encode
from cardwarden.llm.piece_lattice import build_piece_table, segment
from cardwarden.llm.piece_model import DEFAULT_MODEL, PieceModel
from cardwarden.llm.piece_words import WordCutter
from tests.llm.corpus import SYLLABLES, collect_by_id, documents, make_prose
from tests.support.frames import create_df, get_physical_plan

TEXTS = [
    "The unhappiest readers misunderstood internationalization, didn't they?",
    "  two spaces,\ttab\r\nand a trailing one ",
    "<s> </s> <unk> <0x0A>",
    "def f(x):\n" + " " * 37 + "return x**2 ==== 1024.5",
    "naïve ﬁ 漢字かな 🜚🏦 \x00 ‍",
    "a" * 7 + " " + "a" * 200 + " " + "ab" * 700 + "-" * 500,
    *(make_prose(seed, lang=lang) for lang in SYLLABLES for seed in range(4)),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def package():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.mark.parametrize("lexicon_words", [0, 100_000])
def test_token_ids_match_sentencepiece_regardless_of_lexicon_size(
    spark, model, package, lexicon_words
):
    texts = dict(enumerate(TEXTS))
    rows = decode(
        encode(documents(spark, texts), model, lexicon_words), model
    ).collect()
    assert {row.doc_id: row.token_ids for row in rows} == dict(
        enumerate(package.encode(TEXTS))
    )
    assert {row.doc_id: row.text for row in rows} == texts


def test_viterbi_matches_merge_order_without_udfs_or_edge_shuffle(spark, model):
    rng, pieces = Random(0), list(model.ids)
    words = {"".join(rng.choices(pieces, k=3)) for _ in range(3000)} | {
        " " * count for count in range(1, 40)
    }
    words_df = create_df(
        spark, "word string", [(word,) for word in [*words, "a🜚b"]]
    ).repartition("word")
    segmented_df = segment(words_df, ["word"], build_piece_table(spark, model), model)
    plan = get_physical_plan(segmented_df)
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow", plan
    )
    assert dict(segmented_df.collect()) == {
        word: model.encode_word(word) for word in [*words, "a🜚b"]
    }


def test_pretokenization_preserves_token_ids(model, package):
    rng = Random(1)
    pieces = [*model.ids][:3000] + [*model.ids][::9] + ["\0", "\n", " ", "🜚"] * 100
    texts = ["".join(rng.choices(pieces, k=rng.randrange(20))) for _ in range(3000)]
    words, offsets = WordCutter.of(model).split(pa.array(texts))
    token_ids = [model.encode_word(word) for word in words.to_pylist()]
    assert [
        sum(token_ids[start:end], []) for start, end in pairwise(offsets)
    ] == package.encode(texts)


def test_literal_space_marker_round_trips_via_byte_fallback(model, package):
    assert package.decode(model.encode_word(" a▁b")) == "a▁b"


def test_decode_skips_special_unknown_and_null_ids(spark, model, package):
    rows = [
        (1, None),
        (2, [1, *package.encode("Hi there"), None, -5, 10**6, 2]),
        (3, [model.byte_ids[0xE2]]),
    ]
    decoded_df = decode(
        create_df(spark, "doc_id long, token_ids array<int>", rows), model
    )
    assert collect_by_id(decoded_df, "text") == {1: "", 2: "Hi there", 3: "�"}
