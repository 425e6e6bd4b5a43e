"""Test all text operators and stages on nulls, blank and huge texts, duplicates, empty input and column conflicts."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from cardwarden.llm.language_id import identify_language, learn_language_profiles
from cardwarden.llm.mixing import sample_to_targets, with_tokens_and_topic
from cardwarden.llm.near_dedup import near_duplicate_groups
from cardwarden.llm.piece_encoding import decode, encode
from cardwarden.llm.piece_model import PieceModel
from cardwarden.llm.pii import redact_personal_data
from cardwarden.llm.quality_classifier import score_quality, train_quality_model
from cardwarden.llm.quality_rules import apply_quality_rules, train_ngram_regression
from cardwarden.llm.raking import TemperedShares
from cardwarden.llm.substring_dedup import remove_repeated_passages
from cardwarden.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import documents, make_prose

NULL_TEXT, EMPTY, BLANK, HUGE, REPEATED, TWIN = range(1, 7)
HUGE_WORD_COUNT = 200_000
HUGE_TEXT = f"{make_prose('huge', HUGE_WORD_COUNT)} last@example.org"
ROWS = [
    (NULL_TEXT, None, None, None, None),
    (EMPTY, "", "north", "a", 0),
    (BLANK, " \n\t\r", "north", None, 4),
    (HUGE, HUGE_TEXT, "north", "a", len(HUGE_TEXT)),
    *[(REPEATED, make_prose("twice"), None, "b", 1)] * 2,
    (TWIN, make_prose("twice"), "north", "b", 1),
    (None, make_prose("no id", lang="south"), "south", "b", 1),
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """score probability kept n_words n_tokens topic lang_pred label value fields row cell rate repeats found bits
word_no row_key pii_spans token_ids text_hash owner partner component_id n_shingles is_copy _salt""".split()


def with_model(train, apply, docs):
    return apply(
        docs,
        train(
            docs,
            docs.selectExpr("doc_id", "nullif(doc_id % 3, 2) AS label"),
            max_rows=4,
        ),
    )


def round_trip(docs):
    model = PieceModel.load()
    return decode(encode(docs, model), model)


def mixed(docs):
    return sample_to_targets(
        with_tokens_and_topic(docs),
        dict.fromkeys(["source", "lang", "topic"], TemperedShares(1)),
        0.5,
    )


OPERATORS = {
    "quality": partial(with_model, train_quality_model, score_quality),
    "toxicity": partial(
        with_model, partial(train_toxicity_model, dimensions=2), score_toxicity
    ),
    "rules": partial(with_model, train_ngram_regression, apply_quality_rules),
    "language": lambda docs: identify_language(docs, learn_language_profiles(docs)),
    "passages": remove_repeated_passages,
    "mixing": mixed,
    "pii": redact_personal_data,
    "near_copies": near_duplicate_groups,
    "pieces": round_trip,
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def outcomes(spark, small_extract):
    """Run all operators and stages concurrently on edge-case rows and on empty input, and yield their futures."""

    def run(name, rows):
        docs = documents(spark, rows).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
        )
        return (
            OPERATORS[name](docs)
            if name in OPERATORS
            else STAGES[name](spark, docs, small_extract)
        ).collect()

    pool = ThreadPoolExecutor(4)
    yield {
        (name, bool(rows)): pool.submit(run, name, rows)
        for name in OPERATORS | STAGES
        for rows in (ROWS, [])
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(outcomes):
    return lambda name: {row.doc_id: row for row in outcomes[name, True].result()}


@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_empty_input_returns_no_rows(outcomes, name):
    assert outcomes[name, False].result() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_returns_identical_results_for_duplicates(
    outcomes, name
):
    rows = outcomes[name, True].result()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row[0]) for row in ROWS
    )
    first, second = (row for row in rows if row.doc_id == REPEATED)
    assert first == second and len(set(first.__fields__)) == len(first)


@pytest.mark.parametrize(
    ("name", "replaced"),
    [
        ("quality", {"score"}),
        ("toxicity", {"score"}),
        ("rules", {"probability", "kept", "n_words"}),
        ("language", {"score", "lang_pred"}),
        ("passages", {"n_words"}),
        ("mixing", {"probability", "kept", "n_tokens", "topic"}),
        ("pii", {"pii_spans"}),
    ],
)
def test_operators_overwrite_only_their_output_columns(result, name, replaced):
    assert {
        column for column in CONFLICTING_COLUMNS if result(name)[TWIN][column] != "mine"
    } == replaced


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_pass_through_all_columns_unchanged(outcomes, name):
    rows = outcomes[name, True].result()
    assert rows and all(
        row.__fields__
        == ["doc_id", "text", "lang", "source", "n_chars", *CONFLICTING_COLUMNS]
        for row in rows
    )
    assert {row[:5] for row in rows if row.doc_id != HUGE} <= set(ROWS)
    assert {value for row in rows for value in row[5:]} == {"mine"}


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_null_and_empty_text_have_same_score(result, name):
    rows = result(name)
    assert rows[NULL_TEXT].score == rows[EMPTY].score and all(
        0 <= row.score <= 1 for row in rows.values()
    )


@pytest.mark.parametrize("doc_id", [NULL_TEXT, EMPTY, BLANK])
def test_handles_null_empty_and_blank_text(result, doc_id):
    assert result("rules")[doc_id].base_failed and not result("rules")[doc_id].kept
    assert (result("language")[doc_id].lang_pred, result("language")[doc_id].score) == (
        "und",
        0,
    )
    assert (
        result("passages")[doc_id].n_words,
        result("passages")[doc_id].removed_spans,
    ) == (0, [])
    assert (result("mixing")[doc_id].n_tokens, result("mixing")[doc_id].topic) == (
        0,
        None,
    )
    assert (result("pii")[doc_id].text, result("pii")[doc_id].pii_spans) == (
        ROWS[doc_id - 1][1],
        [],
    )
    assert result("near_copies")[doc_id] == (doc_id, 0, doc_id, True)


def test_huge_text_is_not_truncated(result):
    assert (
        result("rules")[HUGE].n_words
        == result("passages")[HUGE].n_words
        == HUGE_WORD_COUNT + 1
    )
    assert result("mixing")[HUGE].n_tokens == HUGE_WORD_COUNT + 1
    assert result("near_copies")[HUGE].n_shingles > 0.99 * HUGE_WORD_COUNT
    redacted = result("pii_redaction")[HUGE]
    assert redacted.text.endswith(". <EMAIL>") and redacted.n_chars == len(
        redacted.text
    )


def test_all_texts_round_trip_through_tokenizer(result):
    assert {doc_id: row.text for doc_id, row in result("pieces").items()} == {
        row[0]: row[1] or "" for row in ROWS
    }


def test_dedup_keeps_lowest_id_and_passes_through_null_ids(result):
    assert [
        result("passages")[doc_id].n_removed for doc_id in (REPEATED, TWIN, None)
    ] == [0, 80, 0]
    assert [result("near_copies")[doc_id][2:] for doc_id in (TWIN, None)] == [
        (REPEATED, False),
        (None, True),
    ]
    assert set(result("minhash_near_dedup")) == {row[0] for row in ROWS} - {TWIN}
