"""End-to-end tests for the built-in corpus jobs and the pipeline on a full test corpus."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from cardwarden.llm import queries
from cardwarden.llm.piece_encoding import decode
from cardwarden.llm.piece_model import PieceModel
from tests.llm import brute_force
from tests.support.brute_force import table
from tests.support.frames import to_multiset

JOBS = """near_copy_groups repeated_passages token_ids embedding_groups toxicity_scores personal_data quality_scores
quality_rule_verdicts languages source_mix""".split()


@pytest.fixture(scope="module")
def result(spark, medium_extract):
    """Yield a function that returns a job's rows by name. Jobs run concurrently because small jobs mostly wait."""

    def run_and_decode_pipeline(*args):
        return decode(corpus_pipeline.run(*args), PieceModel.load())

    jobs = {"pipeline": run_and_decode_pipeline} | {
        name: getattr(queries, name) for name in JOBS
    }
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(lambda job: job(spark, medium_extract).collect(), job)
        for name, job in jobs.items()
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def column(medium_extract):
    """Return a function that reads a table column into a dict keyed by row ID."""
    return lambda name, field: {
        next(iter(row.values())): row[field] for row in table(medium_extract, name)
    }


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("name", "truth", "prediction", "fold", "least"),
    [
        ("quality_scores", ("labels", "quality"), "predicted", (4, 2), 0.98),
        ("toxicity_scores", ("labels", "toxic"), "predicted", (5, 0), 0.95),
        ("languages", ("documents", "lang"), "lang_pred", (4, 2), 0.98),
    ],
)
def test_held_out_accuracy(result, column, name, truth, prediction, fold, least):
    rows, labels = result(name), column(*truth)
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]
        for doc_id in column("documents", "text")
    }
    assert to_multiset(row[:2] for row in rows) == to_multiset(held_out.items())
    assert (
        np.mean(
            [
                r[prediction] == labels[r.doc_id]
                for r in rows
                if r.held_out and r.doc_id in labels
            ]
        )
        >= least
    )


def test_quality_rules_match_brute_force_counts_and_quality_labels(result, column):
    rows = result("quality_rule_verdicts")
    texts = column("documents", "text")
    labels = column("labels", "quality")
    assert {row[0]: row[1:6] for row in rows} == {
        doc_id: brute_force.count_surface_features(text)
        for doc_id, text in texts.items()
    }
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in rows
                if row.doc_id in labels and not row.base_failed
            ]
        )
        > 0.98
    )


def test_near_duplicate_groups_match_brute_force(result, column):
    assert to_multiset(result("near_copy_groups")) == to_multiset(
        brute_force.near_copy_groups(column("documents", "text"), 3, 0.85)
    )


def test_embedding_groups_match_reference_sql(result, medium_extract):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM read_parquet('{medium_extract}/embeddings.parquet')"
        )
        expected = connection.sql(queries.read_sql_file("embedding_groups")).fetchall()
    assert to_multiset(result("embedding_groups")) == to_multiset(expected)


def test_repeated_passages_match_brute_force(result, column):
    remaining_words = brute_force.words_left(column("documents", "text"), 50)
    expected = [
        (doc_id, len(words), digest(" ".join(words)))
        for doc_id, words in remaining_words.items()
    ]
    assert to_multiset(
        (r.doc_id, r.n_words - r.n_removed, r.kept_sha256)
        for r in result("repeated_passages")
    ) == to_multiset(expected)


def test_pii_job_finds_all_formatted_spans_and_additional_identifiers(result, column):
    rows = result("personal_data")
    texts = column("documents", "text")
    assert len(rows) == len(texts) and any("identifier" in row.spans for row in rows)
    for row in rows:
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.formatted_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == digest(",".join(expected)) and set(expected) <= set(
            row.spans.split(",")
        )
        assert list(row[1:5]) == [
            "".join(expected).count(f"{kind}:")
            for kind in ("email", "ip", "card", "phone")
        ]


def test_all_documents_round_trip_through_tokenizer(result, column):
    assert sorted(
        row.doc_id for row in result("token_ids") if row.round_trip
    ) == sorted(column("documents", "text"))


def test_source_mix_meets_token_budget_in_expectation(result, column):
    total_tokens = sum(
        len(brute_force.split_words(text))
        for text in column("documents", "text").values()
    )
    assert sum(
        row.n_tokens * row.probability for row in result("source_mix")
    ) == pytest.approx(0.7 * total_tokens)


def test_pipeline_applies_every_stage(result, column):
    texts = column("documents", "text")
    high_quality = {
        row.doc_id: texts[row.doc_id]
        for row in result("quality_scores")
        if row.predicted
    }
    deduped_ids = {
        doc_id
        for doc_id, *_, kept in brute_force.near_copy_groups(high_quality, 5, 0.8)
        if kept
    }
    output = {row.doc_id: row.text for row in result("pipeline")}
    assert set(output) < deduped_ids < set(high_quality) < set(texts) and len(
        output
    ) > 0.6 * len(deduped_ids)
    assert not any(map(brute_force.formatted_spans, output.values()))
    assert any("<EMAIL>" in text for text in output.values())
    assert all(
        text == texts[doc_id] for doc_id, text in output.items() if "<" not in text
    )
