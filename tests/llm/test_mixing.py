"""Tests for raking to marginal targets and sampling with the resulting probabilities."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardwarden.llm.mixing import sample_to_targets, with_tokens_and_topic
from cardwarden.llm.raking import FixedShares, TemperedShares, rake, allocate_budget
from tests.llm.corpus import collect_by_id, documents
from tests.support.frames import to_multiset, values


@pytest.fixture
def skewed(spark):
    """Create a skewed corpus where half of the documents come from one source, mostly in one language."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 2 = 0 THEN 'web' WHEN id % 4 = 1 THEN 'books' END AS source",
        "IF(id % 2 = 0 AND id % 5 > 0 OR id % 3 = 0, 'north', 'south') AS lang",
        "id % 7 % 2 AS topic",
        "10 + id % 11 AS n_tokens",
    )


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(skewed):
    expected = {
        "source": {"web": 0.3, "books": 0.5, None: 0.2},
        "lang": {"north": 0.5, "south": 0.5},
    }
    expected["topic"] = {0: 0.6, 1: 0.4}
    targets = {
        "source": FixedShares(expected["source"]),
        "lang": TemperedShares(0),
        "topic": FixedShares({0: 3, 1: 2, 9: 1}),
    }
    mixed_df = sample_to_targets(skewed, targets, token_share=0.4)
    token_budget = 0.4 * skewed.agg(F.sum("n_tokens")).first()[0]
    for column, shares in expected.items():
        for weight, tolerance in (("probability", 1e-6), ("int(kept)", 0.015)):
            shares_df = mixed_df.groupBy(column).agg(
                expr(f"sum(n_tokens * {weight})") / token_budget
            )
            assert dict(shares_df.collect()) == pytest.approx(shares, abs=tolerance)


def test_sample_depends_on_seed_but_not_partitioning(skewed):
    def sample_ids(docs, seed):
        return values(
            sample_to_targets(
                docs, {"source": FixedShares({"books": 1})}, 0.01, seed
            ).where("kept"),
            "doc_id",
        )

    baseline_ids = sample_ids(skewed, 0)
    assert baseline_ids == sample_ids(skewed.repartition(5), 0) != sample_ids(skewed, 1)
    assert {doc_id % 4 for doc_id in baseline_ids} == {1}


def test_distributed_raking_matches_in_memory_raking(skewed):
    targets = {
        "source": FixedShares({"web": 2, "books": 9, None: 1}),
        "lang": TemperedShares(0.8),
    }
    in_memory_df, distributed_df = (
        sample_to_targets(skewed, targets, 0.6, tolerance=0.01, cells_in_memory=n)
        for n in (6, 5)
    )
    assert to_multiset(distributed_df) == to_multiset(in_memory_df)


def test_allocate_budget_caps_small_sources_and_redistributes_remainder():
    assert allocate_budget(
        100, np.array([1.0, 1, 2, 0]), np.array([4.0, 30, 500, 500])
    ).tolist() == [4, 30, 66, 0]


def test_first_target_takes_precedence_on_conflict():
    cell_groups = np.array([0, 1])
    margins = [(cell_groups, np.array([90.0, 10])), (cell_groups, np.array([10.0, 90]))]
    assert rake(np.array([100.0, 100]), margins, 1e-9) == pytest.approx([0.9, 0.1])


def test_texts_with_same_keyword_share_topic(spark):
    texts = {
        1: "a Glacier is a glacier of water",
        2: "glacier after glacier melts",
        3: "only tiny bits",
    }
    annotated_df = with_tokens_and_topic(documents(spark, texts), topics=1000)
    topics = collect_by_id(annotated_df, "topic")
    assert topics[1] == topics[2] is not None and topics[3] is None
    assert collect_by_id(annotated_df, "n_tokens") == {1: 7, 2: 4, 3: 3}
