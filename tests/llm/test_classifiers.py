"""Tests for the trained classifiers, evaluated by accuracy on held-out documents."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardwarden.llm.additive_model import fit_additive_model
from cardwarden.llm.arrays import sigmoid
from cardwarden.llm.language_id import identify_language, learn_language_profiles
from cardwarden.llm.quality_classifier import score_quality, train_quality_model
from cardwarden.llm.quality_rules import (
    apply_quality_rules,
    fit_platt_scaling,
    train_ngram_regression,
)
from cardwarden.llm.surface import surface_counts
from cardwarden.llm.texts import TokenizedTexts
from cardwarden.llm.toxicity import score_toxicity, train_toxicity_model
from cardwarden.llm.training import draw_sample
from tests.llm import brute_force
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    make_junk,
    labels,
    make_prose,
    words,
)
from tests.support.frames import get_physical_plan

QUALITY_TEXTS = {
    doc_id: make_prose(doc_id) if doc_id % 5 else make_junk(doc_id)
    for doc_id in range(400)
}
QUALITY_LABELS = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)]

# Synthetic insults, plus misspelled variants that are held out from training.
INSULTS = ["blagwit", "grumpkin", "zibbazab"]
MISSPELLINGS = ["blagwitt", "GRUMPK1N!", "zibbazabz"]


def make_toxic_text(seed, insults):
    rng, tokens = Random(seed), words(seed, 80)
    for _ in range(2):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = documents(spark, QUALITY_TEXTS)
    labels_df = labels(spark, QUALITY_LABELS)
    sample = draw_sample(docs, labels_df, col("text"), max_rows=40)
    assert sample.labels.tolist().count(0) == sample.labels.tolist().count(1) == 20
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.8)
    assert (
        sample.values
        == draw_sample(docs.repartition(7), labels_df, col("text"), max_rows=40).values
    )
    size_limited = draw_sample(
        docs, labels_df, col("text"), max_rows=400, max_bytes=9000
    ).values.to_pylist()
    assert 7000 < sum(map(len, size_limited)) <= 9000 and set(size_limited) <= set(
        QUALITY_TEXTS.values()
    )


def test_sample_ignores_invalid_conflicting_and_unmatched_labels(spark):
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in (1, 2, 3, 4, 4, None)])
    labels_df = labels(
        spark, [(1, None), (2, 7), (3, 0), (3, 1), (4, 1), (4, 1), (5, 0), (None, 0)]
    )
    assert draw_sample(
        docs, labels_df, col("text"), max_rows=10
    ).values.to_pylist() == ["4"]


def test_additive_model_requires_interaction_term_to_learn_xor():
    features = dict(zip("abc", np.random.default_rng(0).random((3, 4000))))
    y_true = (features["a"] > 0.5) ^ (features["c"] > 0.5)
    x_train = {name: values[:3000] for name, values in features.items()}
    baseline, pairwise_model = (
        fit_additive_model(x_train, y_true[:3000], np.ones(3000), 0.0, 40, n_pairs)
        for n_pairs in (0, 1)
    )
    assert list(pairwise_model.terms[-1].edges) == ["a", "c"]
    assert (
        np.mean((baseline.probabilities(features) > 0.5)[3000:] == y_true[3000:]) < 0.6
    )
    assert (
        np.mean((pairwise_model.probabilities(features) > 0.5)[3000:] == y_true[3000:])
        > 0.95
    )


def test_quality_model_classifies_unseen_documents_without_shuffle(spark):
    docs = documents(spark, QUALITY_TEXTS)
    scored_df = score_quality(
        docs, train_quality_model(docs, labels(spark, QUALITY_LABELS))
    )
    assert all(
        (score >= 0.7) == (doc_id % 5 > 0)
        for doc_id, score in collect_by_id(scored_df, "score").items()
    )
    plan = get_physical_plan(scored_df.where("score >= 0.7"))
    assert plan.count("ArrowEvalPython") == 1 and plan.count(
        "Exchange"
    ) == get_physical_plan(docs).count("Exchange")


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, {1: make_prose(1), 2: None})
    empty_labels = labels(spark, [])
    assert collect_by_id(
        score_quality(docs, train_quality_model(docs, empty_labels)), "score"
    ) == {1: 0.5, 2: 0.5}
    assert collect_by_id(
        score_toxicity(docs, train_toxicity_model(docs, empty_labels)), "score"
    ) == {1: 0.5, 2: 0.5}


def test_toxicity_model_detects_unseen_misspellings_from_subwords(spark):
    texts = {
        n: (
            make_prose(n)
            if n % 5
            else make_toxic_text(n, INSULTS if n < 300 else MISSPELLINGS)
        )
        for n in range(400)
    }
    docs = documents(spark, texts)
    model = train_toxicity_model(
        docs, labels(spark, [(doc_id, 1 - label) for doc_id, label in QUALITY_LABELS])
    )
    scores = collect_by_id(score_toxicity(docs, model), "score")
    assert [doc_id for doc_id in range(300, 400) if scores[doc_id] >= 0.5] == list(
        range(300, 400, 5)
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("ab é🏦#|\n\n\r\t\x0b\x1c\xa0 ", max_size=60), min_size=1, max_size=5
    )
)
def test_surface_counts_match_brute_force(texts):
    counts = surface_counts(pa.array(texts), TokenizedTexts(pa.array(texts)))
    assert list(zip(*counts.values())) == [
        brute_force.count_surface_features(text) for text in texts
    ]


def test_quality_rule_thresholds_are_inclusive(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([f"w{i}" for i in range(n_distinct)] + ["again"] * n_repeated)

    docs = documents(
        spark,
        {
            1: make_text(49, 0),
            2: make_text(50, 0),
            3: make_text(30, 30),
            4: make_text(30, 31),
        },
    )
    result_df = apply_quality_rules(
        docs, train_ngram_regression(docs, labels(spark, []))
    )
    assert collect_by_id(result_df, "base_failed") == {
        1: True,
        2: False,
        3: False,
        4: True,
    }
    assert collect_by_id(result_df, "kept") == {1: False, 2: True, 3: True, 4: False}


def test_ngram_model_rejects_junk_that_passes_base_rules(spark):
    docs = documents(spark, QUALITY_TEXTS)
    result_df = apply_quality_rules(
        docs, train_ngram_regression(docs, labels(spark, QUALITY_LABELS))
    ).where("doc_id >= 300")
    assert collect_by_id(result_df, "kept") == {
        doc_id: doc_id % 5 > 0 for doc_id in range(300, 400)
    }
    assert result_df.where("NOT base_failed AND NOT kept").count() == 15


def test_platt_scaling_calibrates_overconfident_scores():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(scale=2, size=20_000)
    y_true = (rng.random(20_000) < sigmoid(log_odds)).astype(float)
    assert fit_platt_scaling(
        4 * log_odds + 2, y_true, np.ones(20_000)
    ) == pytest.approx((0.25, -0.5), abs=0.05)


def test_language_id_handles_short_texts_and_ignores_case(spark):
    train_df = documents(
        spark,
        [
            (0, make_prose(seed, lang=lang), lang)
            for lang in SYLLABLES
            for seed in range(5)
        ],
    )
    rows = [
        (seed, f"{make_prose(seed, 8, lang).upper()} 42", lang)
        for seed, lang in enumerate(list(SYLLABLES) * 20, 5)
    ]
    predicted_df = identify_language(
        documents(spark, [*rows, (0, "4 + 2 ²", "und")]),
        learn_language_profiles(train_df),
    )
    assert all(
        row.lang_pred == row.lang and 0 <= row.score <= 1
        for row in predicted_df.collect()
    )


def test_language_id_uses_character_order_and_breaks_ties_alphabetically(spark):
    docs = documents(
        spark,
        [
            (1, "abc", "twin"),
            (2, "abc", "forward"),
            (3, "cba", "backward"),
            (4, "123", "none"),
        ],
    )
    profiles = learn_language_profiles(docs)
    assert profiles.languages == ["backward", "forward", "twin"]
    predicted_df = identify_language(docs, profiles)
    assert collect_by_id(predicted_df, "lang_pred") == {
        1: "forward",
        2: "forward",
        3: "backward",
        4: "und",
    }
    assert collect_by_id(predicted_df, "score") == pytest.approx(
        {1: 1, 2: 1, 3: 1, 4: 0}
    )
