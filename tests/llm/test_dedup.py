"""Tests for near-duplicate, embedding and substring deduplication against brute-force references."""

from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm import near_dedup
from cardwarden.llm.arrays import mix64
from cardwarden.llm.components import components
from cardwarden.llm.embedding_dedup import (
    Grid,
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
)
from cardwarden.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from cardwarden.llm.sieve import left_join_with_prefilter, prefilter_by_keys
from cardwarden.llm.sketches import (
    EMPTY_SLOT,
    SimilarityConfig,
    compute_similarity_sketches,
)
from cardwarden.llm.substring_dedup import remove_repeated_passages
from cardwarden.llm.suffix_automaton import SuffixAutomaton
from cardwarden.llm.texts import TokenizedTexts
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    make_prose,
    words,
)
from tests.support.frames import to_multiset, create_df, values

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)
VECTOR_SCHEMA = "vec_id long, embedding array<double>, weight string, kept string"


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_components_of_shuffled_chain_and_star_centered_on_max_id(spark):
    chain = Random(0).sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 9999) for leaf in range(1000, 1500)),
        (5000, 5000),
    ]
    with patch("cardwarden.llm.components.BATCHES_PER_MERGE", 1):
        components_df = components(
            create_df(spark, "a long, b long", edges).repartition(5)
        )
    expected = [(node, -100) for node in range(-99, 200)] + [
        (node, 1000) for node in (*range(1001, 1500), 9999)
    ]
    assert to_multiset(components_df) == to_multiset(expected)


def test_join_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large
):
    left_df = spark.range(20_000).selectExpr(
        "int(nullif(id, 7)) AS key", "'mine' AS bits"
    )
    right_df = spark.range(0, 30_000, 10).selectExpr("id AS key", "-id AS fact")
    assert 2000 <= prefilter_by_keys(left_df, right_df, "key").count() < 2020
    assert to_multiset(
        left_join_with_prefilter(left_df, right_df, "key")
    ) == to_multiset(left_df.join(right_df, "key", "left"))


@pytest.mark.parametrize("shared", [2, 40, 2000])
def test_sketches_have_no_empty_slots_and_estimate_jaccard_similarity(shared):
    set_size = shared * 3 // 2
    union_size = shared * 2
    trials = 200
    hashes = mix64(np.arange(trials * union_size, dtype=np.uint64)).reshape(
        trials, union_size
    )
    left_sketches, right_sketches = (
        compute_similarity_sketches(sets.ravel(), np.full(trials, set_size), 128)
        for sets in (hashes[:, :set_size], hashes[:, -set_size:])
    )
    similarity = (left_sketches == right_sketches).mean(axis=1)
    assert (left_sketches != EMPTY_SLOT).all()
    assert similarity.mean() == pytest.approx(
        0.5, abs=0.01
    ) and similarity.std() < 1.15 * np.sqrt(0.25 / 128)


def test_similarity_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = {
        1: make_numbered_words(0, 22),
        2: make_numbered_words(0, 19),
        3: make_numbered_words(100, 122),
        4: make_numbered_words(100, 118),
    }
    texts |= {
        5: "Two words",
        6: "two\n\tWORDS ",
        7: "two",
        8: "É",
        9: "é",
        10: "a a a a a",
        11: "A a a",
        12: "a a",
    }
    groups_df = near_duplicate_groups(documents(spark, texts), TRIGRAM_SIMILARITY)
    assert collect_by_id(groups_df.where("NOT kept"), "component_id") == {
        2: 1,
        6: 5,
        11: 10,
    }
    assert to_multiset(groups_df) == to_multiset(
        brute_force.near_copy_groups(texts, 3, 0.85)
    )


def test_near_duplicate_groups_match_brute_force_around_threshold(spark, at_both_sizes):
    rng = Random(0)
    texts = [make_prose(base_seed, 150) for base_seed in range(3)]
    for seed in range(120):
        texts.append(
            replace_random_words(rng.choice(texts[:20]), seed, rng.randrange(7))
        )
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force.near_copy_groups(texts, 3, 0.85)
    assert 20 < sum(kept for *_, kept in expected) < 100
    assert to_multiset(
        near_duplicate_groups(documents(spark, texts), TRIGRAM_SIMILARITY, tile_side=2)
    ) == to_multiset(expected)


def test_large_cluster_avoids_all_pairs_verification_despite_lower_id_non_duplicates(
    spark,
):
    original, pair_counts = make_prose("hot", 300), []
    non_duplicates = {
        seed: replace_random_words(original, seed, 12) for seed in range(40)
    }
    docs = documents(
        spark,
        non_duplicates
        | {seed: replace_random_words(original, seed, 1) for seed in range(100, 700)},
    )

    def count_and_verify(pairs, *args, verify=near_dedup._verified):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    with patch.object(near_dedup, "_verified", count_and_verify):
        assert values(drop_near_duplicates(docs, TRIGRAM_SIMILARITY), "doc_id") == [
            *non_duplicates,
            100,
        ]
    assert sum(pair_counts) < 600 * 599 / 2 / 5


@pytest.mark.parametrize(("dimensions", "block_rows"), [(3, 20), (24, 400)])
def test_vector_groups_match_brute_force(spark, dimensions, block_rows):
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(12, dimensions)).repeat(50, axis=0) + rng.normal(
        scale=0.35, size=(600, dimensions)
    )
    vectors = dict(
        zip(rng.permutation(800).tolist(), points.tolist() + [points[0].tolist()] * 200)
    )
    groups_df = find_near_duplicate_vectors(
        create_df(spark, VECTOR_SCHEMA, vectors.items()), 0.9, block_rows
    )
    assert to_multiset(groups_df) == to_multiset(
        brute_force.group_similar_vectors(vectors, 0.9)
    )


def test_invalid_vectors_have_no_matches_and_duplicate_rows_count_once(
    spark, as_if_large
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    unmatched = [*enumerate(invalid_vectors * 2), (12, [3.0, 4.0, 0.0])]
    parallel = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e200, 4e200]),
        (22, [3e-200, 4e-200]),
        (23, [3.0, 4.0]),
    ]
    groups_df = find_near_duplicate_vectors(
        create_df(spark, VECTOR_SCHEMA, [*unmatched, *parallel, (None, [3.0, 4.0])])
    )
    expected = [(key, 0, key, True) for key, _ in [*unmatched, (None, None)]] + [
        (k, 3, 20, k == 20) for k, _ in parallel
    ]
    assert to_multiset(groups_df) == to_multiset(expected)


def test_vector_dedup_handles_empty_input(spark):
    assert find_near_duplicate_vectors(create_df(spark, VECTOR_SCHEMA, [])).isEmpty()


def test_candidate_pairs_exclude_distant_blocks(spark):
    bounds_df = spark.range(300).selectExpr(
        "id AS block", "array(id * 0.3D) AS low", "array(id * 0.3D + 0.1) AS high"
    )
    expected = [
        (left, right)
        for left in range(300)
        for right in (left, left + 1)
        if right < 300
    ]
    assert to_multiset(
        find_candidate_block_pairs(bounds_df, 300, Grid(np.ones((1, 1)), 0.9))
    ) == to_multiset(expected)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("abc", max_size=20), min_size=1, max_size=4),
    st.text("abcd", max_size=40),
)
def test_matching_statistics_return_longest_match_within_single_passage(
    passages, query
):
    automaton = SuffixAutomaton.of(
        TokenizedTexts(pa.array([" ".join(passage) for passage in passages]))
    )
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if any(query[start:end] in passage for passage in passages)
        )
        for end in range(1, len(query) + 1)
    ]
    match_lengths = SuffixAutomaton.unpack(automaton.pack()).matching_statistics(
        TokenizedTexts(pa.array([" ".join(query)]))
    )
    assert match_lengths.tolist() == expected


def test_removes_passages_only_from_later_documents_and_preserves_layout(spark):
    passage = make_numbered_words(0, 50)
    rows = [
        (-1, f"{passage} {passage}"),
        (2, f"Head\n\n{passage.replace(' ', chr(9))} é tail {passage}"),
    ]
    rows += [
        (3, f"{make_numbered_words(0, 49)} W49"),
        (4, "one id, two texts"),
        (4, passage),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows)).selectExpr(
        "doc_id", "text", "n_removed", "removed_spans"
    )
    assert sorted(deduped_df.collect()) == [
        (*rows[0], 0, []),
        (2, "Head\n\né tail ", 100, [(1, 51), (53, 103)]),
        (*rows[2], 0, []),
        (4, "", 50, [(0, 50)]),
        (*rows[3], 0, []),
    ]


@pytest.mark.parametrize(
    "shard_words", [100_000, 60], ids=["automata_broadcast", "automata_sent_to_lanes"]
)
def test_passage_removal_matches_brute_force(spark, as_if_large, shard_words):
    rng = Random(0)
    passages = [make_prose(seed, 40) for seed in range(12)] + ["la " * 30]
    texts = {}
    for doc_id in rng.sample(range(500), 150):
        parts = [passages[0], *rng.sample(passages, 2), " ".join(words(doc_id, 9))]
        texts[doc_id] = " ".join(
            replace_random_words(part, rng.randrange(4), 1)
            for part in rng.sample(parts, 3)
        )
    deduped = collect_by_id(
        remove_repeated_passages(
            documents(spark, texts), window=12, shard_words=shard_words
        ),
        "text",
    )
    assert {
        doc_id: text.split() for doc_id, text in deduped.items()
    } == brute_force.words_left(texts, 12)
