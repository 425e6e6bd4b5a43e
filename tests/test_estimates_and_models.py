"""Test sketch estimates against exact results, and model scores against held-out labels."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr

from cardwarden import schemas
from cardwarden.jobs.fraud_model import score_transactions, train_fraud_model
from cardwarden.operators.bloom import build_bloom_filter, apply_bloom_filter
from cardwarden.plans.analytics import queries as analytics
from cardwarden.plans.calendar import FIRST_SCORED_DAY
from cardwarden.reports import estimates
from cardwarden.screening.behaviour import (
    compute_anomaly_scores,
    assign_spending_segments,
)
from cardwarden.screening.scoring import Traffic
from cardwarden.sources.extract import ExtractReader
from tests.support.brute_force import OPEN_END_TIMESTAMP, compute_roc_auc, table
from tests.support.frames import at, to_multiset, create_df, connect_duckdb, values


def read_non_null_transactions(extract, *columns):
    return [
        row
        for row in table(extract, "card_transactions")
        if all(row[name] is not None for name in columns)
    ]


def read_fraud_labels(extract):
    return {row["trans_id"]: row["is_fraud"] for row in table(extract, "fraud_labels")}


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_cards_per_terminal(spark, extract):
    cards_by_terminal = defaultdict(list)
    for row in read_non_null_transactions(extract, "terminal", "card_num"):
        cards_by_terminal[row["terminal"]].append(row["card_num"])
    result = analytics.approx_cards_per_terminal(spark, extract).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (terminal, len(cards)) for terminal, cards in cards_by_terminal.items()
    )
    assert all(
        is_close(row.card_count, len(set(cards_by_terminal[row.terminal])))
        for row in result
    )


def test_weekly_active_cards(spark, extract):
    cards_by_day = defaultdict(list)
    for row in read_non_null_transactions(extract, "trans_date", "card_num"):
        cards_by_day[row["trans_date"].date()].append(row["card_num"])
    result = analytics.approx_weekly_active_cards(spark, extract).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (day, len(cards)) for day, cards in cards_by_day.items()
    )
    for day, _, daily_estimate, weekly_estimate in result:
        weekly_cards = {
            card
            for offset in range(7)
            for card in cards_by_day[day - timedelta(days=offset)]
        }
        assert is_close(daily_estimate, len(set(cards_by_day[day]))) and is_close(
            weekly_estimate, len(weekly_cards)
        )


def test_amount_quantiles(spark, extract):
    groups = defaultdict(list)
    for row in read_non_null_transactions(extract, "amt"):
        groups[row["oper_type"], row["oper_result"]].append(row["amt"])
    result = analytics.approx_amount_quantiles(spark, extract).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (*group, len(amounts)) for group, amounts in groups.items()
    )
    for row in result:
        amounts = sorted(groups[row[:2]])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) / len(amounts) <= quantile + 0.002
            assert bisect_right(amounts, estimate) / len(amounts) >= quantile - 0.002


def test_quantile_rank_error_is_bounded_after_sketch_compression(spark):
    amounts_df = spark.range(1_000_000, numPartitions=8).selectExpr(
        "'PAYMENT' AS oper_type",
        "'SUCCESS' AS oper_result",
        "CAST(id * 7919 % 1000000 AS decimal(10, 2)) AS amt",
    )
    (row,) = estimates.estimate_amount_quantiles(amounts_df).collect()
    assert tuple(map(float, row[2:])) == pytest.approx(
        (1_000_000, 500_000, 950_000, 990_000), abs=2000
    )


def assert_heavy_hitters(result, key_type, counts):
    total = sum(counts.values())
    reported = {
        key: estimate
        for row_key_type, key, estimate in result
        if row_key_type == key_type
    }
    assert {key for key, count in counts.items() if count * 1000 >= total} <= set(
        reported
    )
    assert all(
        counts[key] * 2000 >= total >= abs(estimate - counts[key]) * 2000
        for key, estimate in reported.items()
    )


def test_heavy_hitter_cards_and_terminals(spark, extract):
    result = analytics.approx_heavy_cards_and_terminals(spark, extract).collect()
    for key_type, column in (("card", "card_num"), ("terminal", "terminal")):
        assert_heavy_hitters(
            result,
            key_type,
            Counter(row[column] for row in read_non_null_transactions(extract, column)),
        )


def test_sketches_stay_accurate_with_high_cardinality_keys(spark):
    transactions_df = spark.range(400_000, numPartitions=8).selectExpr(
        "string(CASE WHEN id % 1000 < 20 THEN id % 1000 WHEN id % 2500 = 777 THEN -1 ELSE id END) AS card_num",
        "string(id % 2) AS terminal",
    )
    counts = Counter(
        str(n % 1000 if n % 1000 < 20 else -1 if n % 2500 == 777 else n)
        for n in range(400_000)
    )
    assert_heavy_hitters(
        estimates.find_heavy_hitters(transactions_df).collect(), "card", counts
    )
    assert all(
        is_close(count, len(counts) / 2)
        for count in values(
            estimates.estimate_cards_per_terminal(transactions_df), "card_count"
        )
    )


def test_blacklist_prescreen_has_no_false_negatives(spark, extract):
    blacklisted = {
        row["passport_num"] for row in table(extract, "passport_blacklist")
    } - {None}
    clients = {
        (row["client_id"], row["passport_num"])
        for row in table(extract, "bank_clients")
    }
    candidates = to_multiset(analytics.approx_blacklist_prescreen(spark, extract))
    flagged = {passport for _, passport in candidates}
    assert candidates == to_multiset(
        client for client in clients if client[1] in blacklisted | flagged
    )
    assert None not in flagged and len(flagged - blacklisted) <= 3


def test_bloom_filter_at_capacity_has_few_false_positives(spark):
    passports_df = spark.range(150_000).selectExpr(
        "id < 50000 AS is_listed", "string(id) AS passport"
    )
    bloom_df = build_bloom_filter(passports_df.where("is_listed"), "passport")
    match_counts = dict(
        apply_bloom_filter(passports_df, "passport", bloom_df)
        .groupBy("is_listed")
        .count()
        .collect()
    )
    assert match_counts[True] == 50_000 and match_counts.get(False, 0) < 200
    assert {dtype for _, dtype in bloom_df.dtypes} == {"bigint"}


def test_fraud_scores_predict_held_out_labels(spark, medium_extract):
    result = analytics.fraud_score_model(spark, medium_extract).collect()
    labels = read_fraud_labels(medium_extract)
    with connect_duckdb(medium_extract) as connection:
        first_batches = connection.sql(
            "SELECT trans_id, min(batch_dt) FROM card_transactions GROUP BY trans_id"
        ).fetchall()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        r for r in first_batches if r[0] is not None and r[1] >= FIRST_SCORED_DAY
    )
    assert all(0 <= row.score <= 1 for row in result)
    held_out = [
        (row.score, labels[row.trans_id]) for row in result if row.trans_id in labels
    ]
    assert compute_roc_auc(held_out) >= 0.85
    assert abs(np.subtract(*np.mean(held_out, axis=0))) < 0.05


def test_model_has_no_label_leakage_and_single_class_gives_constant_score(
    spark, warehouse, awkward_extract
):
    reader = ExtractReader(spark, awkward_extract)
    traffic = Traffic.of(reader.transactions())
    labels_df = reader.fraud_labels()

    def train_and_score(labels_df):
        train_fraud_model(warehouse, traffic, labels_df, FIRST_SCORED_DAY)
        return [
            score
            for _, _, score in sorted(score_transactions(warehouse, traffic).collect())
        ]

    flipped_labels_df = labels_df.join(traffic.operations, "trans_id").select(
        "trans_id",
        expr(
            f"if(first_batch_dt < '{FIRST_SCORED_DAY}', is_fraud, 1 - is_fraud) AS is_fraud"
        ),
    )
    baseline_scores = train_and_score(labels_df)
    assert all(0 < score < 1 for score in baseline_scores)
    last_batch_df = traffic.operations.withColumnRenamed(
        "first_batch_dt", "batch_dt"
    ).where("batch_dt = '2024-02-27'")
    last_batch_scores = to_multiset(
        score_transactions(warehouse, Traffic.of(last_batch_df))
    )
    assert last_batch_scores and last_batch_scores <= to_multiset(
        score_transactions(warehouse, traffic)
    )
    assert train_and_score(flipped_labels_df) == pytest.approx(baseline_scores)
    assert len(set(train_and_score(labels_df.where("is_fraud = 0")))) == 1


def test_spending_segments_have_low_within_cluster_variance(spark, medium_extract):
    result = analytics.client_spending_segments(spark, medium_extract).collect()
    with connect_duckdb(medium_extract) as connection:
        profiles = connection.sql("""
            SELECT
                client_id, avg(ln(amt)), avg(if(oper_type = 'WITHDRAW', 1, 0)), avg(if(oper_type = 'DEPOSIT', 1, 0)),
                avg(if(hour(trans_date) < 6, 1, 0))
            FROM card_transactions
            JOIN bank_cards USING (card_num)
            JOIN bank_accounts USING (account_num)
            JOIN bank_clients ON client_id = client
            WHERE amt > 0 AND trans_date IS NOT NULL
            GROUP BY client_id
            """).fetchall()
    assert to_multiset(row[:5] for row in result) == to_multiset(profiles)
    features, segments = np.array([row[1:5] for row in result]), np.array(
        [row.segment for row in result]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == segments
        )
        >= 0.95
    )
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize(
    "amounts", [(5, 5, 5, 5, 5), (5, 5, 9, 9, 9), (5, 5, 6, 7, 90_000_000)]
)
def test_segment_count_matches_distinct_client_profiles(spark, bank, amounts):
    rows = [
        (None, at("2021-03-01"), Decimal(amount), f"C{n}")
        for n, amount in enumerate(amounts, start=1)
    ]
    segments = values(
        assign_spending_segments(create_df(spark, schemas.TRANSACTION, rows), bank),
        "segment",
    )
    assert len(segments) == 5 and set(segments) == set(range(len(set(amounts))))


def test_anomaly_scores_isolate_amount_hour_and_location_outliers(spark):
    def build_card_txn(trans_id, hour=13, amount=100, terminal="home", card="C1"):
        return (
            trans_id,
            hour and at(f"2021-03-01 {hour:02}:00"),
            amount and Decimal(amount),
            card,
            None,
            None,
            terminal,
        )

    baseline_rows = [
        build_card_txn("usual", amount=amount) for amount in range(80, 120)
    ]
    outlier_rows = [
        build_card_txn("amount_surprise", amount=90_000),
        build_card_txn("hour_surprise", hour=3),
        build_card_txn("place_surprise", terminal="away"),
    ]
    no_signal_rows = [
        build_card_txn("blank", None, None, None),
        build_card_txn("blank", card=None),
        build_card_txn("blank", amount=7, card="first use"),
    ]
    history = [
        (n, name, "POS", name, None, at("2021-01-01"), OPEN_END_TIMESTAMP, 0)
        for n, name in enumerate(["home", "away"])
    ]
    scored_rows = compute_anomaly_scores(
        create_df(
            spark, schemas.TRANSACTION, baseline_rows + outlier_rows + no_signal_rows
        ),
        create_df(spark, schemas.TERMINAL_HISTORY, history),
    ).collect()
    assert len(scored_rows) == 46
    for row in scored_rows:
        if row.trans_id.endswith("surprise"):
            assert row[row.trans_id] > 3 and row.anomaly_score - row[row.trans_id] < 0.5
        else:
            assert 0 <= row.anomaly_score <= (0.5 if row.trans_id == "usual" else 0)


def test_anomaly_scores_are_finite_for_every_row(spark, extract):
    scores = values(
        analytics.transaction_anomaly_scores(spark, extract), "anomaly_score"
    )
    assert len(scores) == len(read_non_null_transactions(extract)) and all(
        0 <= score < math.inf for score in scores
    )


def test_unsupervised_anomaly_scores_rank_confirmed_fraud_higher(spark, medium_extract):
    labels = read_fraud_labels(medium_extract)
    scored_rows = (
        analytics.transaction_anomaly_scores(spark, medium_extract)
        .select("trans_id", "anomaly_score")
        .collect()
    )
    assert (
        compute_roc_auc(
            [
                (score, labels[trans_id])
                for trans_id, score in scored_rows
                if trans_id in labels
            ]
        )
        >= 0.7
    )
