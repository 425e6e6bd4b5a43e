"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re
from unittest.mock import patch

import pytest

from cardwarden.operators.joins import join_dimension
from cardwarden.plans.calendar import BUSINESS_DATE
from cardwarden.plans.catalog import plans
from cardwarden.screening import rules
from cardwarden.screening.holders import get_transactions_for_cards
from cardwarden.sources.delimited import read_transactions
from cardwarden.sources.extract import ExtractReader
from cardwarden.sources.landing import Landing
from cardwarden.storage.scratch import materialize
from tests.support.files import deliver, build_transaction_file
from tests.support.frames import to_multiset, get_physical_plan, settings, values


def get_fact_scan_columns(plan):
    """Return the columns read by each scan of the transactions fact table."""
    scans = (
        re.sub(r"#\d+", "", columns).split(",")
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    )
    return [columns for columns in scans if "trans_date" in columns]


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator counting the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_fraud_rules_share_single_column_pruned_scan(spark, small_extract):
    reader = ExtractReader(spark, small_extract)
    plan = get_physical_plan(
        rules.fraud_report(
            reader.transactions(), reader.bank(), reader.blacklist(), BUSINESS_DATE
        )
    )
    assert get_fact_scan_columns(plan) == [["trans_date", "card_num"]]
    assert "LessThan(valid_to,2024-02-26)" in plan


@pytest.mark.parametrize("name", ["passport_fraud_events", "card_stop_list"])
def test_no_broadcast_above_threshold(spark, as_if_large, small_extract, name):
    assert "Broadcast" not in get_physical_plan(plans()[name](spark, small_extract))


def test_semi_join_filters_fact_before_shuffle_when_cards_exceed_broadcast_threshold(
    spark,
):
    cards_df = spark.range(0, 200_000, 10).selectExpr(
        "string(id) AS card_num", "sha2(string(id), 256) AS holder"
    )
    transactions_df = spark.range(200_000).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS card_num"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "400k"}):
        matched_df = get_transactions_for_cards(transactions_df, materialize(cards_df))
        assert re.search(
            r"ShuffledHashJoin .*_salt.*Exchange.*BroadcastHashJoin .*LeftSemi",
            get_physical_plan(matched_df),
            re.S,
        )
        assert to_multiset(matched_df) == to_multiset(
            transactions_df.join(cards_df, "card_num")
        )


def test_reads_only_text_files_once_and_parses_in_jvm_without_shuffle(spark, tmp_path):
    landing = Landing.open(
        spark,
        deliver(
            tmp_path,
            {
                "t_01032024.txt": build_transaction_file([("1",)]),
                "terminals_1.xlsx": b"x",
            },
        ),
    )
    (tmp_path / "terminals_1.xlsx").unlink()
    transactions_df = read_transactions(landing)
    downstream_plan, upstream_plan = get_physical_plan(transactions_df).split(
        "MapInArrow"
    )
    assert (
        not re.search("Exchange|Python|Arrow", downstream_plan)
        and "content" not in upstream_plan.partition("\n")[2]
    )
    assert values(transactions_df, "trans_id") == ["1"]


@pytest.mark.parametrize("name", ["terminal_risk_propagation"])
def test_fact_table_is_scanned_once_across_all_jobs_without_broadcasts(
    spark, as_if_large, small_extract, name
):
    transactions_df, rows_read = with_read_counter(
        ExtractReader(spark, small_extract).transactions()
    )
    with patch.object(ExtractReader, "transactions", lambda _: transactions_df):
        plans()[name](spark, small_extract).collect()
    assert rows_read.value == ExtractReader(spark, small_extract).transactions().count()


def test_hot_key_detection_does_not_recompute_shuffle_in_chained_joins(
    spark, as_if_large
):
    fact_df, rows_read = with_read_counter(
        spark.range(30_000).selectExpr("id % 9000 AS a", "if(id % 3 = 0, 0, id) AS b")
    )
    dimension_df = spark.range(30_000).selectExpr("id", "string(id)")
    joined_df = join_dimension(
        join_dimension(fact_df.distinct(), dimension_df.toDF("a", "name_a"), ["a"]),
        dimension_df.toDF("b", "name_b"),
        ["b"],
    )
    assert (
        joined_df.count() == 23_000
        and rows_read.value == 30_000
        and "_salt" in get_physical_plan(joined_df)
    )
