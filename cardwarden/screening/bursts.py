"""Detect bursts of rejected transactions on a card.

A card's rejections are sessionized into runs with no gap longer than ``GAP_SECONDS``. A burst is a run with at
least three distinct timestamps. Each run is summarised by its first, second and last timestamp. These summaries
merge exactly, so late-arriving rows can extend or merge stored runs without rereading earlier transactions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from cardwarden.functions.amounts import rejected
from cardwarden.functions.times import day_of
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import drop_null_rows
from cardwarden.schemas import TIME
from cardwarden.storage.scratch import materialize, materialize_if_large
from cardwarden.storage.tables import (
    IS_REMOVED,
    NULL_DAY_BUCKET,
    KeyedTable,
    day_bucket,
)

GAP_SECONDS = 600

# Runs are bucketed by start date, except the few that last longer than a day.
LONG_RUN_BUCKET = NULL_DAY_BUCKET
RUN_BUCKET = f"if(last_dt - first_dt > INTERVAL 1 DAY, {LONG_RUN_BUCKET}, {day_bucket('first_dt')})"


def reject_runs(transactions: DataFrame) -> DataFrame:
    """Sessionize each card's rejected transactions into runs."""
    return _merge_partial_runs(_with_run_start(_build_daily_runs(transactions))).drop(
        "is_new"
    )


def filter_bursts(runs: DataFrame) -> DataFrame:
    """Return the runs with at least three distinct timestamps."""
    return runs.where("second_dt < last_dt").drop("second_dt")


def compute_run_changes(runs_table: KeyedTable, transactions: DataFrame) -> DataFrame:
    """Compute the changes to ``runs_table`` for new ``transactions``: runs to upsert and superseded runs to delete.

    Only the buckets near the transaction dates and the long-run bucket are read, regardless of history length.
    """
    new_runs = materialize(_build_daily_runs(transactions))
    buckets = {LONG_RUN_BUCKET} | {
        day + offset
        for day in runs_table.buckets_of(new_runs)
        for offset in (-2, -1, 0, 1)
    }
    time_ranges = new_runs.groupBy("card_num").agg(
        F.min("first_dt").alias("earliest"), F.max("last_dt").alias("latest")
    )
    gap = f"INTERVAL {GAP_SECONDS} SECONDS"
    within_gap = expr(f"last_dt + {gap} >= earliest AND first_dt <= latest + {gap}")
    candidate_runs = join_dimension(
        runs_table.read(buckets),
        time_ranges,
        ["card_num"],
        "left_semi",
        where=within_gap,
    )
    partial_runs = _with_run_start(
        new_runs.unionByName(candidate_runs.withColumn("is_new", lit(False)))
    )
    is_changed = bool_or("is_new").over(Window.partitionBy("card_num", "run_start"))
    partial_runs = materialize_if_large(
        partial_runs.withColumn("is_changed", is_changed)
        .where("is_changed")
        .drop("is_changed")
    )
    superseded_runs = (
        partial_runs.where("NOT is_new")
        .drop("run_start")
        .withColumn(IS_REMOVED, lit(True))
    )
    return (
        _merge_partial_runs(partial_runs)
        .withColumn(IS_REMOVED, lit(False))
        .unionByName(superseded_runs)
        .drop("is_new")
    )


def _build_daily_runs(transactions: DataFrame) -> DataFrame:
    """Build runs split at midnight, so even a hot card has at most one row per gap interval to merge across days."""
    rejections = (
        drop_null_rows(transactions.where(rejected()), "card_num", "trans_date")
        .groupBy("card_num", col("trans_date").alias("first_dt"))
        .agg(count("*").alias("row_count"), F.max("amt").alias("max_amt"))
        .withColumns(
            {
                "second_dt": lit(None).cast(TIME),
                "last_dt": col("first_dt"),
                "is_new": lit(True),
            }
        )
    )
    return _merge_partial_runs(
        _with_run_start(rejections.withColumn("day", day_of("first_dt")), "day"), "day"
    ).drop("day")


def _with_run_start(partial_runs: DataFrame, *extra_keys: str) -> DataFrame:
    """Add ``run_start``, the first timestamp of the full run that each partial run belongs to."""
    window = Window.partitionBy("card_num", *extra_keys).orderBy("first_dt")
    with_previous_end = partial_runs.withColumn(
        "reach",
        F.max("last_dt").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    start = expr(
        f"if(first_dt <= reach + INTERVAL {GAP_SECONDS} SECONDS, NULL, first_dt)"
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_previous_end.withColumn(
        "run_start", F.max(start).over(cumulative_window)
    ).drop("reach")


def _merge_partial_runs(partial_runs: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        partial_runs.groupBy("card_num", *extra_keys, "run_start")
        .agg(
            expr("min(if(first_dt > run_start, first_dt, second_dt)) AS second_dt"),
            F.max("last_dt").alias("last_dt"),
            F.sum("row_count").alias("row_count"),
            F.max("max_amt").alias("max_amt"),
            bool_or("is_new").alias("is_new"),
        )
        .withColumnRenamed("run_start", "first_dt")
    )
