"""Traffic estimates from mergeable sketches. Each needs a single scan and shuffles only fixed-size summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    xxhash64,
)

from cardwarden.functions.times import day_of
from cardwarden.operators.shaping import drop_null_rows
from cardwarden.schemas import AMOUNT

# 2^14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality sketches are smaller and nearly exact.
CARD_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error of about 0.05%.
QUANTILE_SKETCH_SIZE = 6000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

MERGE_PARTITIONS = 256


def estimate_cards_per_terminal(transactions: DataFrame) -> DataFrame:
    """Return each terminal's exact ``row_count`` and approximate distinct card count, for sizing a card recall."""
    return (
        drop_null_rows(transactions, "terminal", "card_num")
        .groupBy("terminal")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(_build_card_sketch()).alias("card_count"),
        )
    )


def estimate_weekly_active_cards(transactions: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct card counts for each day with transactions.

    Each daily sketch is built once and merged into the seven rolling windows that contain that day.
    """
    card_uses = drop_null_rows(transactions, "card_num", "trans_date").withColumn(
        "day", day_of("trans_date")
    )
    daily_sketches = _aggregate_sketches(
        card_uses, ["day"], build=_build_card_sketch(), merge=hll_union_agg("sketch")
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(expr("day + age AS business_dt"))
        .agg(
            expr("max(row_count) FILTER (WHERE age = 0) AS row_count"),
            expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS day_cards"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_cards"),
        )
        .where("row_count IS NOT NULL")
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount quantiles per operation type and result. Every estimate is an observed amount."""
    group_keys = ["oper_type", "oper_result"]
    sketches = _aggregate_sketches(
        drop_null_rows(transactions, "amt"),
        group_keys,
        build=kll_sketch_agg_bigint(
            (col("amt") * 100).cast("long"), QUANTILE_SKETCH_SIZE
        ),
        merge=kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE),
    )
    quantile_columns = (
        (kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(12)") / 100)
        .cast(AMOUNT)
        .alias(name)
        for name, rank in QUANTILES.items()
    )
    return sketches.select(*group_keys, "row_count", *quantile_columns)


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every card and terminal with at least ``min_share`` of the rows, and none with less than half of that.

    A frequent-items sketch with ``n`` counters overcounts by less than ``4 / n`` of the rows and never
    undercounts, so the error in ``estimated_rows`` is at most ``min_share / 2`` of the rows.
    """
    num_counters = int(8 / min_share)
    keys = transactions.selectExpr(
        "stack(2, 'card', card_num, 'terminal', terminal) AS (key_type, key_value)"
    )
    sketches = _aggregate_sketches(
        drop_null_rows(keys, "key_value"),
        ["key_type"],
        build=expr(f"approx_top_k_accumulate(key_value, {num_counters})"),
        merge=expr(f"approx_top_k_combine(sketch, {num_counters})"),
    )
    return (
        sketches.selectExpr(
            "key_type",
            "row_count",
            f"inline(approx_top_k_estimate(sketch, {num_counters}))",
        )
        .where(col("count") / col("row_count") >= min_share)
        .selectExpr("key_type", "item AS key_value", "count AS estimated_rows")
    )


def _aggregate_sketches(
    df: DataFrame, keys: Sequence[str], build: Column, merge: Column
) -> DataFrame:
    """Aggregate ``row_count`` and ``sketch`` per group in two stages, to limit the sketches any one task merges."""
    salted_groups = df.withColumn(
        "part", spark_partition_id() % MERGE_PARTITIONS
    ).groupBy(*keys, "part")
    partial_sketches = salted_groups.agg(
        count("*").alias("row_count"), build.alias("sketch")
    )
    return partial_sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), merge.alias("sketch")
    )


def _build_card_sketch() -> Column:
    """Build an HLL sketch of card numbers, hashing them first because the sketch skips empty strings."""
    return hll_sketch_agg(xxhash64("card_num"), CARD_SKETCH_BITS)
