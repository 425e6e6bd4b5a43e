"""Skew-resistant window operations for sequences too large for a single task.

A regular window sends all rows of a key to one task. These operators split long sequences into slices and give
each slice only the state it needs from the preceding slices. Keys must not be null.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from cardwarden.functions.times import EPOCH, epoch_seconds, timestamp_literal
from cardwarden.operators.joins import choose_partition_count
from cardwarden.storage.scratch import materialize

SLICE = "_slice"
IS_OVERLAP = "_is_context"

# Time slice width in lookback intervals. About one row in eight is copied into the next slice.
LOOKBACKS_PER_SLICE = 8


def window_by(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys``, with their hash first so sorting rarely compares the full keys."""
    return Window.partitionBy(F.hash(*keys), *keys)


def assign_time_slices(
    events: DataFrame, time_col: str, lookback_seconds: int
) -> DataFrame:
    """Assign ``events`` to overlapping time slices for windows that look back at most ``lookback_seconds``.

    Partition such windows by both the key and ``SLICE``. Rows near the end of a slice are copied into the
    next one with ``IS_OVERLAP`` set; drop the copies after computing the window.
    """
    slice_seconds = lookback_seconds * LOOKBACKS_PER_SLICE
    with_epoch = events.withColumn("_second", epoch_seconds(time_col))
    first_slice = f"floor(_second / {slice_seconds})"
    last_slice = f"floor((_second + {lookback_seconds + 1}) / {slice_seconds})"
    exploded = with_epoch.withColumn(
        SLICE, expr(f"explode(sequence({first_slice}, {last_slice}))")
    )
    return exploded.withColumn(IS_OVERLAP, expr(f"{SLICE} > {first_slice}")).drop(
        "_second"
    )


def compute_rolling_sums(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_seconds: int,
    columns: Sequence[str],
) -> DataFrame:
    """Replace ``columns`` with their per-key rolling sums over the last ``lookback_seconds`` (bounds inclusive).

    Spark recomputes a sliding frame for every row. Subtracting two running totals takes linear time instead.
    """
    window_prefix = f"PARTITION BY {', '.join(keys)}, {SLICE} ORDER BY _clock RANGE BETWEEN UNBOUNDED PRECEDING"
    running_window = f"OVER ({window_prefix} AND CURRENT ROW)"
    expired_window = f"OVER ({window_prefix} AND INTERVAL '{lookback_seconds}.000001' SECOND PRECEDING)"
    sums = {
        name: expr(
            f"sum({name}) {running_window} - coalesce(sum({name}) {expired_window}, 0)"
        )
        for name in columns
    }
    sliced = assign_time_slices(events, time_col, lookback_seconds).withColumn(
        "_clock", col(time_col) - timestamp_literal(EPOCH)
    )
    return (
        sliced.withColumns(sums)
        .where(f"NOT {IS_OVERLAP}")
        .drop("_clock", SLICE, IS_OVERLAP)
    )


def assign_ids(
    rows: DataFrame, order: Sequence[str | Column], start: int = 1, name: str = "id"
) -> DataFrame:
    """Assign consecutive ids from ``start`` in the given ``order``, which must have no ties.

    Each task numbers one range partition. Only one summary row per partition is collected to the driver.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    with_raw_ids = materialize(
        partitioned.withColumns(
            {SLICE: spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        with_raw_ids.groupBy(SLICE).agg(F.min(name), count("*")).collect()
    )
    start_ids = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=start
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, min_raw_id, _), start_id in zip(partition_stats, start_ids):
        offsets[partition_id] = start_id - min_raw_id
    offset_expr = expr(
        "array({})[{}]".format(", ".join(f"{offset}L" for offset in offsets), SLICE)
    )
    return with_raw_ids.withColumn(name, col(name) + offset_expr).drop(SLICE)


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in ``values`` with its maximum over the key's preceding rows (null for the first row).

    ``order`` must have no ties within a key. Rows are range-partitioned by key and order to avoid skew, so a
    maximum only needs to be carried forward for keys that span a partition boundary.
    """
    # Range boundaries can change between evaluations, so materialize the rows to keep slice assignments stable.
    partitioned = rows.repartitionByRange(choose_partition_count(rows), *keys, *order)
    sliced = materialize(partitioned.withColumn(SLICE, spark_partition_id()))
    local_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_local_max = sliced.withColumns(
        {name: F.max(value).over(local_window) for name, value in values.items()}
    )

    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    preceding_max_cols = (
        F.max(name)
        .over(cross_slice_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias(name)
        for name in values
    )
    carryover = (
        sliced.groupBy(*keys, SLICE)
        .agg(*(F.max(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            SLICE,
            when(
                row_number().over(cross_slice_window) > 1, struct(*preceding_max_cols)
            ).alias("_before"),
        )
        .where("_before IS NOT NULL")
    )
    # There is at most one carryover row per partition, which bounds the broadcast size.
    combined_max_cols = {name: greatest(name, f"_before.{name}") for name in values}
    return (
        with_local_max.join(broadcast(carryover), [*keys, SLICE], "left")
        .withColumns(combined_max_cols)
        .drop(SLICE, "_before")
    )
