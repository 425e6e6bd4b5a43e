"""Change detection between full snapshots of a dimension and its SCD Type 2 history.

A snapshot has one row per current key. A key is ``new`` (in the snapshot, with no open version), ``deleted``
(open, but missing from the snapshot) or ``changed`` (a tracked attribute differs from any open version).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_entries,
    max_by,
    struct,
    transform,
    when,
)

from cardwarden.functions.times import date_array_literal, start_of_day
from cardwarden.operators.constraints import count_duplicate_keys
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import drop_null_rows

NEW = "new"
CHANGED = "changed"
DELETED = "deleted"


@dataclass(frozen=True)
class TrackingConfig:
    """SCD Type 2 settings: the business ``key`` and the ``attributes`` whose changes create a new version.

    By default, comparisons ignore nulls on either side, so an attribute missing for a day creates no version.
    With ``null_safe``, changes to or from null count, and every snapshot can be reconstructed from the history.
    """

    key: str
    attributes: tuple[str, ...]
    null_safe: bool = False


def any_changed(
    new: Column, old: Column, attributes: Sequence[str], null_safe: bool = False
) -> Column:
    """Return whether the structs ``new`` and ``old`` differ in any of the ``attributes``."""
    if null_safe:
        return reduce(or_, (~new[name].eqNullSafe(old[name]) for name in attributes))
    return reduce(or_, (new[name] != old[name] for name in attributes))


def deduplicate_snapshots(snapshots: DataFrame, tracking: TrackingConfig) -> DataFrame:
    """Keep the row whose attributes sort highest (nulls lowest) for each ``snapshot_dt`` and non-null key.

    The result depends only on the values, so it is deterministic regardless of file read order.
    """
    grouped = drop_null_rows(snapshots, tracking.key).groupBy(
        tracking.key, "snapshot_dt"
    )
    return grouped.agg(F.max(struct(*tracking.attributes)).alias("_row")).select(
        tracking.key, "_row.*", "snapshot_dt"
    )


def find_dropped_rows(snapshots: DataFrame, tracking: TrackingConfig) -> DataFrame:
    """Return the distinct rows that ``deduplicate_snapshots`` drops, with a ``reason`` and dropped ``row_count``."""
    key = tracking.key
    dedup_keys = [tracking.key, "snapshot_dt"]
    duplicate_keys = count_duplicate_keys(snapshots, dedup_keys)
    candidates = join_dimension(snapshots, duplicate_keys, dedup_keys, "left").where(
        f"`{key}` IS NULL OR row_count IS NOT NULL"
    )
    candidate_counts = candidates.groupBy(*dedup_keys, *tracking.attributes).count()
    retained_rows = deduplicate_snapshots(candidate_counts, tracking).withColumn(
        "count", lit(-1)
    )
    return (
        candidate_counts.unionByName(retained_rows)
        .groupBy(key, *tracking.attributes, "snapshot_dt")
        .agg(F.sum("count").alias("row_count"))
        .where("row_count > 0")
        .withColumn("reason", when(isnull(key), "null_key").otherwise("surplus_row"))
    )


def find_new_rows(snapshot: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return the snapshot rows whose key is not in ``current``."""
    return join_dimension(snapshot, current.select(key).distinct(), [key], "left_anti")


def find_deleted_rows(snapshot: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return the current rows whose key is not in ``snapshot``."""
    return find_new_rows(current, snapshot, key)


def find_changed_rows(
    snapshot: DataFrame, current: DataFrame, tracking: TrackingConfig
) -> DataFrame:
    """Return the snapshot rows that differ from a current row with the same key."""
    return (
        diff_snapshot(snapshot, current, tracking)
        .where(col("change_type") == CHANGED)
        .drop("change_type")
    )


def diff_snapshot(
    snapshot: DataFrame, current: DataFrame, tracking: TrackingConfig
) -> DataFrame:
    """Return new, changed and deleted keys with their attributes and ``change_type``, using a single join.

    ``snapshot`` has one row per key and ``current`` holds the open versions. A deleted key takes the
    attributes of its open version with the highest ``id``.
    """
    snapshot_rows = snapshot.select(
        tracking.key, struct(*tracking.attributes).alias("_row")
    )
    change_type = _classify_change(col("_row"), col("_low"), col("_high"), tracking)
    return (
        snapshot_rows.join(
            _aggregate_open_versions(current, tracking), tracking.key, "full_outer"
        )
        .select(
            tracking.key,
            coalesce("_row", "_latest").alias("_row"),
            change_type.alias("change_type"),
        )
        .where("change_type IS NOT NULL")
        .select(tracking.key, "_row.*", "change_type")
    )


def diff_snapshots(
    snapshots: DataFrame,
    current: DataFrame,
    days: Sequence[date],
    tracking: TrackingConfig,
) -> DataFrame:
    """Return the changes, with ``changed_at``, that merging the snapshots for ``days`` in order would produce.

    ``snapshots`` has one row per key and ``snapshot_dt``. A comparison that ignores nulls is not transitive:
    ``a``, null, ``b`` changes at ``b`` although no adjacent values differ. Each key's rows, at most one per day,
    are therefore folded in date order, comparing each with the version that would be open at that point.
    """
    entries = collect_list(struct("snapshot_dt", struct(*tracking.attributes)))
    snapshots_by_key = snapshots.groupBy(tracking.key).agg(
        map_from_entries(entries).alias("_listed")
    )

    def build_change(day: Column, row: Column, change_type: Column) -> Column:
        return struct(
            day.alias("day"), row.alias("row"), change_type.alias("change_type")
        )

    def build_state(min_values: Column, max_values: Column, changes: Column) -> Column:
        return struct(
            min_values.alias("low"), max_values.alias("high"), changes.alias("changes")
        )

    def merge_day(acc: Column, entry: Column) -> Column:
        row = entry["row"]
        change_type = _classify_change(row, acc["low"], acc["high"], tracking)
        next_state = build_state(
            row,
            row,
            array_append(acc["changes"], build_change(entry["day"], row, change_type)),
        )
        return when(change_type.isNull(), acc).otherwise(next_state)

    null_change_type = lit(None).cast("string")
    daily_entries = transform(
        date_array_literal(sorted(days)),
        lambda day: build_change(day, col("_listed")[day], null_change_type),
    )
    row_type = snapshots_by_key.schema["_listed"].dataType.valueType.simpleString()
    empty_changes = array().cast(
        f"array<struct<day: date, row: {row_type}, change_type: string>>"
    )
    changes = aggregate(
        daily_entries, build_state(col("_low"), col("_high"), empty_changes), merge_day
    )["changes"]
    return (
        snapshots_by_key.join(
            _aggregate_open_versions(current, tracking), tracking.key, "full_outer"
        )
        .select(tracking.key, inline(changes))
        .select(
            tracking.key,
            "row.*",
            "change_type",
            start_of_day(col("day")).alias("changed_at"),
        )
    )


def find_attribute_changes(snapshots: DataFrame, tracking: TrackingConfig) -> DataFrame:
    """Return one row per attribute that changed (null-safe) since the key last appeared in ``snapshots``.

    ``snapshots`` has one row per key and ``snapshot_dt``, so each window partition is bounded by the number of days.
    """
    previous = lag(struct("snapshot_dt", *tracking.attributes))
    key_window = Window.partitionBy(tracking.key).orderBy("snapshot_dt")
    stack_args = ", ".join(
        f"'{name}', _previous.`{name}`, `{name}`" for name in tracking.attributes
    )
    return (
        snapshots.withColumn("_previous", previous.over(key_window))
        .where(isnotnull("_previous"))
        .where(
            any_changed(
                struct(*tracking.attributes),
                col("_previous"),
                tracking.attributes,
                null_safe=True,
            )
        )
        .selectExpr(
            "*",
            f"stack({len(tracking.attributes)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .where("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            f"`{tracking.key}`",
            "snapshot_dt",
            "attribute",
            "_previous.snapshot_dt AS previous_dt",
            "old_value",
            "new_value",
            "old_value IS NULL OR new_value IS NULL AS involves_null",
        )
    )


def _aggregate_open_versions(current: DataFrame, tracking: TrackingConfig) -> DataFrame:
    """Aggregate the open versions into one row per key, with the min, max and latest attribute values.

    A value differs from at least one version if and only if it differs from their minimum or maximum.
    """

    def min_attribute(name: str) -> Column:
        return F.min(struct(name))[name] if tracking.null_safe else F.min(name)

    return (
        drop_null_rows(current, tracking.key)
        .groupBy(tracking.key)
        .agg(
            struct(
                *(min_attribute(name).alias(name) for name in tracking.attributes)
            ).alias("_low"),
            struct(*(F.max(name).alias(name) for name in tracking.attributes)).alias(
                "_high"
            ),
            max_by(struct(*tracking.attributes), "id").alias("_latest"),
        )
    )


def _classify_change(
    row: Column, min_values: Column, max_values: Column, tracking: TrackingConfig
) -> Column:
    differs_from_min, differs_from_max = (
        any_changed(row, bound, tracking.attributes, tracking.null_safe)
        for bound in (min_values, max_values)
    )
    return (
        when(min_values.isNull(), when(row.isNotNull(), NEW))
        .when(row.isNull(), DELETED)
        .when(differs_from_min | differs_from_max, CHANGED)
    )
