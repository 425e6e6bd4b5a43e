"""Pure functions for maintaining slowly changing dimension (SCD) Type 2 history tables.

A history table has an ``id``, the business key, the tracked attributes, the inclusive interval ``effective_from``
to ``effective_to``, and ``deleted_flg``, which is 1 on a version closed because its key was deleted.
"""

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, row_number, when

from cardwarden.functions.times import (
    timestamp_literal,
    open_end_literal,
    second_before,
)
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.sequences import assign_ids
from cardwarden.operators.snapshots import (
    CHANGED,
    DELETED,
    NEW,
    TrackingConfig,
    diff_snapshot,
    diff_snapshots,
)
from cardwarden.session import run_concurrently


def get_open_versions(history: DataFrame) -> DataFrame:
    """Return the open (current) versions."""
    return history.where(col("effective_to") == open_end_literal())


def get_versions_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Return the versions effective at ``moment`` (bounds inclusive), including keys that were deleted later."""
    return history.where(
        (col("effective_from") <= timestamp_literal(moment))
        & (col("effective_to") >= timestamp_literal(moment))
    )


def get_versions_for_keys(
    history: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Return all versions of the keys in ``keys_df``."""
    return join_dimension(history, keys_df.select(key).distinct(), [key], "left_semi")


def roll_back(history: DataFrame, moment: datetime) -> DataFrame:
    """Roll the history back to ``moment``, dropping later versions and reopening those effective at that time."""
    return _reopen_versions(
        history.where(col("effective_from") <= timestamp_literal(moment)),
        col("effective_to") >= timestamp_literal(moment),
    )


def undo_merges(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Revert the latest merges, applied at midnight on ``days``. Versions closed at other times stay closed."""
    if not days:
        return history
    merge_timestamps = [
        timestamp_literal(datetime.combine(day, time.min)) for day in sorted(days)
    ]
    prior_versions = history.where(col("effective_from") < merge_timestamps[0])
    return _reopen_versions(
        prior_versions, col("effective_to").isin(*map(second_before, merge_timestamps))
    )


def scd2_merge(
    history: DataFrame, snapshot: DataFrame, tracking: TrackingConfig, moment: datetime
) -> DataFrame:
    """Merge a full ``snapshot`` (one row per key) at ``moment``. An empty snapshot deletes every key."""
    changes = diff_snapshot(snapshot, get_open_versions(history), tracking)
    return apply_changes(
        history, changes.withColumn("changed_at", timestamp_literal(moment)), tracking
    )


def scd2_replay(
    history: DataFrame,
    snapshots: DataFrame,
    tracking: TrackingConfig,
    days: Sequence[date],
) -> DataFrame:
    """Merge the snapshots for ``days``, each effective at midnight, in a single pass over the history."""
    return apply_changes(
        history,
        diff_snapshots(snapshots, get_open_versions(history), days, tracking),
        tracking,
    )


def scd2_upsert(
    history: DataFrame, rows: DataFrame, tracking: TrackingConfig, moment: datetime
) -> DataFrame:
    """Upsert ``rows`` (one per key) at ``moment``. Keys missing from ``rows`` are left unchanged."""
    changes = diff_snapshot(rows, get_open_versions(history), tracking).where(
        col("change_type") != DELETED
    )
    return apply_changes(
        history, changes.withColumn("changed_at", timestamp_literal(moment)), tracking
    )


def insert_new(
    history: DataFrame, rows: DataFrame, tracking: TrackingConfig, moment: datetime
) -> DataFrame:
    """Insert a version effective from ``moment`` for each row. The keys must not already have an open version."""
    return apply_changes(history, _tag_changes(rows, NEW, moment), tracking)


def supersede_changed(
    history: DataFrame, rows: DataFrame, tracking: TrackingConfig, moment: datetime
) -> DataFrame:
    """Close the open versions of the keys in ``rows`` and insert the new values, effective from ``moment``."""
    return apply_changes(history, _tag_changes(rows, CHANGED, moment), tracking)


def close_deleted(
    history: DataFrame, rows: DataFrame, tracking: TrackingConfig, moment: datetime
) -> DataFrame:
    """Close the open versions of the keys in ``rows`` one second before ``moment`` and flag them as deleted."""
    return _close_versions(
        history,
        _tag_changes(rows.select(tracking.key).distinct(), DELETED, moment),
        tracking.key,
    )


def apply_changes(
    history: DataFrame, changes: DataFrame, tracking: TrackingConfig
) -> DataFrame:
    """Apply ``changes`` (key, attributes, ``change_type`` and ``changed_at``), with one row per key per merge.

    Each change closes the previous version and, unless it is a deletion, opens a new one. Existing ids are
    preserved. New ids follow without gaps, ordered by time, then new keys before changed ones, then by key.
    """
    key_window = Window.partitionBy(tracking.key).orderBy("changed_at")
    versioned_changes = changes.withColumns(
        {
            "_is_first": row_number().over(key_window) == 1,
            "effective_from": col("changed_at"),
            "effective_to": coalesce(
                second_before(lead("changed_at").over(key_window)), open_end_literal()
            ),
            "deleted_flg": lead("change_type")
            .over(key_window)
            .eqNullSafe(DELETED)
            .cast("int"),
        }
    )
    # Deletions do not create versions, so number them last to avoid gaps in the inserted ids.
    change_type = col("change_type")
    order = [change_type == DELETED, "changed_at", change_type == CHANGED, tracking.key]
    changes_with_ids, (max_id,) = run_concurrently(
        history.sparkSession,
        partial(assign_ids, versioned_changes, order),
        history.agg(F.max("id")).first,
    )
    existing_versions = _close_versions(
        history,
        changes_with_ids.where(col("_is_first") & (change_type != NEW)),
        tracking.key,
    )
    new_versions = changes_with_ids.where(change_type != DELETED).withColumn(
        "id", col("id") + (max_id or 0)
    )
    return existing_versions.unionByName(new_versions.selectExpr(*history.columns))


def _reopen_versions(history: DataFrame, should_reopen: Column) -> DataFrame:
    return history.withColumns(
        {
            "effective_to": when(should_reopen, open_end_literal()).otherwise(
                col("effective_to")
            ),
            "deleted_flg": when(should_reopen, 0).otherwise(col("deleted_flg")),
        }
    )


def _tag_changes(rows: DataFrame, change_type: str, moment: datetime) -> DataFrame:
    return rows.withColumns(
        {"change_type": lit(change_type), "changed_at": timestamp_literal(moment)}
    )


def _close_versions(history: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Close the open versions of each key in ``changes``. Already closed versions bypass the join."""
    joined = join_dimension(
        get_open_versions(history),
        changes.select(key, "change_type", "changed_at"),
        [key],
        "left",
    )
    updated_versions = joined.withColumns(
        {
            "effective_to": coalesce(second_before(col("changed_at")), "effective_to"),
            "deleted_flg": when(col("change_type") == DELETED, 1).otherwise(
                col("deleted_flg")
            ),
        }
    )
    return history.where(col("effective_to") != open_end_literal()).unionByName(
        updated_versions.select(*history.columns)
    )
