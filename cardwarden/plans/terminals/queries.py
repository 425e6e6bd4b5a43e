"""Merge, rebuild, rollback and point-in-time queries for the SCD Type 2 terminal history.

``effective_to`` is returned as a string because the open-ended sentinel exceeds the pandas timestamp range.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.times import format_timestamp
from cardwarden.jobs import terminal_history
from cardwarden.jobs.batches import collect_distinct_dates, date_filter
from cardwarden.jobs.terminal_history import (
    TERMINAL_TRACKING,
    TERMINAL_TRACKING_NULL_SAFE,
)
from cardwarden.operators import scd2
from cardwarden.operators.snapshots import (
    TrackingConfig,
    find_attribute_changes,
    find_deleted_rows,
    diff_snapshot,
    deduplicate_snapshots,
)
from cardwarden.plans.calendar import HISTORY_FIRST_DAY, HISTORY_LAST_DAY, MONTH_END
from cardwarden.schemas import OPERATION
from cardwarden.sources.extract import ExtractReader
from cardwarden.storage.scratch import materialize
from cardwarden.storage.warehouse import Warehouse


def merge_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earliest pending snapshot and return the updated history."""
    return _run_next_merge(spark, data_dir, is_partial=False)


def catch_up_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending snapshots and return the updated history."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    terminal_history.merge_pending_snapshots(
        warehouse, ExtractReader(spark, data_dir).terminal_snapshots()
    )
    return format_for_export(warehouse.terminal_history.read())


def rebuild_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the snapshots, equivalent to merging them daily into an empty table."""
    return _rebuild_history(spark, data_dir, TERMINAL_TRACKING)


def rebuild_terminal_history_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history with null-safe change detection, so every snapshot can be reconstructed from it."""
    return _rebuild_history(spark, data_dir, TERMINAL_TRACKING_NULL_SAFE)


def roll_back_terminal_history(
    spark: SparkSession, data_dir: str, moment: datetime = MONTH_END
) -> DataFrame:
    """Roll back all merges after ``moment`` and return the resulting history."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    terminal_history.roll_back_history(warehouse, moment)
    return format_for_export(warehouse.terminal_history.read())


def terminals_valid_at(
    spark: SparkSession, data_dir: str, moment: datetime = MONTH_END
) -> DataFrame:
    """Return the terminal versions valid at ``moment``."""
    return format_for_export(
        scd2.get_versions_as_of(
            ExtractReader(spark, data_dir).terminal_history(), moment
        )
    )


def terminal_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next merge: return the terminals added, deleted or changed by the earliest pending snapshot."""
    history, snapshot, effective_from = _load_next_merge_inputs(spark, data_dir)
    differences = diff_snapshot(
        snapshot, scd2.get_open_versions(history), TERMINAL_TRACKING
    )
    return differences if effective_from else differences.where("false")


def retiring_terminal_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the full post-merge history of the terminals that the next merge will delete."""
    history, snapshot, effective_from = _load_next_merge_inputs(spark, data_dir)
    if effective_from is None:
        return format_for_export(history.where("false"))
    deleted_rows = materialize(
        find_deleted_rows(
            snapshot, scd2.get_open_versions(history), TERMINAL_TRACKING.key
        )
    )
    versions = scd2.get_versions_for_keys(history, deleted_rows, TERMINAL_TRACKING.key)
    return format_for_export(
        scd2.close_deleted(versions, deleted_rows, TERMINAL_TRACKING, effective_from)
    )


def merge_partial_terminal_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after merging the next snapshot without deletes, since it may be missing some offices."""
    return _run_next_merge(spark, data_dir, is_partial=True)


def terminal_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all attribute changes between snapshots, flagging those that only a null-safe comparison detects."""
    return find_attribute_changes(
        deduplicate_snapshots(
            ExtractReader(spark, data_dir).terminal_snapshots(), TERMINAL_TRACKING
        ),
        TERMINAL_TRACKING,
    )


def format_for_export(history: DataFrame) -> DataFrame:
    """Format ``effective_to`` as a string."""
    return history.withColumn("effective_to", format_timestamp("effective_to"))


def _load_next_merge_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, datetime | None]:
    """Return the stored history, the deduplicated earliest snapshot and its effective time (None if no snapshot)."""
    reader = ExtractReader(spark, data_dir)
    snapshots = reader.terminal_snapshots()
    dates = collect_distinct_dates(snapshots, "snapshot_dt")[:1]
    snapshot = deduplicate_snapshots(
        snapshots.where(date_filter(dates, "snapshot_dt")), TERMINAL_TRACKING
    )
    return (
        reader.terminal_history(),
        snapshot,
        datetime.combine(dates[0], time.min) if dates else None,
    )


def _run_next_merge(spark: SparkSession, data_dir: str, is_partial: bool) -> DataFrame:
    warehouse = _create_warehouse_with_history(spark, data_dir)
    snapshots = ExtractReader(spark, data_dir).terminal_snapshots()
    for snapshot_date in collect_distinct_dates(snapshots, "snapshot_dt")[:1]:
        terminal_history.merge_snapshot(
            warehouse, snapshots, snapshot_date, is_partial=is_partial
        )
    return format_for_export(warehouse.terminal_history.read())


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.terminal_history.publish(
        ExtractReader(spark, data_dir).terminal_history()
    )
    return warehouse


def _rebuild_history(
    spark: SparkSession, data_dir: str, tracking: TrackingConfig
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    terminal_history.rebuild_history(
        warehouse, ExtractReader(spark, data_dir).terminal_snapshots(), tracking
    )
    return format_for_export(warehouse.terminal_history.read())
