"""Jobs that maintain the SCD2 terminal history from daily snapshots.

A snapshot takes effect at 00:00:00 on its date. Every job publishes a complete new version of the history with
the last snapshot date as its watermark, so an interrupted job never leaves a partially written history.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardwarden.functions.times import day_of
from cardwarden.jobs.batches import collect_distinct_dates, chunk_dates, date_filter
from cardwarden.jobs.loading import LOADED, ledger_dates, ledger_entries, unmerged_dates
from cardwarden.jobs.quarantine import to_json_record, quarantine_by_date
from cardwarden.operators.scd2 import (
    roll_back,
    scd2_merge,
    scd2_replay,
    scd2_upsert,
    undo_merges,
)
from cardwarden.operators.shaping import create_empty_df
from cardwarden.operators.snapshots import (
    TrackingConfig,
    deduplicate_snapshots,
    find_dropped_rows,
)
from cardwarden.schemas import (
    TERMINAL,
    TERMINAL_ATTRIBUTES,
    TERMINAL_HISTORY,
    TERMINALS_FEED,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.feed import to_quarantine_rows
from cardwarden.storage.scratch import materialize
from cardwarden.storage.warehouse import Warehouse

TERMINAL_TRACKING = TrackingConfig("terminal_id", TERMINAL_ATTRIBUTES)
TERMINAL_TRACKING_NULL_SAFE = TrackingConfig(
    "terminal_id", TERMINAL_ATTRIBUTES, null_safe=True
)

# Maximum snapshots merged per pass. Limits the rows per terminal in a task and does not affect the result.
SNAPSHOTS_PER_PASS = 31

TOO_OLD_REASON = "too_old"


def get_last_merged_date(warehouse: Warehouse) -> date:
    """Return the date of the last merged snapshot, or ``date.min`` if none is recorded."""
    return _get_watermark_dates(warehouse)[0]


def merge_snapshot(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    day: date,
    tracking: TrackingConfig = TERMINAL_TRACKING,
    is_partial: bool = False,
) -> None:
    """Merge the snapshot for ``day``, unless there is none or the history already covers that date.

    A partial snapshot (``is_partial``) may omit some offices, so terminals are upserted but never deleted.
    """
    if (
        day > get_last_merged_date(warehouse)
        and not snapshots_df.where(date_filter([day], "snapshot_dt")).isEmpty()
    ):
        history_df = warehouse.terminal_history.read()
        midnight = datetime.combine(day, time.min)
        merge_fn = partial(
            scd2_upsert if is_partial else scd2_merge,
            history_df,
            tracking=tracking,
            moment=midnight,
        )
        warehouse.terminal_history.publish(
            _merged(warehouse, snapshots_df, [day], merge_fn), note=str(day)
        )


def merge_pending_snapshots(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    tracking: TrackingConfig = TERMINAL_TRACKING,
    per_pass: int = SNAPSHOTS_PER_PASS,
) -> None:
    """Merge all snapshots after the watermark in date order. A date without a snapshot deletes nothing.

    Each pass only extends the history, so it is published immediately and an interrupted job resumes from there.
    """
    pending_dates = collect_distinct_dates(
        snapshots_df.where(f"snapshot_dt > DATE '{get_last_merged_date(warehouse)}'"),
        "snapshot_dt",
    )
    for days in chunk_dates(pending_dates, per_pass):
        history_df = _replay_snapshots(
            warehouse,
            warehouse.terminal_history.read(),
            snapshots_df,
            days,
            tracking,
            per_pass,
        )
        warehouse.terminal_history.publish(history_df, note=str(days[-1]))


def rebuild_history(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    tracking: TrackingConfig = TERMINAL_TRACKING,
    per_pass: int = SNAPSHOTS_PER_PASS,
) -> None:
    """Rebuild the history from scratch, as if ``snapshots_df`` had been merged daily, and publish it atomically."""
    days = collect_distinct_dates(snapshots_df, "snapshot_dt")
    history_df = _replay_snapshots(
        warehouse,
        create_empty_df(warehouse.spark, TERMINAL_HISTORY),
        snapshots_df,
        days,
        tracking,
        per_pass,
    )
    warehouse.terminal_history.publish(
        history_df, note=str(max(days, default=date.min))
    )


def sync_history_with_workbooks(
    warehouse: Warehouse, per_pass: int = SNAPSHOTS_PER_PASS
) -> None:
    """Sync the history with the loaded terminal workbooks.

    A date's snapshot is all the records in its readable workbooks, and may be empty. If a merged snapshot changes,
    the merges from that date on are rolled back and replayed. Only this job's own merges can be replayed, so history
    from an import or from other snapshots is final, and workbooks dated within that period are quarantined.
    """
    unmerged = unmerged_dates(warehouse)
    last_merged = get_last_merged_date(warehouse)
    delivered_dates = ledger_dates(warehouse, TERMINALS_FEED)
    changed_dates = unmerged.read() | {
        day for day in delivered_dates if day > last_merged
    }
    if not changed_dates:
        return
    last_finalized = _get_last_finalized_date(warehouse)
    if too_old_dates := sorted(day for day in changed_dates if day <= last_finalized):
        rejected_df = to_quarantine_rows(
            _get_loaded_workbooks(warehouse, too_old_dates),
            TERMINALS_FEED,
            TOO_OLD_REASON,
        )
        quarantine_by_date(warehouse, rejected_df, TOO_OLD_REASON, too_old_dates)
    if replay_start := min(changed_dates.difference(too_old_dates), default=None):
        affected_dates = sorted(day for day in delivered_dates if day >= replay_start)
        replay_dates = collect_distinct_dates(
            _get_loaded_workbooks(warehouse, affected_dates)
        )
        rollback_dates = [d for d in affected_dates if d <= last_merged]
        if replay_dates or rollback_dates:
            snapshots_df = warehouse.terminal_snapshots.read(replay_dates).selectExpr(
                *TERMINAL.names, "batch_dt AS snapshot_dt"
            )
            rolled_back_df = undo_merges(
                warehouse.terminal_history.read(), rollback_dates
            )
            history_df = _replay_snapshots(
                warehouse,
                rolled_back_df,
                snapshots_df,
                replay_dates,
                TERMINAL_TRACKING,
                per_pass,
            )
            warehouse.terminal_history.publish(
                history_df, note=f"{affected_dates[-1]}_{last_finalized}"
            )
    unmerged.discard(changed_dates)


def roll_back_history(warehouse: Warehouse, moment: datetime) -> None:
    """Restore the history as of ``moment``. ``merge_pending_snapshots`` can then replay the later snapshots."""
    last_merged = min(get_last_merged_date(warehouse), moment.date())
    warehouse.terminal_history.publish(
        roll_back(warehouse.terminal_history.read(), moment), note=str(last_merged)
    )


def _get_watermark_dates(warehouse: Warehouse) -> list[date]:
    """Return the last merged date, plus the last finalized one if ``sync_history_with_workbooks`` wrote the version."""
    latest_version = warehouse.terminal_history.latest()
    return (
        list(map(date.fromisoformat, latest_version.note.split("_")))
        if latest_version and latest_version.note
        else [date.min]
    )


def _get_last_finalized_date(warehouse: Warehouse) -> date:
    last_merged, *finalized_dates = _get_watermark_dates(warehouse)
    if finalized_dates or not warehouse.terminal_history.latest():
        return max(finalized_dates, default=date.min)
    (max_effective_date,) = (
        warehouse.terminal_history.read().agg(F.max(day_of("effective_from"))).first()
    )
    return max(last_merged, max_effective_date or date.min)


def _get_loaded_workbooks(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    return ledger_entries(warehouse, TERMINALS_FEED, days).where(
        col("status") == LOADED
    )


def _replay_snapshots(
    warehouse: Warehouse,
    history_df: DataFrame,
    snapshots_df: DataFrame,
    days: Sequence[date],
    tracking: TrackingConfig,
    per_pass: int,
) -> DataFrame:
    """Apply the snapshots for ``days`` to ``history_df``, materializing it to scratch storage between passes."""
    for pass_index, chunk in enumerate(chunk_dates(days, per_pass)):
        merge_fn = partial(
            scd2_replay,
            materialize(history_df) if pass_index else history_df,
            tracking=tracking,
            days=chunk,
        )
        history_df = _merged(warehouse, snapshots_df, chunk, merge_fn)
    return history_df


def _merged(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    days: Sequence[date],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate and merge the snapshots for ``days``, quarantining dropped rows before the history is published."""
    batch_df = snapshots_df.where(date_filter(days, "snapshot_dt"))
    dropped_df = find_dropped_rows(batch_df, TERMINAL_TRACKING).withColumnRenamed(
        "snapshot_dt", "batch_dt"
    )
    rejected_df = to_quarantine_rows(
        dropped_df, TERMINALS_FEED, col("reason"), to_json_record(TERMINAL.names)
    )
    merged_df, _ = run_concurrently(
        warehouse.spark,
        partial(merge_fn, deduplicate_snapshots(batch_df, TERMINAL_TRACKING)),
        partial(quarantine_by_date, warehouse, rejected_df, "snapshot", days),
    )
    return merged_df
