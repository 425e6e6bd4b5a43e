"""Jobs that load landing files into typed staging tables and append them to the fact tables."""

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cardwarden.jobs.batches import date_filter
from cardwarden.jobs.facts import append_blacklist, append_transactions
from cardwarden.jobs.quarantine import quarantine
from cardwarden.operators.shaping import union_by_name
from cardwarden.schemas import BLACKLIST_FEED, FEEDS, TERMINALS_FEED, TRANSACTIONS_FEED
from cardwarden.session import run_concurrently
from cardwarden.sources.delimited import read_transactions
from cardwarden.sources.feed import get_valid_records, get_rejected_records
from cardwarden.sources.landing import Landing
from cardwarden.sources.workbooks import UNREADABLE, read_blacklist, read_terminals
from cardwarden.storage.warehouse import Warehouse

READERS = {
    TRANSACTIONS_FEED: read_transactions,
    TERMINALS_FEED: read_terminals,
    BLACKLIST_FEED: read_blacklist,
}
BUSINESS_KEYS = {
    TRANSACTIONS_FEED: "trans_id",
    TERMINALS_FEED: "terminal_id",
    BLACKLIST_FEED: "passport_num",
}


def stage_feed(
    warehouse: Warehouse, landing: Landing, feed: str, run_id: str | None = None
) -> None:
    """Overwrite a feed's staging table with the records from all its files, and quarantine unreadable input.

    If the feed has no files, its table is emptied. Runs with the same ``run_id`` share a quarantine partition.
    """
    staging_table = warehouse.staging[feed]
    staging_table.overwrite(READERS[feed](landing))
    quarantine(
        warehouse,
        get_rejected_records(staging_table.read(), feed),
        _load_id(feed, run_id or uuid4().hex),
    )


def read_staged_records(warehouse: Warehouse, feed: str) -> DataFrame:
    """Read the valid records from a feed's staging table."""
    return get_valid_records(warehouse.staging[feed].read())


def reset_staging(warehouse: Warehouse) -> None:
    """Truncate all staging tables, keeping their schemas."""
    run_concurrently(
        warehouse.spark, *(table.reset for table in warehouse.staging.values())
    )


def stage_feeds(
    warehouse: Warehouse, landing: Landing, run_id: str | None = None
) -> None:
    """Stage all three feeds."""
    warehouse.quarantine.ensure()
    run_concurrently(
        warehouse.spark,
        *(partial(stage_feed, warehouse, landing, feed, run_id) for feed in FEEDS),
    )


def stage_batch(warehouse: Warehouse, landing: Landing, batch_date: date) -> None:
    """Stage only the files for ``batch_date``."""
    stage_feeds(
        warehouse, landing.where(date_filter([batch_date])), run_id=str(batch_date)
    )


def staging_summary(warehouse: Warehouse) -> DataFrame:
    """Return one row per feed with its staged ``row_count`` and ``key_count`` (distinct business keys)."""
    return union_by_name(
        *(
            read_staged_records(warehouse, feed).selectExpr(
                f"'{feed}' AS feed",
                "count(*) AS row_count",
                f"count(DISTINCT {key}) AS key_count",
            )
            for feed, key in BUSINESS_KEYS.items()
        )
    )


def load_folder(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Stage every feed file, dated or not, and append transactions and blacklist entries to their fact tables.

    Returns one row per file with ``readable``, ``row_count`` and ``rejected_lines``. The append is not
    idempotent: loading a folder twice duplicates its rows. Use ``daily.run_daily`` if you need safe reruns.
    """
    run_id = uuid4().hex
    stage_feeds(warehouse, landing, run_id)
    staged_dfs = {
        feed: read_staged_records(warehouse, feed).withColumn("feed", lit(feed))
        for feed in FEEDS
    }
    warehouse.fraud_report.ensure()
    run_concurrently(
        warehouse.spark,
        partial(append_transactions, warehouse, staged_dfs[TRANSACTIONS_FEED]),
        partial(append_blacklist, warehouse, staged_dfs[BLACKLIST_FEED]),
    )

    file_columns = ["path", "feed", "batch_dt"]
    rejected_df = warehouse.quarantine.read().where(
        col("load_id").isin([_load_id(feed, run_id) for feed in FEEDS])
    )
    outcomes_df = union_by_name(
        landing.files.where("feed IS NOT NULL").selectExpr(
            *file_columns, "'found' AS outcome"
        ),
        rejected_df.selectExpr(
            *file_columns,
            f"if(reason = '{UNREADABLE}', 'unreadable', 'rejected') AS outcome",
        ),
        *(
            df.selectExpr(*file_columns, "'stored' AS outcome")
            for df in staged_dfs.values()
        ),
    )
    return outcomes_df.groupBy(*file_columns).agg(
        expr("count_if(outcome = 'unreadable') = 0 AS readable"),
        expr("count_if(outcome = 'stored') AS row_count"),
        expr("count_if(outcome = 'rejected') AS rejected_lines"),
    )


def _load_id(feed: str, run_id: str) -> str:
    return f"staging-{feed}-{run_id}"
