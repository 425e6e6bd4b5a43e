"""Run the streaming jobs on the extract's recorded deliveries.

All data is replayed in its original order, in two phases. The stream processes the first phase and stops, then
a new query resumes from its checkpoint for the second. Each plan returns the final state of its output table.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from cardwarden.operators.joins import choose_partition_count
from cardwarden.plans.calendar import BUSINESS_DATE, LANDING_BUSINESS_DATE
from cardwarden.plans.terminals.queries import format_for_export
from cardwarden.schemas import FILE_ORIGIN, BLACKLIST_ENTRY
from cardwarden.screening.bursts import filter_bursts
from cardwarden.session import limit_listing_parallelism, with_fallbacks
from cardwarden.sources.extract import ExtractReader
from cardwarden.sources.replay import build_time_split_filters, unpack_files
from cardwarden.storage.scratch import new_scratch_path
from cardwarden.storage.warehouse import Warehouse
from cardwarden.streaming import monitors
from cardwarden.streaming.running import read_staged_stream


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming transaction made with an already invalid account or passport."""
    extract = ExtractReader(spark, data_dir)
    start_query = partial(
        monitors.stream_fraud_alerts, bank=extract.bank(), blacklist=extract.blacklist()
    )
    return (
        _replay_feeds(start_query, extract.transactions())
        .fraud_alerts.read()
        .drop("micro_batch")
    )


def stream_account_fraud_report(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Track each passport's earliest transaction on an expired account, handling out-of-order rows."""
    extract = ExtractReader(spark, data_dir)
    start_query = partial(
        monitors.stream_account_findings, bank=extract.bank(), as_of=as_of
    )
    return _replay_feeds(start_query, extract.transactions()).account_findings.read()


def stream_blacklist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions by blacklisted holders, whether the blacklist entry arrived before or after them."""
    extract = ExtractReader(spark, data_dir)
    start_query = partial(monitors.stream_blacklist_matches, bank=extract.bank())
    return monitors.blacklist_matches(
        _replay_feeds(start_query, extract.transactions(), extract.blacklist())
    )


def stream_deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions that are resent within a batch or days later."""
    warehouse = _replay_feeds(
        monitors.stream_distinct_transactions,
        ExtractReader(spark, data_dir).transactions(),
    )
    return warehouse.distinct_transactions.read().drop("micro_batch")


def stream_terminal_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly volume and rejections per terminal, updating past hours when late rows arrive."""
    return _replay_feeds(
        monitors.stream_hourly_totals, ExtractReader(spark, data_dir).transactions()
    ).hourly_totals.read()


def stream_card_reject_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of rejected attempts per card, merging bursts when late rows bridge the gap between them."""
    warehouse = _replay_feeds(
        monitors.stream_reject_runs, ExtractReader(spark, data_dir).transactions()
    )
    return filter_bursts(warehouse.reject_runs.read())


def _replay_feeds(
    start_query: Callable[..., StreamingQuery], *feeds: DataFrame
) -> Warehouse:
    spark = feeds[0].sparkSession
    warehouse = Warehouse.scratch(spark)
    sources = [(feed, new_scratch_path(spark, "inbox")) for feed in feeds]
    for batch_filter in build_time_split_filters(feeds[0], "batch_dt"):
        for feed, source_dir in sources:
            feed.where(batch_filter).write.mode("append").parquet(source_dir)
        streams = (
            read_staged_stream(spark, source_dir, feed.schema)
            for feed, source_dir in sources
        )
        # A stateful query opens one state store per shuffle partition, and AQE cannot coalesce those partitions.
        with with_fallbacks(
            spark,
            {"spark.sql.shuffle.partitions": str(choose_partition_count(feeds[0]))},
        ):
            start_query(warehouse, *streams).awaitTermination()
    return warehouse
