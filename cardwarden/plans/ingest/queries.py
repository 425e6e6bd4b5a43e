"""Ingest delivered files into the warehouse. The extract's landing folder is unpacked and read as real files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardwarden.jobs import staging
from cardwarden.jobs.batches import collect_distinct_dates
from cardwarden.jobs.quarantine import quarantine_summary
from cardwarden.schemas import BLACKLIST_FEED, DAY, TERMINALS_FEED, TRANSACTIONS_FEED
from cardwarden.sources import delimited, manifest
from cardwarden.sources.extract import ExtractReader
from cardwarden.sources.landing import Landing
from cardwarden.sources.replay import unpack_files
from cardwarden.storage.scratch import new_scratch_path
from cardwarden.storage.warehouse import Warehouse


def load_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all three feeds, append to the fact tables, and return a load report covering every feed file."""
    return staging.load_folder(Warehouse.scratch(spark), _open_landing(spark, data_dir))


def load_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all transaction text files and return the staging table."""
    return _stage_feed(spark, data_dir, TRANSACTIONS_FEED)


def load_terminal_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all terminal snapshot workbooks and return the staging table."""
    return _stage_feed(spark, data_dir, TERMINALS_FEED)


def load_blacklist_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all blacklist workbooks and return the staging table."""
    return _stage_feed(spark, data_dir, BLACKLIST_FEED)


def stage_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the last two batches in order and summarize the staging tables, which must hold only the latest."""
    warehouse = Warehouse.scratch(spark)
    landing = _open_landing(spark, data_dir)
    batch_dates = collect_distinct_dates(landing.files)[-2:]
    staging.reset_staging(warehouse)
    for batch_date in batch_dates:
        staging.stage_batch(warehouse, landing, batch_date)
    latest_batch_date = lit(max(batch_dates, default=None)).cast(DAY).alias("batch_dt")
    return staging.staging_summary(warehouse).select(
        "feed", latest_batch_date, "row_count", "key_count"
    )


def transaction_file_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find layout, type and column width violations in the raw transaction files."""
    return delimited.find_transaction_file_violations(_open_landing(spark, data_dir))


def malformed_transaction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw timestamp and amount values that parse to null, with their occurrence counts."""
    return delimited.find_malformed_values(_open_landing(spark, data_dir))


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing folder manifest: each file's name, feed, batch date and size."""
    routed_files = manifest.route_files(
        ExtractReader(spark, data_dir).delivered_files()
    )
    return routed_files.select(
        "path", "file_name", "feed", "batch_dt", manifest.size_bytes()
    )


def missing_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch dates that are missing any of the three feeds."""
    return manifest.find_missing_feeds(route_landing_files(spark, data_dir))


def next_batch_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest transaction batch in the landing folder that has not been loaded."""
    return manifest.find_next_batch(
        route_landing_files(spark, data_dir),
        ExtractReader(spark, data_dir).transactions(),
    )


def repeated_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files delivered more than once, which would load duplicate rows."""
    return manifest.find_duplicate_deliveries(
        ExtractReader(spark, data_dir).delivered_files()
    )


def feed_delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each feed's batch was complete and how many of its files arrived later than the following day."""
    return manifest.compute_delivery_timeliness(
        manifest.route_files(ExtractReader(spark, data_dir).delivered_files())
    )


def _open_landing(spark: SparkSession, data_dir: str) -> Landing:
    root = new_scratch_path(spark, "landing")
    unpack_files(ExtractReader(spark, data_dir).delivered_files(), root)
    return Landing.open(spark, root)


def _stage_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    staging.stage_feed(warehouse, _open_landing(spark, data_dir), feed)
    return staging.read_staged_records(warehouse, feed)
