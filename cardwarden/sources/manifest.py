"""File-level delivery checks that use file metadata or raw bytes without parsing records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from cardwarden.functions.filenames import (
    BATCH_DATE_FORMAT,
    parse_batch_date,
    detect_feed,
    file_name,
)
from cardwarden.functions.times import day_of
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import drop_null_rows
from cardwarden.schemas import FEEDS, TRANSACTIONS_FEED
from cardwarden.storage.scratch import materialize_if_large


def route_files(files_df: DataFrame, date_format: str = BATCH_DATE_FORMAT) -> DataFrame:
    """Derive ``file_name``, ``feed`` and ``batch_dt`` from ``path``. Only feed files have a batch date."""
    name = file_name(col("path"))
    feed = detect_feed(name)
    return files_df.withColumns(
        {
            "file_name": name,
            "feed": feed,
            "batch_dt": when(feed.isNotNull(), parse_batch_date(name, date_format)),
        }
    )


def size_bytes() -> Column:
    """Return the size of the ``content`` column in bytes."""
    return octet_length("content").cast("long").alias("size_bytes")


def find_missing_feeds(manifest_df: DataFrame) -> DataFrame:
    """Return one row per missing ``feed`` for each ``batch_dt`` that has at least one file."""
    delivered_df = (
        drop_null_rows(manifest_df, "batch_dt")
        .groupBy("batch_dt")
        .agg(collect_set("feed").alias("feeds"))
    )
    return delivered_df.select(
        "batch_dt", explode(array_except(lit(list(FEEDS)), "feeds")).alias("feed")
    )


def find_next_batch(manifest_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return the earliest transaction ``batch_dt`` not yet in ``loaded_df``, with its ``file_count``."""
    dated_df = drop_null_rows(
        manifest_df.where(col("feed") == TRANSACTIONS_FEED), "batch_dt"
    )
    pending_df = join_dimension(
        dated_df, loaded_df.select("batch_dt").distinct(), ["batch_dt"], "left_anti"
    )
    return (
        pending_df.groupBy("batch_dt")
        .agg(count("*").alias("file_count"))
        .orderBy("batch_dt")
        .limit(1)
    )


def compute_delivery_timeliness(
    manifest_df: DataFrame, grace_days: int = 1
) -> DataFrame:
    """Compute the file count, late file count, maximum delay and last arrival time per batch date and feed.

    A file is late if it arrives more than ``grace_days`` after its batch date. Each late file makes the daily run
    reprocess that date and all subsequent reports. ``manifest_df`` must have an ``arrived_at`` column.
    """
    delay_days = datediff(day_of("arrived_at"), "batch_dt")
    return (
        drop_null_rows(manifest_df, "batch_dt")
        .groupBy("batch_dt", "feed")
        .agg(
            count("*").alias("file_count"),
            count_if(delay_days > grace_days).alias("late_files"),
            F.max(delay_days).alias("max_delay_days"),
            F.max("arrived_at").alias("completed_at"),
        )
    )


def find_duplicate_deliveries(files_df: DataFrame) -> DataFrame:
    """Return non-empty files that duplicate an earlier file's name and content, with its ``original_path``.

    Contents are hashed in the task that reads them, so only the SHA-256 digests are shuffled.
    """
    dedup_keys = ["name", "size_bytes", "digest"]
    hashed_df = files_df.where(octet_length("content") > 0).select(
        "path",
        "arrived_at",
        file_name(col("path")).alias("name"),
        size_bytes(),
        sha2("content", 256).alias("digest"),
    )
    hashed_df = materialize_if_large(hashed_df)
    groups_df = hashed_df.groupBy(*dedup_keys).agg(
        count("*").alias("copies"),
        F.min(struct("arrived_at", "path"))["path"].alias("original_path"),
    )
    duplicates_df = join_dimension(
        hashed_df,
        groups_df.where("copies > 1"),
        dedup_keys,
        where=expr("path != original_path"),
    )
    return duplicates_df.select("path", "arrived_at", "original_path", "size_bytes")
