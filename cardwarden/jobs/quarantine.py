"""Quarantine for input rejected during a load, so that every source row is accounted for."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, to_json

from cardwarden.sources.feed import to_quarantine_rows
from cardwarden.storage.warehouse import Warehouse

UNDATED_FILE_REASON = "undated_file"


def quarantine(warehouse: Warehouse, rejects: DataFrame, load_id: str) -> None:
    """Write a load's rejected records to quarantine. Rerunning the load overwrites its partition."""
    warehouse.quarantine.replace_partition(load_id, rejects.hint("rebalance"))


def quarantine_by_date(
    warehouse: Warehouse, rejects: DataFrame, step: str, days: Sequence[date]
) -> None:
    """Quarantine the records rejected by ``step``, with a separate load ID for each of ``days``."""
    tagged_df = rejects.withColumn(
        "load_id", concat(lit(f"{step}-"), col("batch_dt").cast("string"))
    )
    warehouse.quarantine.replace_partitions(
        tagged_df, covering=[f"{step}-{day}" for day in days]
    )


def quarantine_summary(warehouse: Warehouse) -> DataFrame:
    """Count quarantined files, lines or rows by feed, reason and batch date."""
    grouped = warehouse.quarantine.read().groupBy("feed", "reason", "batch_dt")
    return grouped.agg(F.sum("row_count").alias("item_count"))


def find_undated_files(manifest_df: DataFrame) -> DataFrame:
    """Return the feed files that have no batch date, in the quarantine schema."""
    return to_quarantine_rows(
        manifest_df.where("feed IS NOT NULL AND batch_dt IS NULL"),
        col("feed"),
        UNDATED_FILE_REASON,
    )


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialise ``columns`` as JSON for the quarantine table's ``record`` column."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
