"""Replay recorded input unchanged to rebuild a warehouse or test a job against real traffic."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from cardwarden.operators.joins import choose_partition_count
from cardwarden.sources.folder_tasks import write_files
from cardwarden.sources.landing import run_on_executors
from cardwarden.storage import files
from cardwarden.storage.scratch import is_within_broadcast_threshold


def unpack_files(df: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its relative ``path`` under the shared folder ``root``.

    Writes run on the executors and are idempotent across task retries. Start readers only after this returns.
    """
    files.make_folder(df.sparkSession, root)
    # Repartition small tables, since a single input split can still hold thousands of files.
    partitioned_df = (
        df.repartition(choose_partition_count(df), "path")
        if is_within_broadcast_threshold(df)
        else df
    )
    run_on_executors(
        partitioned_df.select("path", "content"),
        partial(write_files, files.qualify_path(df.sparkSession, root)),
    )


def build_time_split_filters(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return (earlier, later) filters that split ``df`` at the approximate median of a non-null date or timestamp."""
    median = df.agg(percentile_approx(time_col, 0.5, 100).cast("string")).first()[0]
    is_early = col(time_col) <= lit(median or "9999-12-31").cast(
        df.schema[time_col].dataType
    )
    return is_early, ~is_early
