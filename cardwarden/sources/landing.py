"""The landing zone where offices deliver their files."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import urlsplit

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, posexplode, sha2, split

from cardwarden.functions.filenames import BATCH_DATE_FORMAT
from cardwarden.operators.joins import choose_partition_count
from cardwarden.sources import folder_tasks
from cardwarden.sources.folder_tasks import (
    ENTRY_SCHEMA,
    Batches,
    list_folders,
    move_files,
    read_blocks,
    read_files,
)
from cardwarden.sources.manifest import route_files
from cardwarden.storage.files import qualify_path
from cardwarden.storage.scratch import materialize

# Text files are split into blocks of this size so that tasks can read them in parallel.
BLOCK_BYTES = 16 * 1024 * 1024

# Pickle the task functions by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(folder_tasks)


@dataclass(frozen=True)
class Landing:
    """A recursive listing of all files under ``root``, captured when the landing zone was opened.

    ``files`` has one row per file: ``path`` (relative to the root), ``size_bytes``, ``modified_ns``, ``file_name``,
    ``feed`` and ``batch_dt``. The executors build the listing and open only the files that remain after filtering.
    In-progress uploads must use a name that matches no feed, such as ``upload-1.tmp``.
    """

    root: str
    files: DataFrame
    block_bytes: int = BLOCK_BYTES

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        date_format: str = BATCH_DATE_FORMAT,
        block_bytes: int = BLOCK_BYTES,
    ) -> "Landing":
        """List ``root`` once for all feeds, distributing the second-level folders across tasks."""
        root = qualify_path(spark, root)
        root_df = spark.range(1, numPartitions=1).selectExpr(
            "'' AS path", "true AS is_folder", "id AS size_bytes", "id AS modified_ns"
        )
        list_children = partial(list_folders, root, False)
        entries_df = root_df.mapInArrow(
            lambda batches: list_children(list_children(batches)), ENTRY_SCHEMA
        )
        entries_df = entries_df.repartition(choose_partition_count(root_df), "path")
        listing_df = materialize(
            entries_df.mapInArrow(partial(list_folders, root, True), ENTRY_SCHEMA).drop(
                "is_folder"
            )
        )
        return cls(root, route_files(listing_df, date_format), block_bytes)

    def where(self, condition: Column | str) -> "Landing":
        """Filter the listing to files that match ``condition``."""
        return self.only(self.files.where(condition))

    def of_feed(self, feed: str) -> "Landing":
        """Filter the listing to files that belong to ``feed``."""
        return self.where(col("feed") == feed)

    def only(self, files_df: DataFrame) -> "Landing":
        """Return a copy restricted to ``files_df``, a subset of the current listing."""
        return replace(self, files=files_df)

    def map_contents(
        self, decode: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        """Apply ``decode`` to each file's ``path``, ``batch_dt`` and ``content`` in the task that reads the file."""
        read = partial(read_files, self.root)
        partitioned_df = self.files.select("path", "batch_dt").repartition(
            choose_partition_count(self.files), "path"
        )
        return partitioned_df.mapInArrow(lambda batches: decode(read(batches)), schema)

    def digests(self) -> DataFrame:
        """Return each file's ``path`` and ``content_sha256`` checksum."""
        contents_df = self.map_contents(
            iter, "path string, batch_dt date, content binary"
        )
        return contents_df.select("path", sha2("content", 256).alias("content_sha256"))

    def lines(self, numbered: bool = False) -> DataFrame:
        """Read the files as UTF-8, returning each ``line`` without its LF or CRLF, plus an ``is_first`` flag.

        Setting ``numbered`` adds a 1-based ``line_no``, which requires reading multi-block files twice.
        """
        offsets_expr = (
            f"explode(sequence(0L, size_bytes - 1, {self.block_bytes})) AS start"
        )
        blocks_df = self.files.where("size_bytes > 0").selectExpr(
            "path", "batch_dt", "size_bytes", offsets_expr
        )
        blocks_df = blocks_df.withColumn(
            "end", least(col("start") + self.block_bytes, "size_bytes")
        )
        if numbered:
            blocks_df = blocks_df.join(
                self._lines_before(blocks_df), ["path", "start"], "left"
            )
        return (
            self._read(blocks_df)
            .select(*blocks_df.columns, posexplode("lines").alias("place", "line"))
            .selectExpr(
                "path",
                "batch_dt",
                r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS line",
                "start = 0 AND place = 0 AS is_first",
                *["coalesce(lines_before, 0) + place + 1 AS line_no"] * numbered,
            )
        )

    def move_to(self, folder: str, suffix: Column) -> None:
        """Move the files to ``folder`` on the same file system, keeping relative paths and appending ``suffix``."""
        folder = qualify_path(self.files.sparkSession, folder)
        if (
            f"{folder}/".startswith(f"{self.root}/")
            or urlsplit(folder)[:2] != urlsplit(self.root)[:2]
        ):
            raise ValueError(
                f"{folder} must lie outside {self.root}, on the same file system"
            )
        moves_df = self.files.select(
            "path", "size_bytes", "modified_ns", suffix.alias("suffix")
        )
        run_on_executors(
            moves_df.repartition(choose_partition_count(moves_df), "path"),
            partial(move_files, self.root, folder),
        )

    def _read(self, blocks_df: DataFrame) -> DataFrame:
        partitioned_df = blocks_df.repartition(
            choose_partition_count(blocks_df), "path", "start"
        )
        contents_df = partitioned_df.mapInArrow(
            partial(read_blocks, self.root),
            f"{blocks_df.schema.toDDL()}, content binary",
        )
        return contents_df.withColumn(
            "lines", split(col("content").cast("string"), "\n")
        )

    def _lines_before(self, blocks_df: DataFrame) -> DataFrame:
        """Count the lines preceding each block, omitting the first block of each file."""
        counts_df = self._read(blocks_df.where("end < size_bytes")).selectExpr(
            "path", "end", "size(lines) - 1 AS line_count"
        )
        running_total = F.sum("line_count").over(
            Window.partitionBy("path").orderBy("end")
        )
        return counts_df.select(
            "path", col("end").alias("start"), running_total.alias("lines_before")
        )


def run_on_executors(df: DataFrame, func: Callable[[Batches], Batches]) -> None:
    """Run ``func`` on every partition of ``df`` for its side effects."""
    df.mapInArrow(func, "path string").write.format("noop").mode("append").save()
