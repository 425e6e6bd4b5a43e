"""Parquet table abstractions, one for each write pattern.

``Table`` supports appends and partition overwrites, ``VersionedTable`` supports atomic full overwrites, and
``KeyedTable`` supports upserts. None of them supports concurrent writers.
"""

import json
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import avg, expr, lit, spark_partition_id
from pyspark.sql.types import BooleanType, StructType

from cardwarden.operators.joins import (
    BYTES_PER_TASK,
    join_dimension,
    choose_partition_count,
)
from cardwarden.operators.shaping import (
    conform_to_schema,
    create_empty_df,
    with_defaults,
)
from cardwarden.schemas import build_schema
from cardwarden.session import limit_listing_parallelism
from cardwarden.storage import files
from cardwarden.storage.scratch import is_within_broadcast_threshold, materialize, tidy

IS_REMOVED = "is_removed"
BUCKET = "bucket"
NULL_DAY_BUCKET = 0

# Skip the shuffle before a write if the average output file would still have at least this many rows.
ROWS_PER_FULL_FILE = 100_000

MergeRule = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A Parquet table with a fixed ``schema``. Input columns are matched by name and extra columns are ignored."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    has_revision: bool = False

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return files.exists(self.spark, self.path)

    def ensure(self) -> None:
        """Create an empty table with a schema file if none exists, or recover from an interrupted ``delete``."""
        if not self.exists():
            files.write_text(
                self.spark, f"{self.path}/_schema.json", self.schema.json()
            )
        elif (backup_version := self._survivors.latest()) and backup_version.note:
            self._restore_survivors()

    def revision(self) -> str:
        """Return a token that changes before the data does, to detect stale summaries. Requires ``has_revision``."""
        return files.read_text(self.spark, f"{self.path}/_revision")

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions`` without listing the files of the others."""
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [self._folder(value) for value in self._stored_among(partitions)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        with limit_listing_parallelism(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return df.selectExpr(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Unlike ``replace_partitions``, this is not idempotent."""
        self._begin_change()
        # With the default attempt id, the commit would also pick up files left behind by a killed append.
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", uuid4().int % 2**31
        )
        writer.mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        files.mark_owned_if_new(self.spark, self.path)
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def reset(self) -> None:
        """Truncate the table, keeping its schema."""
        self.overwrite(create_empty_df(self.spark, self.schema))

    def partition_values(self) -> list[str]:
        """Return the values of the first partition column as strings, using only the directory names."""
        prefix = f"{self.partition_by[0]}="
        return [
            name.removeprefix(prefix)
            for name in files.list_folder(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def replace_partitions(
        self, df: DataFrame, covering: Collection[object] = ()
    ) -> None:
        """Overwrite only the partitions present in ``df``, so reruns are idempotent.

        The old rows stay readable until all new rows have been written. ``covering`` lists partitions that
        must be overwritten even if ``df`` has no rows for them.
        """
        self._begin_change()
        self._swap(self._writer(df), covering)

    def replace_partition(self, value: object, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``, even if it is empty. The write does not shuffle."""
        (partition_col,) = self.partition_by
        self._begin_change()
        self._swap(
            conform_to_schema(
                df.withColumn(partition_col, lit(value)), self.schema
            ).write.partitionBy(partition_col),
            [value],
        )

    def delete(self, keys_df: DataFrame, partitions: Collection[object]) -> None:
        """Delete the rows in ``partitions`` that match a row of ``keys_df`` on all of its columns.

        Spark replaces partitions one at a time, so the retained rows are backed up first. If the overwrite is
        interrupted, the next write restores them from the backup and no data is lost.
        """
        self._begin_change()
        self._survivors.publish(
            join_dimension(
                self.read(partitions), keys_df, keys_df.columns, "left_anti"
            ),
            note="to-restore",
        )
        self._restore_survivors(partitions)

    def prune(self) -> list[str]:
        """Remove backups left by an interrupted ``delete``. See ``VersionedTable.prune``."""
        return self._survivors.prune()

    @property
    def _survivors(self) -> "VersionedTable":
        return VersionedTable(self.spark, f"{self.path}/_survivors", self.schema)

    def _restore_survivors(self, covering: Collection[object] = ()) -> None:
        self._swap(self._writer(self._survivors.read()), covering)
        self._survivors.publish(create_empty_df(self.spark, self.schema))
        self._survivors.prune()

    def _begin_change(self) -> None:
        self.ensure()
        if self.has_revision:
            files.write_text(self.spark, f"{self.path}/_revision", uuid4().hex)

    def _swap(self, writer: DataFrameWriter, covering: Collection[object]) -> None:
        paths = map(self._folder, self._stored_among(covering))
        files_before = {path: files.list_folder(self.spark, path) for path in paths}
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        # Every write generates new file names, so a partition whose listing is unchanged received no rows.
        for path, file_names in files_before.items():
            if files.list_folder(self.spark, path) == file_names:
                create_empty_df(self.spark, self.schema).drop(
                    *self.partition_by
                ).write.mode("overwrite").parquet(path)

    def _stored_among(self, values: Collection[object]) -> list[str]:
        return (
            sorted(
                {str(value) for value in values}.intersection(self.partition_values())
            )
            if values
            else []
        )

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.partition_by[0]}={value}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        conformed_df = conform_to_schema(df, self.schema)
        return (
            _build_partitioned_writer(conformed_df, *self.partition_by)
            if self.partition_by
            else conformed_df.write
        )


class Version(NamedTuple):
    """A published version of a ``VersionedTable`` and the note attached by its writer."""

    number: int
    note: str


@dataclass(frozen=True)
class VersionedTable:
    """A table whose next version is computed from the current one.

    Each version is written to a numbered directory and committed with an empty marker file, so an interrupted
    write leaves either the old or the new version, never a mix. Older versions are retained until pruned.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def numbers(self) -> list[int]:
        """Return the sorted numbers of all version directories, including unpublished ones."""
        matches = (
            re.fullmatch(r"version=(\d+)", name)
            for name in files.list_folder(self.spark, self.path)
        )
        return sorted(int(match[1]) for match in matches if match)

    def latest(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        for version in reversed(self.numbers()):
            for name in files.list_folder(self.spark, self.folder(version)):
                if name.startswith("_published-"):
                    return Version(version, name.removeprefix("_published-"))
        return None

    def next_number(self) -> int:
        """Return the next version number."""
        latest = self.latest()
        return latest.number + 1 if latest else 0

    def folder(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.path}/version={version}"

    def read(self) -> DataFrame:
        """Read the latest published version, or return an empty DataFrame if there is none."""
        latest = self.latest()
        if latest is None:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder(latest.number))

    def publish(self, df: DataFrame, note: str = "") -> None:
        """Publish ``df`` as the next version, overwriting any incomplete write of that version."""
        self.publish_by(
            conform_to_schema(df, self.schema).write.mode("overwrite").parquet,
            self.next_number(),
            note,
        )

    def publish_by(
        self, write_fn: Callable[[str], None], version: int, note: str = ""
    ) -> None:
        """Call ``write_fn`` with the version's directory, then commit the version."""
        files.mark_owned_if_new(self.spark, self.folder(version))
        write_fn(self.folder(version))
        files.write_text(self.spark, f"{self.folder(version)}/_published-{note}")

    def prune(self) -> list[str]:
        """Delete superseded versions written by this run and return the paths of the remaining superseded versions.

        This invalidates any DataFrame that was read from a superseded version.
        """
        current_version = self.next_number() - 1
        superseded = [
            self.folder(version)
            for version in self.numbers()
            if version < current_version
        ]
        return [
            path
            for path in superseded
            if not files.remove_owned_folder(self.spark, path)
        ]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null key, bucketed by ``bucket``, an integer SQL expression over the key.

    An upsert rewrites only the affected buckets, in a new version whose manifest records which version holds each
    of the others. Reads are therefore plain scans, and an interrupted write leaves the previous version intact.
    Rows with the same key are merged by ``merge_rule``; without one, the upserted row replaces the existing row.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    bucket: str
    merge_rule: MergeRule | None = None

    @property
    def versions(self) -> VersionedTable:
        """The underlying versioned table, with one version per write."""
        return VersionedTable(self.spark, self.path, self.schema)

    def buckets(self) -> dict[int, str]:
        """Map each non-empty bucket to its directory, relative to the table path."""
        latest = self.versions.latest()
        if latest is None:
            return {}
        return dict(
            json.loads(
                files.read_text(
                    self.spark, f"{self.versions.folder(latest.number)}/_buckets.json"
                )
            )
        )

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the bucket ids of the keys in ``df``."""
        return {
            bucket for (bucket,) in df.select(expr(self.bucket)).distinct().collect()
        }

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given ``buckets``."""
        paths = [
            f"{self.path}/{subdir}"
            for bucket, subdir in self.buckets().items()
            if buckets is None or bucket in buckets
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self.schema).parquet(*paths)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        affected_buckets: Collection[int] | None = None,
    ) -> None:
        """Upsert ``df`` into the table. Pass ``affected_buckets``, if known, to avoid an extra scan.

        Without a merge rule, a row with ``is_removed`` set deletes its key, and each key may have at most one other
        row. Streams pass their micro-batch id as ``version`` to make replays idempotent.
        """
        if version is not None and version < self.versions.next_number():
            # A stateful stream commits its state only if the micro-batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        changes_df = conform_to_schema(
            with_defaults(df, {IS_REMOVED: lit(False)}),
            build_schema(self.schema, is_removed=BooleanType()),
        )
        with tidy(self.spark):
            if affected_buckets is None and self.buckets():
                changes_df = materialize(changes_df)
                affected_buckets = self.buckets_of(changes_df)
            existing_df, upserts_df = self.read(
                affected_buckets or ()
            ), changes_df.where(f"NOT {IS_REMOVED}").drop(IS_REMOVED)
            if affected_buckets and not self.merge_rule:
                existing_df = join_dimension(
                    existing_df, changes_df.select(*self.keys), self.keys, "left_anti"
                )
            unchanged_buckets = {
                bucket: subdir
                for bucket, subdir in self.buckets().items()
                if bucket not in affected_buckets
            }
            self._publish(
                existing_df.unionByName(upserts_df), unchanged_buckets, version
            )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df`` after applying the merge rule."""
        self._publish(conform_to_schema(df, self.schema), {})

    def prune(self) -> list[str]:
        """Like ``VersionedTable.prune``, but delete only the buckets that a later version has replaced."""
        active_dirs, current_version, superseded = (
            set(self.buckets().values()),
            self.versions.next_number() - 1,
            [],
        )
        for version_dir in (
            f"version={version}"
            for version in self.versions.numbers()
            if version < current_version
        ):
            bucket_dirs = {
                f"{version_dir}/{name}"
                for name in self._bucket_names(f"{self.path}/{version_dir}").values()
            }
            superseded += (
                sorted(bucket_dirs - active_dirs)
                if bucket_dirs & active_dirs
                else [version_dir]
            )
        paths = (f"{self.path}/{subdir}" for subdir in superseded)
        return [
            path for path in paths if not files.remove_owned_folder(self.spark, path)
        ]

    def _publish(
        self,
        df: DataFrame,
        unchanged_buckets: dict[int, str],
        version: int | None = None,
    ) -> None:
        version = self.versions.next_number() if version is None else version
        merged_df = (
            conform_to_schema(self.merge_rule(df), self.schema)
            if self.merge_rule
            else df
        )

        def write_version(path: str) -> None:
            _build_partitioned_writer(
                merged_df.withColumn(BUCKET, expr(self.bucket)), BUCKET
            ).mode("overwrite").parquet(path)
            written_buckets = {
                bucket: f"version={version}/{name}"
                for bucket, name in self._bucket_names(path).items()
            }
            files.write_text(
                self.spark,
                f"{path}/_buckets.json",
                json.dumps(sorted((unchanged_buckets | written_buckets).items())),
            )

        self.versions.publish_by(write_version, version)

    def _bucket_names(self, path: str) -> dict[int, str]:
        names = (
            name
            for name in files.list_folder(self.spark, path)
            if name.startswith(f"{BUCKET}=")
        )
        return {int(name.removeprefix(f"{BUCKET}=")): name for name in names}


def hash_bucket(key: str, num_buckets: int = 16) -> str:
    """Return a SQL expression that hashes ``key`` into ``num_buckets`` buckets. Large buckets span multiple files."""
    return f"pmod(xxhash64({key}), {num_buckets})"


def day_bucket(time_col: str) -> str:
    """Return a SQL expression that buckets by day, matching ``date.toordinal``. Nulls map to ``NULL_DAY_BUCKET``."""
    return f"coalesce(datediff(CAST({time_col} AS date), DATE '0001-01-01') + 1, {NULL_DAY_BUCKET})"


def _build_partitioned_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Build a partitioned writer that avoids small files. Rebalancing also splits partitions too large for one task."""
    if is_within_broadcast_threshold(df):
        df = df.repartition(choose_partition_count(df), *partition_cols)
    elif not _is_clustered_by(df, *partition_cols):
        df = df.hint("rebalance", *partition_cols)
    return df.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "static"
    )


def _is_clustered_by(df: DataFrame, *columns: str) -> bool:
    """Return whether the input files of ``df`` are already clustered by ``columns``. Scans only those columns."""
    if (
        not files.preserves_file_order(df)
        or files.estimate_input_bytes(df) < BYTES_PER_TASK
    ):
        return False
    row_counts_df = (
        df.select(spark_partition_id().alias("_task"), *columns)
        .groupBy("_task", *columns)
        .count()
    )
    return (row_counts_df.agg(avg("count")).first()[0] or 0) >= ROWS_PER_FULL_FILE
