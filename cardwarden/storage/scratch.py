"""Scratch tables for intermediate results, stored in the shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardwarden.storage import files

# This run's subfolder within the shared checkpoint folder.
_SCRATCH_FOLDER_NAME = f"cardwarden-{uuid4().hex}"

# Paths of the scratch tables written inside the innermost ``tidy`` block.
_scratch_paths: ContextVar[list[str]] = ContextVar("written")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwarden-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``. What is written there lasts until the application ends."""
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/{_SCRATCH_FOLDER_NAME}"
    files.make_temporary_folder(spark, folder)
    return f"{folder}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write and reload ``rows`` to truncate lineage and get accurate size statistics. No-op for plain scans."""
    return rows if files.is_plain_scan(rows) else freeze(rows)


def freeze(rows: DataFrame) -> DataFrame:
    """Snapshot ``rows`` to a scratch table, even for a plain scan, to isolate them from later source changes."""
    return _write_scratch_table(_scratch_paths.get([]), rows)


def _write_scratch_table(written: list[str], rows: DataFrame) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    written.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def tidy(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the scratch tables that were materialized inside the block.

    Jobs that persist their results use this so that streaming and daily runs do not fill the checkpoint folder.
    Yields a function that materializes a DataFrame in the enclosing scope, so it remains available after the block.
    """
    materialize_in_outer_scope = partial(_write_scratch_table, _scratch_paths.get([]))
    written: list[str] = []
    token = _scratch_paths.set(written)
    try:
        yield materialize_in_outer_scope
    finally:
        _scratch_paths.reset(token)
        for path in written:
            files.remove_owned_folder(spark, path)


class SingleEntryCache:
    """Cache the result of ``build`` for the most recent key. Its scratch tables survive ``tidy`` until eviction."""

    def __init__(self, spark: SparkSession, build: Callable[[Any], Any]):
        self._spark, self._build = spark, build
        self._results: dict[Any, Any] = {}
        self._tables: list[str] = []

    def __call__(self, key: Any) -> Any:
        if key not in self._results:
            self._results.clear()
            while self._tables:
                files.remove_owned_folder(self._spark, self._tables.pop())
            isolated_context = copy_context()
            isolated_context.run(_scratch_paths.set, self._tables)
            self._results[key] = isolated_context.run(self._build, key)
        return self._results[key]


def is_within_broadcast_threshold(rows: DataFrame, shares: int = 1) -> bool:
    """Return whether the total input size of ``rows``, divided by ``shares``, is within the broadcast threshold.

    This is the check Spark applies to a scan, and it does not trigger a job. It also holds after filters,
    aggregations and many-to-one joins, but not after exploding rows or adding large columns.
    """
    return files.estimate_input_bytes(rows) <= shares * files.get_broadcast_threshold(
        rows.sparkSession
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless the inputs are small enough that recomputing is cheaper."""
    return rows if is_within_broadcast_threshold(rows) else materialize(rows)
