"""File system and query plan helpers that PySpark exposes only through the JVM. None of them read table rows."""

from pyspark.sql import DataFrame, SparkSession

# Folders created by this run. The library never deletes anything outside them.
_owned_folders: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves the same way on every cluster node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker or metadata file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def mark_owned_if_new(spark: SparkSession, path: str) -> None:
    """Mark a folder as owned by this run if it does not exist yet. Call this before writing to it."""
    if not exists(spark, path):
        _owned_folders.add(path)


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if this run created it or its parent, and return whether it was deleted."""
    if not {path, path.rpartition("/")[0]} & _owned_folders:
        return False
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
    _owned_folders.discard(path)
    return True


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Do nothing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        _owned_folders.add(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df``. Spark reports a very large default for inputs of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a file scan with no transformations, so its input size is its actual size."""
    return df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"


def preserves_file_order(df: DataFrame) -> bool:
    """Return whether ``df`` only filters and projects a file scan, so its row order is deterministic."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.nodeName() == "LogicalRelation"


def find_source_relation(df: DataFrame) -> DataFrame | None:
    """Select the columns of ``df`` from their source relation, before any filters or joins.

    Return None if no single relation provides all the columns.
    """
    plan = df._jdf.queryExecution().analyzed()
    spark = df.sparkSession
    leaves = plan.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if plan.outputSet().subsetOf(leaf.outputSet()):
            source_jdf = getattr(
                spark._jvm, "org.apache.spark.sql.classic.Dataset"
            ).ofRows(spark._jsparkSession, leaf)
            return DataFrame(source_jdf, spark).select(*df.columns)
    return None


def has_shuffle(df: DataFrame) -> bool:
    """Return whether computing ``df`` requires a shuffle, ignoring the build side of broadcast hash joins."""
    stack = [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "BroadcastHashJoin":
            stack.append(
                node.right()
                if node.buildSide().toString() == "BuildLeft"
                else node.left()
            )
        elif node.nodeName().endswith(("Join", "Aggregate", "Window", "Exchange")):
            return True
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return False


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
