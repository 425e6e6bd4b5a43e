"""Tests for idempotency and failure recovery in tables and their dimension and fact load jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when
from cardwarden.jobs.staging import reset_staging
from cardwarden.schemas import INT, TEXT, build_schema
from cardwarden.session import run_concurrently
from cardwarden.storage import files
from cardwarden.storage.notes import JsonStateFile
from cardwarden.storage.scratch import (
    materialize,
    new_scratch_path,
    get_checkpoint_folder,
    tidy,
)
from cardwarden.storage.tables import KeyedTable, hash_bucket
from tests.support.faults import Stopped, fail_before
from tests.support.frames import to_multiset, create_df, values

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=INT)


def with_write_failure(df, column):
    """Return a DataFrame that raises in every partition except the first, so writing it fails partway."""
    failing_expr = when(spark_partition_id() == 0, col(column)).otherwise(
        raise_error("stop")
    )
    return df.repartition(4).withColumn(column, failing_expr)


def test_ensure_creates_table_with_schema_and_preserves_existing_data(spark, warehouse):
    table = warehouse.table("pairs", KEY_VALUE_SCHEMA, "key")
    table.ensure()
    assert (
        table.exists()
        and table.read().schema == KEY_VALUE_SCHEMA
        and table.read().isEmpty()
    )
    table.append(create_df(spark, "value int, ignored int, key string", [(1, 0, "a")]))
    table.ensure()
    assert to_multiset(table.read()) == to_multiset([("a", 1)])
    table.reset()
    assert table.read().schema == KEY_VALUE_SCHEMA and table.read().isEmpty()


def test_replace_partitions_overwrites_only_listed_or_incoming_partitions(
    spark, warehouse, at_both_sizes
):
    table = warehouse.table("pairs", KEY_VALUE_SCHEMA, "key")
    table.replace_partitions(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), ("c", 3), (None, 4)])
    )
    table.replace_partitions(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 5), ("a", 5)]),
        covering=["a", "b", "d"],
    )
    assert to_multiset(table.read()) == to_multiset(
        [("a", 5), ("a", 5), ("c", 3), (None, 4)]
    )


def test_append_ignores_uncommitted_files_from_killed_job(spark, warehouse):
    table = warehouse.table("pairs", KEY_VALUE_SCHEMA)
    create_df(spark, KEY_VALUE_SCHEMA, [("left by a killed job", 0)]).write.parquet(
        f"{table.path}/_temporary/0/task_0_0_m_0"
    )
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [("new", 1)]))
    assert values(table.read(), "key") == ["new"]


def test_version_is_visible_only_after_publish(spark, warehouse):
    table = warehouse.versioned_table("pairs", KEY_VALUE_SCHEMA)
    table.publish(create_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]), note="first")
    create_df(spark, KEY_VALUE_SCHEMA, [("left by a stopped run", 0)]).write.parquet(
        table.folder(1)
    )
    assert table.latest() == (0, "first") and values(table.read(), "key") == ["old"]
    table.publish(table.read().withColumn("key", lit("new")))
    assert table.latest() == (1, "") and values(table.read(), "key") == ["new"]


def test_keyed_table_applies_upserts_and_deletes_idempotently(
    spark, tmp_path, at_both_sizes
):
    table, expected = (
        KeyedTable(
            spark, str(tmp_path / "keyed"), KEY_VALUE_SCHEMA, ("key",), "ascii(key) % 3"
        ),
        {},
    )
    batches = [
        {"a": 0, "b": 0, "c": 0},
        {"a": 1, "b": None},
        {"b": 2, "d": 2},
        {"c": None, "a": 3},
        {},
        {"d": None},
    ]
    for version, batch in enumerate(batches):
        rows = [(key, value, value is None) for key, value in batch.items()]
        changes_df = create_df(spark, "key string, value int, is_removed boolean", rows)
        table.upsert(changes_df)
        table.upsert(changes_df, version)
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert to_multiset(table.read()) == to_multiset(expected.items())


def test_merge_function_does_not_double_count_replayed_batches(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = KeyedTable(
        spark,
        str(tmp_path / "totals"),
        KEY_VALUE_SCHEMA,
        ("key",),
        hash_bucket("key", 2),
        sum_by_key,
    )
    for version in (0, 1, 2, 2, 3):
        table.upsert(
            create_df(
                spark, KEY_VALUE_SCHEMA, [("all", 1), ("all", 1), (str(version), 1)]
            ),
            version,
        )
    assert to_multiset(table.read()) == to_multiset(
        [("all", 8), ("0", 1), ("1", 1), ("2", 1), ("3", 1)]
    )


def test_delete_recovers_from_interrupted_swap_without_data_loss(spark, warehouse):
    table = warehouse.table("pairs", KEY_VALUE_SCHEMA, "key")
    table.append(
        create_df(
            spark,
            KEY_VALUE_SCHEMA,
            [("a", 1), ("a", 2), ("a", None), ("b", 2), ("c", 2)],
        )
    )
    to_delete_df = create_df(spark, "value int", [(2,)])
    with fail_before(
        "cardwarden.storage.tables.Table._swap", lambda *_: True
    ), pytest.raises(Stopped):
        table.delete(to_delete_df, ["a", "b"])
    # Simulate the worst case: Spark has cleared a partition but not yet moved the new files in.
    to_delete_df.limit(0).write.mode("overwrite").parquet(f"{table.path}/key=a")
    table.delete(to_delete_df, ["a", "b"])
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("a", None), ("c", 2)])


def test_state_file_keeps_previous_value_after_truncated_write(spark, tmp_path):
    state_file = JsonStateFile(spark, str(tmp_path / "note"))
    assert state_file.read() is None
    state_file.write(["first"])
    files.write_text(spark, f"{state_file.path}.0.json", '[2, ["sec')
    assert state_file.read() == ["first"]


def test_tidy_removes_only_scratch_tables_created_in_its_scope(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    outer_df = materialize(spark.range(3))
    with tidy(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize(outer_df.where("id > 0"))
        )
        assert get_data_dir(scoped_df).exists() and get_data_dir(
            materialize(outer_df)
        ) == get_data_dir(outer_df)
    assert get_data_dir(outer_df).exists() and not get_data_dir(scoped_df).exists()


def test_checkpoint_dir_is_required_on_cluster():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_checkpoint_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:/shared"})
        )
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_cluster_session({}))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {new_scratch_path(spark, "rows") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith(f"{get_checkpoint_folder(spark)}/cardwarden-") for path in paths
    )
