"""Tests for how often a large fact table is scanned and shuffled during warehouse loading and rule evaluation."""

import re
from cardwarden.schemas import TERMINAL_HISTORY
from cardwarden.storage.scratch import materialize
from cardwarden.storage.tables import Table, _is_clustered_by
from tests.support.frames import at, to_multiset


def test_clustered_rows_are_written_without_shuffle(spark, tmp_path):
    columns = (
        "sha2(string(id), 256) AS text",
        "id DIV 200000 AS run",
        "id % 50 AS scattered",
    )
    df = materialize(spark.range(400_000, numPartitions=2).selectExpr(*columns))
    assert _is_clustered_by(df, "run") and not _is_clustered_by(df, "scattered")
    table = Table(spark, str(tmp_path / "table"), df.schema, ("run",))
    table.append(df)
    assert len(table.read().inputFiles()) == 2
    assert to_multiset(table.read().groupBy("run").count()) == to_multiset(
        [(0, 200_000), (1, 200_000)]
    )
