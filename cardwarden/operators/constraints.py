"""Queries that find constraint violations, since Parquet does not enforce constraints.

Each check aggregates map-side first, so even a heavily skewed value shuffles only a few rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, isnotnull, when
from pyspark.sql.types import StringType, StructType

from cardwarden.functions.parsing import parse_as
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import drop_null_rows


class DuplicateKeyError(ValueError):
    """Raised when a table contains duplicate primary keys."""


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with ``row_count`` and ``distinct_rows``, which is 1 for exact duplicates.

    Keys are counted first, so full rows are compared only for duplicate keys.
    """
    distinct_df = join_dimension(df, count_duplicate_keys(df, keys), keys).distinct()
    return distinct_df.groupBy(*keys, "row_count").agg(
        count("*").alias("distinct_rows")
    )


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count``."""
    return (
        drop_null_rows(df, *keys)
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .where("row_count > 1")
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` with an example value if ``key`` has duplicates."""
    duplicate = count_duplicate_keys(df, [key]).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{key} {duplicate[key]!r} occurs {duplicate.row_count} times"
        )


def find_orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each foreign key with no parent row as ``missing_value``, with its ``row_count``. Nulls are allowed."""
    child_keys = drop_null_rows(child, column).selectExpr(
        f"`{column}` AS missing_value", "false AS _is_parent"
    )
    parent_keys = drop_null_rows(parent, parent_column).selectExpr(
        f"`{parent_column}` AS missing_value", "true AS _is_parent"
    )
    # Aggregate over a union, because Spark would push an anti-join below the count and run it on the skewed rows.
    grouped_keys = child_keys.unionByName(parent_keys).groupBy("missing_value")
    key_counts = grouped_keys.agg(
        count("*").alias("row_count"), bool_or("_is_parent").alias("_has_parent")
    )
    return key_counts.where("NOT _has_parent").drop("_has_parent")


def find_width_violations(
    df: DataFrame, default_width: int, widths: Mapping[str, int] | None = None
) -> DataFrame:
    """Return strings that exceed their declared width in code points, grouped by ``column_name`` and ``raw_value``."""
    text_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    limits = {name: (widths or {}).get(name, default_width) for name in text_columns}
    # Check the byte length first: it is cheap and avoids counting characters for nearly every value.
    too_long = {
        n: expr(f"octet_length(`{n}`) > {limit} AND length(`{n}`) > {limit}")
        for n, limit in limits.items()
    }
    width_expr = "map({})[column_name]".format(
        ", ".join(f"'{name}', {limit}" for name, limit in limits.items())
    )
    return _count_invalid_values(df, too_long).selectExpr(
        "column_name",
        "raw_value",
        "length(raw_value) AS value_length",
        f"{width_expr} AS declared_width",
        "row_count",
    )


def find_type_violations(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Return values that become null when parsed with ``schema``, grouped by ``column_name`` and ``raw_value``."""
    invalid_conditions = {
        f.name: isnotnull(f.name) & parse_as(col(f.name), f.dataType).isNull()
        for f in schema
    }
    return _count_invalid_values(raw_df, invalid_conditions)


def _count_invalid_values(
    df: DataFrame, invalid_conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the invalid values of each column in a single scan."""
    invalid_df = df.where(reduce(or_, invalid_conditions.values())).select(
        *(
            when(is_invalid, col(name).cast("string")).alias(name)
            for name, is_invalid in invalid_conditions.items()
        )
    )
    return (
        invalid_df.unpivot([], list(invalid_conditions), "column_name", "raw_value")
        .where("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )
