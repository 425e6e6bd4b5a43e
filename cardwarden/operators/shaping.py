"""Helpers for conforming DataFrames to a table schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def conform_to_schema(
    df: DataFrame, schema: StructType, by_position: bool = False
) -> DataFrame:
    """Select, reorder and cast columns to ``schema``, matching them by name or by position.

    A missing column raises an error, as does an invalid cast in ANSI mode.
    """
    named_df = df.toDF(*schema.names) if by_position else df
    return named_df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in existing_columns
        }
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
