"""Helpers for building small DataFrames and comparing results as multisets of rows."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardwarden.sources.extract import TABLE_SCHEMAS

# Make Spark treat every input as large: disable automatic broadcast joins and split each file across several tasks.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "1024",
}

at = datetime.fromisoformat
day = date.fromisoformat


def create_arrow_table(schema, rows):
    """Create an Arrow table from dicts or from tuples in column order. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def to_multiset(rows, *columns):
    """Count the occurrences of each row in a DataFrame or iterable. Floats are rounded to nine decimal places."""
    if hasattr(rows, "collect"):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def values(df, column):
    """Collect one column as a sorted list, nulls first."""
    return sorted(
        (value for (value,) in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table of an extract."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changes):
    """Override Spark session configuration for the duration of a block."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
