"""Split feed reader output into valid and rejected records.

A reader returns a single DataFrame so that each file is read only once. Every row has a ``batch_dt`` and ``path``.
It is either a typed record or, if ``reason`` is set, a rejected record whose raw text is in ``record``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cardwarden.operators.shaping import conform_to_schema, with_defaults
from cardwarden.schemas import QUARANTINE, REJECTION


def get_valid_records(reader_output: DataFrame) -> DataFrame:
    """Return the valid, typed records from a reader's output."""
    return reader_output.where("reason IS NULL").drop(*REJECTION.names)


def get_rejected_records(reader_output: DataFrame, feed: str) -> DataFrame:
    """Return the rejected records from a reader's output, in the quarantine schema."""
    return to_quarantine_rows(
        reader_output.where("reason IS NOT NULL"), feed, col("reason"), col("record")
    )


def to_quarantine_rows(
    df: DataFrame,
    feed: str | Column,
    reason: str | Column,
    record: Column | None = None,
) -> DataFrame:
    """Conform ``df`` to the quarantine schema, preserving ``path``, ``batch_dt`` and ``row_count`` if present."""
    annotated = df.withColumns(
        {"feed": lit(feed), "reason": lit(reason), "record": lit(record)}
    )
    null_literal = lit(None)
    return conform_to_schema(
        with_defaults(
            annotated,
            {"path": null_literal, "batch_dt": null_literal, "row_count": lit(1)},
        ),
        QUARANTINE,
    )
