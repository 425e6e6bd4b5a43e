"""Read transaction files: an ignored header line, then one record of seven ``;``-delimited fields per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardwarden.functions.parsing import (
    parse_amount,
    parse_as,
    parse_time,
    split_fields,
    unquote,
)
from cardwarden.operators.constraints import find_type_violations
from cardwarden.schemas import TEXT_WIDTH, TRANSACTION, TRANSACTIONS_FEED
from cardwarden.sources.landing import Landing

FIELDS = TRANSACTION.names
SEPARATOR = ";"


def read_transactions(landing: Landing) -> DataFrame:
    """Read valid and rejected records from all transaction files, mapping fields to columns by position.

    Missing, empty and malformed fields become null. A line with too many fields cannot be aligned with the
    schema, so the whole line is rejected.
    """
    typed_columns = (
        parse_as(col(field.name), field.dataType).alias(field.name)
        for field in TRANSACTION
    )
    is_rejected = col("field_count") > len(FIELDS)
    reason = when(is_rejected, "too_many_fields")
    record = when(is_rejected, col("line"))
    return _split_lines(landing).select(
        *typed_columns,
        "batch_dt",
        "path",
        reason.alias("reason"),
        record.alias("record"),
    )


def find_malformed_values(landing: Landing) -> DataFrame:
    """Count the malformed timestamps and amounts that load as null, by ``column_name`` and ``raw_value``."""
    return find_type_violations(
        _split_lines(landing).where(col("field_count") <= len(FIELDS)), TRANSACTION
    )


def find_transaction_file_violations(landing: Landing) -> DataFrame:
    """Return schema violations in the raw files, by ``path``, ``line_no`` and ``column_name``.

    A line with the wrong number of fields is reported once, as its fields may be shifted. Otherwise, each
    malformed timestamp or amount and each string over the length limit is reported. Empty fields are allowed.
    """
    checks = {name: (f"length({name}) > {TEXT_WIDTH}", "too_long") for name in FIELDS}
    checks["trans_date"] = (
        "trans_date IS NOT NULL AND parsed_time IS NULL",
        "bad_timestamp",
    )
    checks["amt"] = ("amt IS NOT NULL AND parsed_amount IS NULL", "bad_amount")

    def build_violation_expr(column: str, problem: str) -> str:
        return f"struct('{column}' AS column_name, '{problem}' AS problem, {column} AS raw_value)"

    field_checks_sql = ", ".join(
        f"if({condition}, {build_violation_expr(name, problem)}, NULL)"
        for name, (condition, problem) in checks.items()
    )
    violations_expr = f"if(field_count = {len(FIELDS)}, array({field_checks_sql}), array({build_violation_expr('line', 'field_count')}))"
    return (
        _split_lines(landing, numbered=True)
        .withColumns(
            {
                "parsed_time": parse_time(col("trans_date")),
                "parsed_amount": parse_amount(col("amt")),
            }
        )
        .selectExpr("path", "line_no", f"explode({violations_expr}) AS finding")
        .where("finding IS NOT NULL")
        .select("path", "line_no", "finding.*")
    )


def _split_lines(landing: Landing, numbered: bool = False) -> DataFrame:
    """Split each non-empty line after the header into string columns and add its ``field_count``."""
    data_lines = (
        landing.of_feed(TRANSACTIONS_FEED)
        .lines(numbered)
        .where("NOT is_first AND line != ''")
    )
    tokenized_lines = data_lines.withColumn(
        "fields", split_fields(col("line"), SEPARATOR)
    )
    field_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(FIELDS)
    )
    raw_records = tokenized_lines.selectExpr(
        *data_lines.columns, "size(fields) AS field_count", *field_exprs
    )
    return raw_records.withColumns({name: unquote(col(name)) for name in FIELDS})
