"""Strict parsing of raw text into typed values. Malformed input always becomes null.

Spark's own casts and CSV reader are lenient: they trim, accept partial dates and read ``1046,40`` as 104640.
"""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType

from cardwarden.functions.times import timestamp_literal, seconds_interval
from cardwarden.schemas import AMOUNT, TIME

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r" \d\d:\d\d:\d\d"
_AMOUNT_PATTERN = r"-?\d{1,8}(?:[.,]\d\d?)?"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'

# The epochs of the two Excel date systems, and the serial number of 10000-01-01 in each.
_DAY_ZERO_1900 = datetime(1899, 12, 30)
_SERIAL_END_1900 = 2958466
_DAY_ZERO_1904 = datetime(1904, 1, 1)
_SERIAL_END_1904 = 2957004
# The 1900 system includes the nonexistent 29 February 1900, so earlier serial numbers are one day behind.
_EXCEL_LEAP_DAY_SERIAL = 60


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into an array of fields, preserving quotes. Only lines containing a quote use the slower regex."""
    escaped_sep = re.escape(separator)
    field_pattern = f"({_QUOTED_FIELD_PATTERN}|[^{escaped_sep}]*+){escaped_sep}"
    quote_aware_split = regexp_extract_all(
        concat(line, lit(separator)), lit(field_pattern)
    )
    return when(line.contains('"'), quote_aware_split).otherwise(
        split(line, escaped_sep)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled inner quotes; return null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(
            field.startswith('"') & _matches_fully(field, _QUOTED_FIELD_PATTERN),
            unescaped,
        )
        .otherwise(field)
    )


def parse_time(text: Column, clock_optional: bool = False) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp. With ``clock_optional``, a date alone parses as midnight."""
    return when(
        _matches_fully(
            text,
            (
                f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?"
                if clock_optional
                else _DATE_PATTERN + _TIME_PATTERN
            ),
        ),
        text.try_cast(TIME),
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount with up to eight integer digits and two decimal places, separated by a point or a comma."""
    return when(
        _matches_fully(text, _AMOUNT_PATTERN),
        replace(text, lit(","), lit(".")).try_cast(AMOUNT),
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse raw text as ``data_type`` using the same rules as ingestion."""
    return (
        parse_time(text)
        if data_type == TIME
        else parse_amount(text) if data_type == AMOUNT else text.try_cast(data_type)
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an Excel ISO date cell as a wall-clock timestamp, rounded to the nearest second."""
    tenths = regexp_extract(text, r"\.(\d)", 1)
    truncated = regexp_replace(text, r"\.\d+", "").try_cast(TIME)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}"),
        when(tenths >= "5", truncated + seconds_interval(1)).otherwise(truncated),
    )


def parse_date_serial(text: Column, uses_1904_epoch: Column) -> Column:
    """Parse an Excel serial date as a timestamp, rounded to the nearest second; return null if out of range."""
    serial = text.try_cast("double")

    def days_to_timestamp(epoch: datetime, days: Column, serial_end: int) -> Column:
        elapsed_seconds = F.round(days * 86400)
        interval = elapsed_seconds.cast("long").cast("interval second")
        return when(
            (serial >= 0) & (elapsed_seconds < serial_end * 86400),
            timestamp_literal(epoch) + interval,
        )

    adjusted_days = when(serial < _EXCEL_LEAP_DAY_SERIAL, serial + 1).otherwise(serial)
    return when(
        uses_1904_epoch, days_to_timestamp(_DAY_ZERO_1904, serial, _SERIAL_END_1904)
    ).otherwise(days_to_timestamp(_DAY_ZERO_1900, adjusted_days, _SERIAL_END_1900))
