"""Timezone-independent date and timestamp arithmetic.

``date_format``, ``date_trunc`` and ``unix_timestamp`` convert through the session time zone and shift wall-clock
times that fall into a daylight-saving gap. The expressions here avoid this by staying in ``timestamp_ntz``.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    hour,
    lit,
    make_dt_interval,
    substring_index,
)

# Sentinel end timestamp that marks an SCD2 version as still open.
OPEN_END_TIMESTAMP = datetime(2999, 12, 31, 23, 59, 59)

EPOCH = datetime(1970, 1, 1)
NIGHT_END_HOUR = 6


def timestamp_literal(moment: datetime) -> Column:
    """Return a wall-clock time as a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def open_end_literal() -> Column:
    """Return the ``effective_to`` sentinel for an open SCD2 version."""
    return timestamp_literal(OPEN_END_TIMESTAMP)


def run_timestamp(run_ts: datetime | None = None) -> Column:
    """Return a fixed timestamp for a run: ``run_ts``, or the current UTC time truncated to seconds."""
    return timestamp_literal(
        run_ts or datetime.now(UTC).replace(microsecond=0, tzinfo=None)
    )


def close_of_business(day: date) -> datetime:
    """Return the last second of ``day``, used as its report timestamp."""
    return datetime.combine(day, time(23, 59, 59))


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr(f"INTERVAL {seconds} SECONDS")


def second_before(moment: Column) -> Column:
    """Subtract one second from ``moment``, giving the inclusive end of the preceding interval."""
    return moment - seconds_interval(1)


def day_of(column: str) -> Column:
    """Return the date part of a timestamp column."""
    return col(column).cast("date")


def start_of_day(day: Column) -> Column:
    """Return 00:00:00 on ``day``."""
    return day.cast("timestamp_ntz")


def end_of_day(day: Column) -> Column:
    """Return 23:59:59 on ``day``."""
    return second_before(start_of_day(date_add(day, 1)))


def start_of_hour(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(day_of(column)) + make_dt_interval(lit(0), hour(column))


def epoch_seconds(column: str) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (col(column) - timestamp_literal(EPOCH)).cast("long")


def format_timestamp(column: str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Exports use strings because the open-end sentinel overflows in pandas."""
    return substring_index(col(column).cast("string"), ".", 1)


def date_array_literal(days: Iterable[date]) -> Column:
    """Return ``days`` as an ``array<date>`` literal."""
    return expr("array({})".format(", ".join(f"DATE '{day}'" for day in days))).cast(
        "array<date>"
    )
