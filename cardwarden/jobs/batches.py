"""Batch date helpers. Jobs collect only batch dates to the driver, since there is at most one per calendar day."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit

from cardwarden.operators.shaping import drop_null_rows
from cardwarden.storage.notes import JsonStateFile
from cardwarden.storage.tables import Table


@dataclass(frozen=True)
class PersistentDateSet:
    """A set of dates persisted across runs."""

    note: JsonStateFile

    def read(self) -> set[date]:
        """Return the stored dates."""
        return set(map(date.fromisoformat, self.note.read() or ()))

    def add(self, days: Iterable[date]) -> None:
        """Add dates to the set."""
        self.note.write(sorted(map(str, self.read().union(days))))

    def discard(self, days: Iterable[date | None]) -> None:
        """Remove dates from the set."""
        self.note.write(sorted(map(str, self.read().difference(days))))


def collect_distinct_dates(df: DataFrame, column: str = "batch_dt") -> list[date]:
    """Collect the distinct non-null dates in ``column``, in ascending order."""
    return sorted(
        day for (day,) in drop_null_rows(df, column).select(column).distinct().collect()
    )


def list_partition_dates(table: Table) -> list[date]:
    """List a table's partition dates in order, excluding the partition for undated rows."""
    return [
        date.fromisoformat(value)
        for value in table.partition_values()
        if value[0].isdigit()
    ]


def date_filter(days: Collection[date | None], column: str = "batch_dt") -> Column:
    """Build a predicate for ``column`` in ``days`` that supports partition and file pruning. None matches null."""
    literals = ", ".join(f"DATE '{day}'" for day in days if day)
    predicate = expr(f"{column} IN ({literals})") if literals else lit(False)
    return predicate | isnull(column) if None in days else predicate


def chunk_dates(days: Sequence[date], size: int) -> list[Sequence[date]]:
    """Split ``days`` into consecutive chunks of at most ``size`` dates."""
    return [days[start : start + size] for start in range(0, len(days), size)]
