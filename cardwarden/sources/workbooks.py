"""Readers for the two spreadsheet feeds: terminal snapshots and the passport blacklist."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardwarden.functions.parsing import parse_date_serial, parse_iso_time, parse_time
from cardwarden.schemas import BLACKLIST_FEED, FEED_SCHEMAS, TERMINALS_FEED
from cardwarden.sources import xlsx
from cardwarden.sources.landing import Landing

UNREADABLE = "unreadable_workbook"

# Pickle the decoder by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(xlsx)


def read_terminals(landing: Landing) -> DataFrame:
    """Read id, type, city and address as raw strings from columns A to D of all terminal workbooks."""
    return _read_sheets(landing, TERMINALS_FEED).drop("first_kind", "is_1904")


def read_blacklist(landing: Landing) -> DataFrame:
    """Read all blacklist workbooks, parsing ``entry_dt`` in column A from an Excel serial date or ISO string."""
    raw_value = col("entry_dt")
    cell_type = col("first_kind")
    entry_dt = (
        when(cell_type == xlsx.NUMBER, parse_date_serial(raw_value, col("is_1904")))
        .when(cell_type == xlsx.ISO_DATE, parse_iso_time(raw_value))
        .otherwise(parse_time(raw_value, clock_optional=True))
    )
    return (
        _read_sheets(landing, BLACKLIST_FEED)
        .withColumn("entry_dt", entry_dt)
        .drop("first_kind", "is_1904")
    )


def _read_sheets(landing: Landing, feed: str) -> DataFrame:
    """Decode a feed's workbooks in parallel into string columns, emitting one reject row per unreadable file."""
    columns = FEED_SCHEMAS[feed].names
    decoded_df = landing.of_feed(feed).map_contents(
        partial(xlsx.decode_workbooks, width=len(columns)), xlsx.SHEET_ROW_SCHEMA
    )
    return decoded_df.where("cells IS NOT NULL OR error != ''").selectExpr(
        *(f"cells[{index}] AS {name}" for index, name in enumerate(columns)),
        "batch_dt",
        "path",
        f"if(error = '', NULL, '{UNREADABLE}') AS reason",
        "nullif(error, '') AS record",
        "first_kind",
        "is_1904",
    )
