"""Helpers for matching source file names and extracting metadata from their paths."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_to_date,
    url_decode,
    when,
    year,
)

from cardwarden.schemas import BLACKLIST_FEED, TERMINALS_FEED, TRANSACTIONS_FEED

BATCH_DATE_FORMAT = "ddMMyyyy"

# Naming convention: any file with this suffix is a transactions file; the other feeds are identified by prefix.
TRANSACTIONS_SUFFIX = ".txt"
WORKBOOK_PREFIXES = {
    TERMINALS_FEED: "terminals_",
    BLACKLIST_FEED: "passport_blacklist_",
}


def file_name(path: Column) -> Column:
    """Return the part of the path after the last ``/``."""
    return substring_index(path, "/", -1)


def detect_feed(name: Column) -> Column:
    """Return the feed for a file name, or null. Matching is case-sensitive and the first match wins."""
    feed_expr = when(name.endswith(TRANSACTIONS_SUFFIX), TRANSACTIONS_FEED)
    for feed, prefix in WORKBOOK_PREFIXES.items():
        feed_expr = feed_expr.when(name.startswith(prefix), feed)
    return feed_expr


def feed_glob(feeds: Sequence[str]) -> str:
    """Build a glob matching exactly the file names of ``feeds``, so a stream never consumes another feed's files.

    Globs cannot negate a suffix, so the pattern enumerates each position at which an ending can first differ from it.
    """
    suffix_splits = [
        (char, TRANSACTIONS_SUFFIX[i + 1 :])
        for i, char in enumerate(TRANSACTIONS_SUFFIX)
    ]
    endings = [
        ending for char, tail in suffix_splits for ending in (tail, f"*[!{char}]{tail}")
    ]
    patterns = [
        WORKBOOK_PREFIXES[feed] + ending
        for feed in feeds
        if feed != TRANSACTIONS_FEED
        for ending in endings
    ]
    if TRANSACTIONS_FEED in feeds:
        patterns.append(f"*{TRANSACTIONS_SUFFIX}")
    return "{" + ",".join(patterns) + "}"


def parse_batch_date(name: Column, date_format: str = BATCH_DATE_FORMAT) -> Column:
    """Parse the date between the file name's last ``_`` and the next ``.``; return null if missing or invalid."""
    batch_date = try_to_date(
        regexp_extract(name, r"_([^_.+]*)\.[^_]*\z", 1), date_format
    )
    return when(year(batch_date) > 0, batch_date)


def relative_path(uri: Column, root: str) -> Column:
    """Convert a percent-encoded file URI from Spark to a path relative to the fully qualified folder ``root``."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return substr(
        regexp_replace(decoded, "^([^:/]+):///", "$1:/"), lit(len(root.rstrip("/")) + 2)
    )
