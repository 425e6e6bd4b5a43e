"""Merge rules that reduce keyed tables to one row per key.

Each rule is commutative and associative, so a stored result can be merged with new data in place of the rows it
was aggregated from.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct

from cardwarden.schemas import TRANSACTION


def latest_delivery(transactions: DataFrame) -> DataFrame:
    """Deduplicate by ``trans_id``, keeping the row from the latest batch and the earliest ``first_batch_dt``.

    Ties within a batch are broken by taking the greatest row, with nulls sorting lowest.
    """
    latest_record = F.max(struct("batch_dt", *TRANSACTION.names[1:])).alias("winner")
    merged_df = transactions.groupBy("trans_id").agg(
        latest_record, F.min("first_batch_dt").alias("first_batch_dt")
    )
    return merged_df.select("trans_id", "winner.*", "first_batch_dt")


def widest_listing(listings: DataFrame) -> DataFrame:
    """Return the first and last entry time and batch date for each passport."""
    min_aggs = (
        F.min(name).alias(name) for name in ("first_entry_dt", "first_batch_dt")
    )
    max_aggs = (F.max(name).alias(name) for name in ("last_entry_dt", "last_batch_dt"))
    return listings.groupBy("passport_num").agg(*min_aggs, *max_aggs)


def first_listing(cards: DataFrame) -> DataFrame:
    """Return the holder's passport for each card, with the earliest batch date and micro-batch that blacklisted it."""
    return cards.groupBy("card_num").agg(
        *(F.min(name).alias(name) for name in ("passport", "listed_dt", "listed_in"))
    )


def earliest_use(uses: DataFrame) -> DataFrame:
    """Return each card's earliest ``trans_date`` and the number of rows tied at that timestamp."""
    counts_df = uses.groupBy("card_num", "trans_date").agg(
        F.sum("tied_count").alias("tied_count")
    )
    return counts_df.groupBy("card_num").agg(
        F.min("trans_date").alias("trans_date"),
        min_by("tied_count", "trans_date").alias("tied_count"),
    )


def earliest_hit(findings: DataFrame) -> DataFrame:
    """Return each passport's earliest ``event_dt``, the number of hits tied at that timestamp and its total hits."""
    hit_count = F.sum("hit_count").alias("hit_count")
    counts_df = findings.groupBy("passport", "event_dt").agg(
        F.sum("tied_count").alias("tied_count"), hit_count
    )
    return counts_df.groupBy("passport").agg(
        F.min("event_dt").alias("event_dt"),
        min_by("tied_count", "event_dt").alias("tied_count"),
        hit_count,
    )
