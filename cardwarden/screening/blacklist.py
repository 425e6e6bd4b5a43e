"""Match clients against the passport blacklist, deduplicated by passport number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cardwarden.functions.people import passport_digits
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import drop_null_rows


def listings(blacklist: DataFrame) -> DataFrame:
    """Return one row per blacklisted passport, with its ``first_entry_dt`` and ``first_batch_dt``."""
    return (
        drop_null_rows(blacklist, "passport_num")
        .groupBy("passport_num")
        .agg(
            F.min("entry_dt").alias("first_entry_dt"),
            F.min("batch_dt").alias("first_batch_dt"),
        )
    )


def find_blacklisted_clients(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return clients whose passport number exactly matches a blacklist entry, regardless of dates."""
    return join_dimension(
        clients,
        listings(blacklist).select("passport_num"),
        ["passport_num"],
        "left_semi",
    )


def with_blacklist_status(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``is_listed`` to every client, plus ``first_entry_dt`` and ``first_batch_dt`` for blacklisted passports."""
    blacklisted = listings(blacklist).withColumn("is_listed", lit(True))
    return join_dimension(clients, blacklisted, ["passport_num"], "left").fillna(
        {"is_listed": False}
    )


def find_format_mismatches(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find clients with no exact match whose passport digits are blacklisted in another format (``listed_as``)."""
    listing_stats = (
        drop_null_rows(blacklist, "passport_num")
        .groupBy("passport_num")
        .agg(
            count("*").alias("listing_count"), F.min("entry_dt").alias("first_entry_dt")
        )
    )
    normalized_clients = clients.select(
        "client_id", "passport_num", passport_digits().alias("digits")
    )
    unmatched = join_dimension(
        normalized_clients,
        listing_stats.select("passport_num"),
        ["passport_num"],
        "left_anti",
    )
    normalized_listings = listing_stats.withColumn(
        "digits", passport_digits()
    ).withColumnRenamed("passport_num", "listed_as")
    mismatches = join_dimension(unmatched, normalized_listings, ["digits"])
    return mismatches.select(
        "client_id", "listed_as", "passport_num", "listing_count", "first_entry_dt"
    )
