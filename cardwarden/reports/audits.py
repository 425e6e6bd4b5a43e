"""Data-quality audits of the bank's tables. Multi-table audits take a function that reads a table by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from cardwarden.operators.constraints import (
    find_duplicate_keys,
    find_orphan_keys,
    find_width_violations,
)
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.sequences import with_preceding_max
from cardwarden.operators.shaping import union_by_name, drop_null_rows
from cardwarden.schemas import SNAPSHOT_ADDRESS_WIDTH, TEXT_WIDTH, TRANSACTION

TableReader = Callable[[str], DataFrame]

# Table name -> (batch date column, key column that should be unique within a batch).
FEED_KEYS = {
    "terminal_snapshots": ("snapshot_dt", "terminal_id"),
    "passport_blacklist": ("batch_dt", "passport_num"),
    "card_transactions": ("batch_dt", "trans_id"),
}

# Relationship name -> (child table, child column, parent table, parent column).
FOREIGN_KEYS = {
    "transaction_card": ("card_transactions", "card_num", "bank_cards", "card_num"),
    "transaction_terminal": (
        "card_transactions",
        "terminal",
        "terminal_history",
        "terminal_id",
    ),
    "card_account": ("bank_cards", "account_num", "bank_accounts", "account_num"),
    "account_client": ("bank_accounts", "client", "bank_clients", "client_id"),
    "blacklist_client": (
        "passport_blacklist",
        "passport_num",
        "bank_clients",
        "passport_num",
    ),
}

# Table name -> per-column overrides of the default string width.
COLUMN_WIDTHS = {
    "bank_cards": {},
    "bank_accounts": {},
    "bank_clients": {},
    "card_transactions": {},
    "passport_blacklist": {},
    "terminal_snapshots": {"terminal_address": SNAPSHOT_ADDRESS_WIDTH},
    "terminal_history": {},
}


def audit_duplicate_keys(read_table: TableReader) -> DataFrame:
    """Find duplicate keys within each feed batch. ``distinct_rows`` above 1 means that the rows conflict."""
    return union_by_name(
        *(
            find_duplicate_keys(read_table(name), [date_column, key]).selectExpr(
                f"'{name}' AS source_table",
                f"{date_column} AS batch_dt",
                f"{key} AS key_value",
                "row_count",
                "distinct_rows",
            )
            for name, (date_column, key) in FEED_KEYS.items()
        )
    )


def audit_foreign_keys(read_table: TableReader) -> DataFrame:
    """Find orphaned values for each of the five foreign keys."""
    return union_by_name(
        *(
            find_orphan_keys(
                read_table(child), column, read_table(parent), parent_column
            ).selectExpr(f"'{name}' AS relationship", "*")
            for name, (child, column, parent, parent_column) in FOREIGN_KEYS.items()
        )
    )


def audit_column_widths(read_table: TableReader) -> DataFrame:
    """Find string values that exceed their declared column width."""
    return union_by_name(
        *(
            find_width_violations(read_table(name), TEXT_WIDTH, widths).selectExpr(
                f"'{name}' AS source_table", "*"
            )
            for name, widths in COLUMN_WIDTHS.items()
        )
    )


def audit_history(history: DataFrame, key: str) -> DataFrame:
    """Find invalid versions in an SCD Type 2 history and label each with the first ``problem`` that applies.

    ``null_key`` and ``inverted`` are row-level checks. Among the remaining versions, an ``overlap`` starts before
    all earlier versions of its key have ended, and a ``gap`` starts late although the key was not deleted.
    """
    row_check = f"CASE WHEN `{key}` IS NULL THEN 'null_key' WHEN effective_to < effective_from THEN 'inverted' END"
    versions = history.select(
        "id", key, "effective_from", "effective_to", "deleted_flg"
    )
    row_checked = versions.withColumn("problem", expr(row_check))
    order_by = ["effective_from", "id"]
    preceding_columns = {
        "covered_to": col("effective_to"),
        "previous": struct(*order_by, "deleted_flg"),
    }
    sequence_check = """CASE
        WHEN effective_from <= covered_to THEN 'overlap'
        WHEN effective_from > covered_to + INTERVAL 1 SECOND AND previous.deleted_flg != 1 THEN 'gap'
    END"""
    sequenced = with_preceding_max(
        row_checked.where("problem IS NULL"), [key], order_by, preceding_columns
    )
    sequence_checked = sequenced.withColumn("problem", expr(sequence_check)).drop(
        *preceding_columns
    )
    return (
        row_checked.unionByName(sequence_checked)
        .where("problem IS NOT NULL")
        .select("id", key, "effective_from", "problem")
    )


def compute_batch_control_totals(transactions: DataFrame) -> DataFrame:
    """Compute each batch's row count, total amount and counts of late, early, resent and incomplete rows."""
    delay_days = "datediff(batch_dt, date(trans_date))"
    totals = transactions.groupBy("batch_dt").agg(
        expr("count(*) AS row_count"),
        expr("sum(amt) AS amt_total"),
        expr(f"count_if({delay_days} > 0) AS late_rows"),
        expr(f"count_if({delay_days} < 0) AS early_rows"),
        expr(f"max({delay_days}) AS max_delay_days"),
        count_if(
            expr(" OR ".join(f"{name} IS NULL" for name in TRANSACTION.names))
        ).alias("incomplete_rows"),
    )
    deliveries = drop_null_rows(transactions, "trans_id").select("trans_id", "batch_dt")
    batch_ranges = deliveries.groupBy("trans_id").agg(
        F.min("batch_dt").alias("first_dt"), F.max("batch_dt").alias("last_dt")
    )
    resent_counts = (
        join_dimension(
            deliveries,
            batch_ranges.where("first_dt < last_dt"),
            ["trans_id"],
            where=expr("batch_dt > first_dt"),
        )
        .groupBy("batch_dt")
        .agg(count("*").alias("resent_rows"))
    )
    joined = totals.join(resent_counts, "batch_dt", "left").fillna({"resent_rows": 0})
    return joined.select(*totals.columns[:-1], "resent_rows", "incomplete_rows")
