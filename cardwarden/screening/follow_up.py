"""Follow-up reports for investigators: exposure, rule precision, rescreening, top terminals and upcoming expiries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
)

from cardwarden.functions.amounts import success_amount
from cardwarden.functions.times import day_of
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import union_by_name, drop_null_rows
from cardwarden.reports.terminals import with_terminal_version
from cardwarden.schemas import CARD_USE, OPERATION, TOTAL, TRANSACTION
from cardwarden.screening.blacklist import find_blacklisted_clients, listings
from cardwarden.screening.holders import (
    Bank,
    accounts_with_holders,
    get_cards_for_accounts,
    get_cards_for_clients,
    get_transactions_for_cards,
)
from cardwarden.screening.rules import find_rule_hits
from cardwarden.screening.suspects import (
    ACCOUNT_RULE,
    PASSPORT_RULE,
    TimingMode,
    find_suspect_cards,
)
from cardwarden.storage.scratch import materialize_if_large

# Suspect card columns required by ``find_rule_hits``.
_SCREENING_COLUMNS = ("card_num", "event_type", "since")


def compute_exposure_by_client(
    transactions: DataFrame, bank: Bank, blacklist: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate transactions made after the account or passport became invalid, per client and rule.

    Resent transactions are deduplicated to avoid double-counting amounts. Only the hits are deduplicated,
    not the whole fact table.
    """
    suspect_cards = find_suspect_cards(bank, blacklist, as_of, TimingMode.EVENT_TIME)
    projected_cards = suspect_cards.select("client_id", *_SCREENING_COLUMNS)
    hits = find_rule_hits(
        transactions.select(*TRANSACTION.names),
        projected_cards,
        as_of,
        TimingMode.EVENT_TIME,
    ).distinct()
    per_card = hits.groupBy("client_id", "event_type", "card_num").agg(
        count("*").alias("hit_count"),
        success_amount(),
        F.min("trans_date").alias("first_dt"),
        F.max("trans_date").alias("last_dt"),
    )
    return per_card.groupBy("client_id", "event_type").agg(
        F.sum("hit_count").alias("hit_count"),
        count("*").alias("card_count"),
        F.sum("success_amt").cast(TOTAL).alias("success_amt"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
    )


def compute_rule_precision(
    transactions: DataFrame,
    bank: Bank,
    blacklist: DataFrame,
    labels: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute the number of labelled hits and the share that were fraud, per rule and timing mode.

    This shows the precision gained by flagging only transactions made after the expiry or blacklisting.
    """
    labelled = materialize_if_large(
        join_dimension(
            transactions.select("trans_id", *CARD_USE.names), labels, ["trans_id"]
        )
    )
    hits = (
        find_rule_hits(
            labelled,
            find_suspect_cards(bank, blacklist, as_of, timing).select(
                *_SCREENING_COLUMNS
            ),
            as_of,
            timing,
        ).select(
            "event_type", lit(timing.value).alias("timing"), "trans_id", "is_fraud"
        )
        for timing in (TimingMode.AS_OF, TimingMode.EVENT_TIME)
    )
    return (
        union_by_name(*hits)
        .distinct()
        .groupBy("event_type", "timing")
        .agg(
            count("*").alias("judged_count"),
            count_if(col("is_fraud") == 1).alias("fraud_count"),
        )
        .withColumn("fraud_share", col("fraud_count") / col("judged_count"))
    )


def rescreen_newly_blacklisted(
    transactions: DataFrame, bank: Bank, blacklist: DataFrame
) -> DataFrame:
    """Return the full transaction history of clients whose passport first appears in the latest blacklist batch.

    ``after_entry`` flags transactions made on or after the date the blacklist entry took effect.
    """
    latest_batch = blacklist.agg(F.max("batch_dt")).first()[0]
    newly_listed = listings(blacklist).where(col("first_batch_dt") == lit(latest_batch))
    entries = newly_listed.selectExpr(
        "passport_num AS passport", "first_entry_dt AS entry_dt"
    )
    clients = join_dimension(
        bank.clients.selectExpr("client_id", "passport_num AS passport"),
        entries,
        ["passport"],
    )
    history = get_transactions_for_cards(
        transactions.select(*OPERATION.names), get_cards_for_clients(bank, clients)
    )
    after_entry = day_of("trans_date") >= day_of("entry_dt")
    return history.select(
        "passport",
        "client_id",
        "entry_dt",
        *OPERATION.names,
        after_entry.alias("after_entry"),
    )


def find_top_flagged_terminals(
    transactions: DataFrame,
    bank: Bank,
    blacklist: DataFrame,
    terminal_history: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return each city's ``top_n`` terminals by distinct blacklisted passports, using the city at transaction time."""
    blacklisted = find_blacklisted_clients(
        bank.clients.select("client_id", "passport_num"), blacklist
    )
    card_uses = transactions.select("card_num", "terminal", "trans_date")
    hits = materialize_if_large(
        get_transactions_for_cards(
            card_uses, get_cards_for_clients(bank, blacklisted).drop("client_id")
        ).drop("card_num")
    )
    with_city = drop_null_rows(
        with_terminal_version(hits, terminal_history, ["terminal_city"]),
        "terminal_city",
    )
    terminal_counts = with_city.groupBy(
        "terminal_city", col("terminal").alias("terminal_id")
    ).agg(
        count_distinct("passport_num").alias("passport_count"),
        count("*").alias("hit_count"),
    )
    # Spark applies the top-N limit within each task before the shuffle, so a large city cannot overload one task.
    city_window = Window.partitionBy("terminal_city").orderBy(
        desc("passport_count"), desc("hit_count"), "terminal_id"
    )
    ranked = terminal_counts.withColumn(
        "city_rank", row_number().over(city_window)
    ).where(col("city_rank") <= top_n)
    return ranked.select(
        "terminal_city", "city_rank", "terminal_id", "passport_count", "hit_count"
    )


def find_upcoming_expiries(
    transactions: DataFrame, bank: Bank, as_of: date, days: int = 30
) -> DataFrame:
    """Return account and passport expiries with a last valid date in ``[as_of, as_of + days)``, plus account usage."""
    clients = bank.clients.select("client_id", "phone", "passport_valid_to")
    expiry_dates = (
        f"stack(2, '{ACCOUNT_RULE}', valid_to, '{PASSPORT_RULE}', passport_valid_to)"
    )
    expiring = materialize_if_large(
        accounts_with_holders(bank.accounts, clients)
        .selectExpr(
            "account_num",
            "client_id",
            "phone",
            f"{expiry_dates} AS (event_type, last_valid_dt)",
        )
        .where(
            f"last_valid_dt >= DATE '{as_of}' AND last_valid_dt < DATE '{as_of + timedelta(days=days)}'"
        )
    )
    cards = get_cards_for_accounts(
        bank.cards, expiring.select("account_num").distinct()
    )
    usage = (
        get_transactions_for_cards(transactions.select(*CARD_USE.names), cards)
        .groupBy("account_num")
        .agg(count("*").alias("row_count"), F.max("trans_date").alias("last_used_dt"))
    )
    return expiring.join(usage, "account_num", "left").selectExpr(
        "account_num",
        "event_type",
        "last_valid_dt",
        f"datediff(last_valid_dt, DATE '{as_of}') AS days_left",
        "client_id",
        "phone",
        "coalesce(row_count, 0) AS row_count",
        "last_used_dt",
    )
