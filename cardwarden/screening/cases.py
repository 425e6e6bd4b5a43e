"""Aggregate the findings of all five rules into one investigation case per client."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    sort_array,
    struct,
)

from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import union_by_name
from cardwarden.schemas import CARD_USE, FINDING, FRAUD_CASE, RULE_SUMMARY
from cardwarden.screening import patterns
from cardwarden.screening.holders import (
    Bank,
    get_cards_for_clients,
    select_holder_details,
)
from cardwarden.screening.rules import find_rule_hits
from cardwarden.screening.suspects import TimingMode, find_suspect_cards


def findings(
    transactions: DataFrame,
    bank: Bank,
    blacklist: DataFrame,
    terminal_history: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return findings up to ``as_of`` for known clients, deduplicated by client, rule, card and event time.

    The account and passport rules use event time, so that a case is not based on transactions before the expiry.
    """
    transactions_to_date = transactions.where(
        f"CAST(trans_date AS date) <= DATE '{as_of}'"
    )
    suspects = find_suspect_cards(bank, blacklist, as_of, TimingMode.EVENT_TIME)
    suspects = suspects.selectExpr(
        "card_num", "client_id", "event_type AS rule", "since"
    )
    hits = find_rule_hits(
        transactions_to_date.select(*CARD_USE.names),
        suspects,
        as_of,
        TimingMode.EVENT_TIME,
    )
    alerts_by_rule = {
        "city_hop": patterns.city_hops(transactions_to_date, terminal_history),
        "amount_guessing": patterns.amount_guessing(transactions_to_date),
        "velocity": patterns.velocity_alerts(transactions_to_date),
    }
    pattern_hits = (
        df.selectExpr(f"'{rule}' AS rule", "card_num", "event_dt")
        for rule, df in alerts_by_rule.items()
    )
    with_clients = join_dimension(
        union_by_name(*pattern_hits),
        get_cards_for_clients(bank, bank.clients.select("client_id")),
        ["card_num"],
    )
    return with_clients.unionByName(
        hits.withColumnRenamed("trans_date", "event_dt").select(*FINDING.names)
    ).distinct()


def build_cases(rule_findings: DataFrame, clients: DataFrame) -> DataFrame:
    """Build one case per flagged client, with contact details, totals and per-rule summaries in ``findings``."""
    per_rule = rule_findings.groupBy("client_id", "rule").agg(
        count("*").alias("finding_count"),
        count_distinct("card_num").alias("card_count"),
        F.min("event_dt").alias("first_dt"),
        F.max("event_dt").alias("last_dt"),
    )
    per_client = per_rule.groupBy("client_id").agg(
        count("*").alias("rule_count"),
        F.sum("finding_count").alias("finding_count"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        sort_array(collect_list(struct(*RULE_SUMMARY.names))).alias("findings"),
    )
    return per_client.join(select_holder_details(clients), "client_id").select(
        *FRAUD_CASE.names
    )
