"""Apply the account and passport rules to transactions and build the fraud report from the rule hits.

A report contains the earliest hit per passport and rule. All hits tied for the earliest timestamp are included.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from cardwarden.functions.times import (
    close_of_business,
    day_of,
    date_array_literal,
    end_of_day,
    run_timestamp,
)
from cardwarden.operators.earliest import (
    earliest_candidates,
    earliest_per_key,
    running_earliest,
)
from cardwarden.operators.shaping import drop_null_rows
from cardwarden.schemas import CARD_USE, FRAUD_REPORT
from cardwarden.screening.holders import (
    Bank,
    get_cards_for_accounts,
    get_transactions_for_cards,
)
from cardwarden.screening.suspects import (
    TimingMode,
    find_account_suspects,
    find_passport_suspects,
    find_suspect_cards,
)
from cardwarden.storage.scratch import materialize

_FINDING_KEY = ["passport", "event_type"]


def find_rule_hits(
    transactions: DataFrame, cards: DataFrame, as_of: date, timing: TimingMode
) -> DataFrame:
    """Return one row per transaction and matching rule for the suspect ``cards``. Duplicate rows are preserved."""
    if timing is not TimingMode.EVENT_TIME:
        return get_transactions_for_cards(transactions, cards)
    transactions_to_date = transactions.where(
        f"CAST(trans_date AS date) <= DATE '{as_of}'"
    )
    return get_transactions_for_cards(transactions_to_date, cards).where(
        day_of("trans_date") >= col("since")
    )


def project_events(hits: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project hits to the report columns ``fio``, ``passport``, ``phone`` and ``event_dt``, plus ``extra_exprs``."""
    return hits.selectExpr(
        "fio",
        "passport_num AS passport",
        "phone",
        "trans_date AS event_dt",
        *extra_exprs,
    )


def tag_events(events: DataFrame, report_dt: Column | None = None) -> DataFrame:
    """Convert events that have an ``event_type`` to report rows dated ``report_dt`` (default: now)."""
    dated_events = events.withColumn(
        "report_dt", run_timestamp() if report_dt is None else report_dt
    )
    return dated_events.selectExpr(*FRAUD_REPORT.names)


def detect_account_fraud(
    transactions: DataFrame,
    bank: Bank,
    as_of: date,
    timing: TimingMode = TimingMode.AS_OF,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Return report rows for each passport's earliest transaction on an expired account.

    Rows are dated ``run_ts``, which defaults to close of business on ``as_of`` so that reruns are deterministic.
    """
    return _build_report(
        transactions,
        get_cards_for_accounts(bank.cards, find_account_suspects(bank, as_of)),
        as_of,
        timing,
        run_ts,
    )


def detect_passport_fraud(
    transactions: DataFrame,
    bank: Bank,
    blacklist: DataFrame,
    as_of: date,
    timing: TimingMode = TimingMode.AS_OF,
) -> DataFrame:
    """Return every transaction that matches the passport rule, not just the earliest."""
    cards = get_cards_for_accounts(
        bank.cards, find_passport_suspects(bank, blacklist, as_of, timing)
    )
    return project_events(
        find_rule_hits(
            transactions.select(*CARD_USE.names),
            _select_report_columns(cards),
            as_of,
            timing,
        )
    )


def fraud_report(
    transactions: DataFrame,
    bank: Bank,
    blacklist: DataFrame,
    as_of: date,
    timing: TimingMode = TimingMode.AS_OF,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Build the report for business date ``as_of``. The rules are independent but share one fact table scan."""
    return _build_report(
        transactions,
        find_suspect_cards(bank, blacklist, as_of, timing),
        as_of,
        timing,
        run_ts,
    )


def build_daily_reports(
    transactions: DataFrame, bank: Bank, blacklist: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build a report for each of ``days``, using only transactions and blacklist entries delivered by that day.

    The fact table is scanned once, not once per day. A hit is reported from the first day it is both delivered
    and suspect, until it is superseded by an earlier hit for the same passport and rule.
    """
    events = _get_events_with_known_date(
        transactions, bank, blacklist, max(days, default=date.min)
    )
    candidates = materialize(
        earliest_candidates(events, [*_FINDING_KEY, "known_dt"], "event_dt")
    )
    earliest_events = running_earliest(candidates, _FINDING_KEY, "event_dt", "known_dt")
    valid_from = col("known_dt")
    valid_until = col("superseded")
    report_dates = F.filter(
        date_array_literal(days),
        lambda day: (valid_from <= day) & (valid_until.isNull() | (day < valid_until)),
    )
    return tag_events(
        earliest_events.withColumn("business_dt", explode(report_dates)),
        end_of_day(col("business_dt")),
    )


def summarize_hits(
    transactions: DataFrame, bank: Bank, blacklist: DataFrame, as_of: date
) -> DataFrame:
    """Return the ``hit_count`` and the first and last hit timestamps for each finding in the report."""
    cards = drop_null_rows(find_suspect_cards(bank, blacklist, as_of), "passport_num")
    dated_transactions = drop_null_rows(transactions, "trans_date").select(
        *CARD_USE.names
    )
    hits = get_transactions_for_cards(
        dated_transactions,
        cards.selectExpr("card_num", "event_type", "passport_num AS passport"),
    )
    return hits.groupBy("event_type", "passport").agg(
        count("*").alias("hit_count"),
        F.min("trans_date").alias("event_dt"),
        F.max("trans_date").alias("last_dt"),
    )


def find_report_changes(
    transactions: DataFrame, bank: Bank, blacklist: DataFrame, as_of: date
) -> DataFrame:
    """Return findings for ``as_of`` that are ``new`` since the previous day or moved ``earlier`` by late data."""
    events = drop_null_rows(
        _get_events_with_known_date(transactions, bank, blacklist, as_of),
        "passport",
        "event_dt",
    )
    findings = events.groupBy(*_FINDING_KEY).agg(
        F.min("event_dt").alias("event_dt"),
        expr(
            f"min(event_dt) FILTER (WHERE known_dt <= DATE '{as_of - timedelta(days=1)}') AS previous_event_dt"
        ),
    )
    return findings.where(
        "previous_event_dt IS NULL OR event_dt < previous_event_dt"
    ).selectExpr(
        "event_type",
        "passport",
        "if(previous_event_dt IS NULL, 'new', 'earlier') AS change_type",
        "event_dt",
        "previous_event_dt",
    )


def _build_report(
    transactions: DataFrame,
    cards: DataFrame,
    as_of: date,
    timing: TimingMode,
    run_ts: datetime | None,
) -> DataFrame:
    hits = find_rule_hits(
        transactions.select(*CARD_USE.names),
        _select_report_columns(cards),
        as_of,
        timing,
    )
    candidates = earliest_candidates(
        project_events(hits, "event_type"), _FINDING_KEY, "event_dt"
    )
    earliest_events = earliest_per_key(candidates, _FINDING_KEY, "event_dt")
    return tag_events(
        earliest_events, run_timestamp(run_ts or close_of_business(as_of))
    )


def _get_events_with_known_date(
    transactions: DataFrame, bank: Bank, blacklist: DataFrame, as_of: date
) -> DataFrame:
    """Return the events known by ``as_of``, with the date each first became known as ``known_dt``."""
    delivered_transactions = transactions.where(f"batch_dt <= DATE '{as_of}'").select(
        *CARD_USE.names, "batch_dt"
    )
    hits = get_transactions_for_cards(
        delivered_transactions,
        _select_report_columns(
            find_suspect_cards(bank, blacklist, as_of, TimingMode.AS_DELIVERED)
        ),
    )
    return project_events(hits, "event_type", "greatest(batch_dt, since) AS known_dt")


def _select_report_columns(cards: DataFrame) -> DataFrame:
    """Drop the account and client keys from suspect cards, since reports do not include them."""
    return cards.drop("account_num", "client_id")
