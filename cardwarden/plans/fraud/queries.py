"""Fraud screening of staged transactions: account and passport rules, reports, follow-ups and card patterns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from cardwarden.plans.calendar import BUSINESS_DATE
from cardwarden.screening import cases, follow_up, rules, suspects
from cardwarden.screening.holders import (
    Bank,
    accounts_with_holders,
    select_holder_details,
)
from cardwarden.screening.suspects import TimingMode
from cardwarden.sources.extract import ExtractReader
from cardwarden.storage.warehouse import Warehouse


def expired_accounts_with_holders(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return expired accounts with their holder's contact details, which are null if the holder is unknown."""
    bank = ExtractReader(spark, data_dir).bank()
    accounts = accounts_with_holders(
        suspects.filter_expired_accounts(bank.accounts, as_of),
        select_holder_details(bank.clients),
    )
    return accounts.select("account_num", "passport_num", "phone", "fio", "valid_to")


def invalid_clients(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return clients whose passport is expired or blacklisted, with the reason and any passport rule exemption."""
    extract = ExtractReader(spark, data_dir)
    return suspects.find_invalid_clients(extract.clients(), extract.blacklist(), as_of)


def card_stop_list(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return every card that either rule would flag, including unused cards, with its holder."""
    extract = ExtractReader(spark, data_dir)
    cards = suspects.find_suspect_cards(
        extract.bank(), extract.blacklist(), as_of, keep_unheld=True
    )
    return cards.select(
        "card_num", "event_type", "account_num", "passport_num", "fio", "phone"
    )


def account_fraud_event_time(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each passport's first transaction on an account that was already expired at event time."""
    extract = ExtractReader(spark, data_dir)
    return rules.detect_account_fraud(
        extract.transactions(), extract.bank(), as_of, TimingMode.EVENT_TIME
    )


def passport_fraud_events(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return all transactions by clients whose passport has an expiry date and is expired or blacklisted."""
    return rules.detect_passport_fraud(*_load_screening_inputs(spark, data_dir), as_of)


def passport_fraud_event_time(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return all transactions where the passport was expired or blacklisted at event time, with no exemptions."""
    return rules.detect_passport_fraud(
        *_load_screening_inputs(spark, data_dir), as_of, TimingMode.EVENT_TIME
    )


def fraud_report_changes(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the fraud report rows added since the previous day's report."""
    return rules.find_report_changes(*_load_screening_inputs(spark, data_dir), as_of)


def rescreen_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full transaction history for holders of newly blacklisted passports."""
    return follow_up.rescreen_newly_blacklisted(
        *_load_screening_inputs(spark, data_dir)
    )


def fraud_exposure_by_client(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute the amount each client transacted after their account or passport became invalid."""
    return follow_up.compute_exposure_by_client(
        *_load_screening_inputs(spark, data_dir), as_of
    )


def fraud_rule_precision(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute each rule's precision against investigator labels, in both daily report and event-time modes."""
    labels = ExtractReader(spark, data_dir).fraud_labels()
    return follow_up.compute_rule_precision(
        *_load_screening_inputs(spark, data_dir), labels, as_of
    )


def top_flagged_terminals_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three terminals per city, ranked by the number of blacklisted passports that used them."""
    history = ExtractReader(spark, data_dir).terminal_history()
    return follow_up.find_top_flagged_terminals(
        *_load_screening_inputs(spark, data_dir), history
    )


def upcoming_expiries(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return accounts that will trigger a rule within 30 days, with their transaction activity."""
    extract = ExtractReader(spark, data_dir)
    return follow_up.find_upcoming_expiries(
        extract.transactions(), extract.bank(), as_of
    )


def _load_screening_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Bank, DataFrame]:
    extract = ExtractReader(spark, data_dir)
    return extract.transactions(), extract.bank(), extract.blacklist()
