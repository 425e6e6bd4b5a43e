"""Find the accounts and cards flagged by the two fraud rules, and the date each became suspect.

The ``account`` rule flags an account after its last valid day. The ``passport`` rule flags all accounts
of a client whose passport has expired or is blacklisted. A null expiry date means no expiry.

This module uses only the dimension tables, so that transactions are joined to suspect cards only.
"""

from datetime import date
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, expr

from cardwarden.screening.blacklist import with_blacklist_status
from cardwarden.screening.holders import (
    Bank,
    accounts_of_clients,
    accounts_with_holders,
    get_cards_for_accounts,
    select_holder_details,
)

ACCOUNT_RULE = "account"
PASSPORT_RULE = "passport"

_SUSPECT_COLUMNS = ("account_num", "client_id", "passport_num", "fio", "phone", "since")


class TimingMode(Enum):
    """Controls when a blacklist entry takes effect and which of a suspect card's transactions are hits."""

    # All of a card's transactions are hits once it is suspect, and blacklist entries apply regardless of their dates.
    # Clients whose passport has no expiry date are exempt from the passport rule.
    AS_OF = "as_of"
    # Like AS_OF, but a blacklist entry applies only from the batch that delivered it. This reproduces past reports.
    AS_DELIVERED = "as_delivered"
    # Only transactions after the expiry, or on or after the blacklist entry date, are hits. No clients are exempt.
    EVENT_TIME = "event_time"


_BLACKLISTED_SINCE_EXPRS = {
    TimingMode.AS_OF: f"if(is_listed, DATE '{date.min}', NULL)",
    TimingMode.AS_DELIVERED: "first_batch_dt",
    TimingMode.EVENT_TIME: "CAST(first_entry_dt AS date)",
}


def filter_expired_accounts(accounts: DataFrame, as_of: date) -> DataFrame:
    """Return accounts whose last valid day is before ``as_of``."""
    return accounts.where(f"valid_to < DATE '{as_of}'")


def filter_expired_passports(clients: DataFrame, as_of: date) -> DataFrame:
    """Return clients whose passport's last valid day is before ``as_of``."""
    return clients.where(_passport_expired_expr(as_of))


def filter_has_passport_expiry(clients: DataFrame) -> DataFrame:
    """Return clients whose passport has an expiry date. All others are exempt from the daily passport rule."""
    return clients.where("passport_valid_to IS NOT NULL")


def find_invalid_clients(
    clients: DataFrame, blacklist: DataFrame, as_of: date
) -> DataFrame:
    """Return holders of expired or blacklisted passports with ``is_expired``, ``is_listed`` and ``is_exempt`` flags."""
    holders = select_holder_details(clients)
    flagged_holders = with_blacklist_status(holders, blacklist).selectExpr(
        *holders.columns,
        f"coalesce({_passport_expired_expr(as_of)}, false) AS is_expired",
        "is_listed",
        "passport_valid_to IS NULL AS is_exempt",
    )
    return flagged_holders.where("is_expired OR is_listed")


def find_account_suspects(
    bank: Bank, as_of: date, keep_unheld: bool = False
) -> DataFrame:
    """Return accounts that have expired by ``as_of``, with their holder and first invalid date.

    Findings are reported per person, so accounts with no matching holder are excluded unless ``keep_unheld`` is set.
    """
    join_holders = accounts_with_holders if keep_unheld else accounts_of_clients
    accounts = join_holders(
        filter_expired_accounts(bank.accounts, as_of),
        select_holder_details(bank.clients),
    )
    return _tag_with_rule(
        accounts.withColumn("since", date_add("valid_to", 1)), ACCOUNT_RULE
    )


def find_passport_suspects(
    bank: Bank, blacklist: DataFrame, as_of: date, timing: TimingMode = TimingMode.AS_OF
) -> DataFrame:
    """Return accounts whose holder's passport is invalid by ``as_of``, with the holder and first invalid date."""
    eligible_clients = (
        bank.clients
        if timing is TimingMode.EVENT_TIME
        else filter_has_passport_expiry(bank.clients)
    )
    invalid_since = expr(
        f"least(date_add(passport_valid_to, 1), {_BLACKLISTED_SINCE_EXPRS[timing]})"
    )
    invalid_clients = (
        with_blacklist_status(select_holder_details(eligible_clients), blacklist)
        .withColumn("since", invalid_since)
        .where(f"since <= DATE '{as_of}'")
    )
    return _tag_with_rule(
        accounts_of_clients(
            bank.accounts, invalid_clients.selectExpr(*_SUSPECT_COLUMNS[1:])
        ),
        PASSPORT_RULE,
    )


def find_suspect_cards(
    bank: Bank,
    blacklist: DataFrame,
    as_of: date,
    timing: TimingMode = TimingMode.AS_OF,
    keep_unheld: bool = False,
) -> DataFrame:
    """Return one row per card and rule (``event_type``) that flags it by ``as_of``, including unused cards."""
    account_suspects = find_account_suspects(bank, as_of, keep_unheld)
    return get_cards_for_accounts(
        bank.cards,
        account_suspects.unionByName(
            find_passport_suspects(bank, blacklist, as_of, timing)
        ),
    )


def _passport_expired_expr(as_of: date) -> str:
    return f"passport_valid_to < DATE '{as_of}'"


def _tag_with_rule(accounts: DataFrame, rule: str) -> DataFrame:
    return accounts.selectExpr(f"'{rule}' AS event_type", *_SUSPECT_COLUMNS)
