"""Test the fraud rules and card pattern detection against hand-computed results."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from cardwarden import schemas
from cardwarden.screening import rules
from cardwarden.screening.bursts import filter_bursts, reject_runs
from cardwarden.screening.suspects import TimingMode, filter_expired_passports
from tests.support.frames import at, to_multiset, day, create_df, values
from tests.support.tiny_bank import AS_OF

CARD_TRANSACTIONS = [
    ("C1", "2021-03-01 09:00:00"),
    ("C1b", "2021-03-01 09:00:00"),
    ("C1", "2021-03-02 10:00:00"),
    ("C1", None),
    ("C2", "2021-03-02 23:59:59"),
    ("C2", "2021-03-03 00:00:00"),
    ("C3", "2021-03-03 12:00:00"),
    ("C4", "2021-03-03 08:00:00"),
    ("C5", "2021-03-01 07:00:00"),
    ("C5", "2021-03-02 07:00:00"),
    ("C6", "2021-03-02 11:00:00"),
    ("C7", "2021-03-02 11:00:00"),
    ("unknown", "2021-03-02 12:00:00"),
]
BLACKLIST_ENTRIES = [
    ("P4", "2021-03-02"),
    ("P5", "2021-03-02 18:00:00"),
    ("P5", "2021-03-03"),
    (None, "2021-03-02"),
]
NOON = at("2021-03-01 12:00:00")


@pytest.fixture
def transactions(spark):
    rows = [
        {
            "card_num": card,
            "trans_date": time and at(time),
            "batch_dt": day("2021-03-01"),
        }
        for card, time in CARD_TRANSACTIONS
    ]
    return create_df(spark, schemas.TRANSACTION_BATCHES, rows)


@pytest.fixture
def blacklist(spark):
    return create_df(
        spark,
        schemas.BLACKLIST_BATCHES,
        [(at(time), passport, AS_OF) for passport, time in BLACKLIST_ENTRIES],
    )


def findings(events_df):
    return sorted(
        (passport, str(time))
        for passport, time in events_df.select("passport", "event_dt").collect()
    )


def create_attempts_df(spark, **cards):
    """Build transactions from each card's (seconds after noon, amount, result, terminal) tuples, duplicating every row."""
    rows = [
        (
            f"{index:03}",
            NOON + timedelta(seconds=offset),
            Decimal(amount),
            card,
            None,
            *rest,
        )
        for card, attempts in cards.items()
        for index, (offset, amount, *rest) in enumerate(attempts)
    ]
    return create_df(spark, schemas.TRANSACTION, rows + rows)


def test_account_rule_reports_earliest_transaction_including_ties(transactions, bank):
    report_df = rules.detect_account_fraud(transactions, bank, AS_OF)
    row = (
        at("2021-03-01 09:00:00"),
        "P1",
        "Альфа 1 X",
        "+0",
        "account",
        at("2021-03-03 23:59:59"),
    )
    assert to_multiset(report_df) == to_multiset([row, row])


def test_account_rule_in_event_time_ignores_transactions_before_expiry(
    transactions, bank
):
    report_df = rules.detect_account_fraud(
        transactions, bank, AS_OF, TimingMode.EVENT_TIME
    )
    assert findings(report_df) == [("P1", "2021-03-02 10:00:00")]


def test_passport_rule_exempts_passports_without_an_expiry(
    transactions, bank, blacklist
):
    events_df = rules.detect_passport_fraud(transactions, bank, blacklist, AS_OF)
    assert findings(events_df) == sorted(
        (f"P{card[1]}", time)
        for card, time in CARD_TRANSACTIONS
        if card in ("C2", "C5")
    )
    assert values(events_df.where("passport = 'P2'"), "fio") == [None, None]


def test_passport_rule_in_event_time_has_no_exemptions(transactions, bank, blacklist):
    events_df = rules.detect_passport_fraud(
        transactions, bank, blacklist, AS_OF, TimingMode.EVENT_TIME
    )
    expected = [
        ("P2", "2021-03-03 00:00:00"),
        ("P4", "2021-03-03 08:00:00"),
        ("P5", "2021-03-02 07:00:00"),
    ]
    assert findings(events_df) == expected


def test_passport_is_valid_on_its_expiry_date(bank):
    assert values(filter_expired_passports(bank.clients, AS_OF), "passport_num") == [
        "P2"
    ]


def test_report_timestamp_defaults_to_current_time(transactions, bank):
    report_df = rules.detect_account_fraud(
        transactions, bank, AS_OF, run_ts=at("2021-03-04 06:00:00")
    )
    assert report_df.first().report_dt == at("2021-03-04 06:00:00")
    default_ts = rules.tag_events(report_df).first().report_dt
    assert abs(default_ts.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )


def test_burst_requires_three_distinct_timestamps_and_can_span_midnight(spark):
    offsets_by_card = {
        "burst": (42_600, 43_200, 43_800),
        "paused": (0, 600, 1201),
        "two_times": (0, 0, 5),
    }
    attempts_df = create_attempts_df(
        spark,
        **{
            card: [(offset, 7, "REJECT") for offset in offsets]
            for card, offsets in offsets_by_card.items()
        },
    )
    assert to_multiset(filter_bursts(reject_runs(attempts_df))) == to_multiset(
        [("burst", at("2021-03-01 23:50"), at("2021-03-02 00:10"), 6, 7)]
    )
