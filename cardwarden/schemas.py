"""Schemas of the bank's feeds, dimensions and reports.

Business keys are strings because they carry leading zeros and prefixes. Timestamps are timezone-naive and hold
the bank's wall-clock time, so no result depends on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
INT = IntegerType()
LONG = LongType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CLIENTS = build_schema(
    client_id=TEXT,
    last_name=TEXT,
    first_name=TEXT,
    patronymic=TEXT,
    date_of_birth=DAY,
    passport_num=TEXT,
    passport_valid_to=DAY,
    phone=TEXT,
    create_dt=DAY,
    update_dt=DAY,
)
ACCOUNTS = build_schema(
    account_num=TEXT, valid_to=DAY, client=TEXT, create_dt=DAY, update_dt=DAY
)
CARDS = build_schema(card_num=TEXT, account_num=TEXT, create_dt=DAY, update_dt=DAY)

TRANSACTION = build_schema(
    trans_id=TEXT,
    trans_date=TIME,
    amt=AMOUNT,
    card_num=TEXT,
    oper_type=TEXT,
    oper_result=TEXT,
    terminal=TEXT,
)
TERMINAL = build_schema(
    terminal_id=TEXT, terminal_type=TEXT, terminal_city=TEXT, terminal_address=TEXT
)
TERMINAL_ATTRIBUTES = ("terminal_type", "terminal_city", "terminal_address")
BLACKLIST_ENTRY = build_schema(entry_dt=TIME, passport_num=TEXT)

TRANSACTION_BATCHES = build_schema(TRANSACTION, batch_dt=DAY)
BLACKLIST_BATCHES = build_schema(BLACKLIST_ENTRY, batch_dt=DAY)
TERMINAL_SNAPSHOTS = build_schema(TERMINAL, snapshot_dt=DAY)
TERMINAL_HISTORY = build_schema(
    build_schema(id=LONG),
    TERMINAL,
    effective_from=TIME,
    effective_to=TIME,
    deleted_flg=INT,
)

FILE_ORIGIN = build_schema(batch_dt=DAY, path=TEXT)
DELIVERED_FILES = build_schema(path=TEXT, arrived_at=TIME, content=BinaryType())
QUARANTINE = build_schema(
    feed=TEXT, reason=TEXT, batch_dt=DAY, path=TEXT, record=TEXT, row_count=LONG
)
REJECTION = build_schema(reason=TEXT, record=TEXT)
LEDGER = build_schema(
    FILE_ORIGIN, size_bytes=LONG, modified_ns=LONG, status=TEXT, load_no=LONG
)

BLACKLIST_FACT = build_schema(passport_num=TEXT, entry_dt=TIME, batch_dt=DAY)
CURRENT_TRANSACTIONS = build_schema(TRANSACTION_BATCHES, first_batch_dt=DAY)
BLACKLIST_REGISTER = build_schema(
    passport_num=TEXT,
    first_entry_dt=TIME,
    last_entry_dt=TIME,
    first_batch_dt=DAY,
    last_batch_dt=DAY,
)
CARD_USE = build_schema(card_num=TEXT, trans_date=TIME)
BLACKLISTED_CARD = build_schema(
    card_num=TEXT, passport=TEXT, listed_dt=DAY, listed_in=LONG
)
OPERATION = build_schema(trans_id=TEXT, trans_date=TIME, amt=AMOUNT, card_num=TEXT)
HOLDER_MART = build_schema(
    OPERATION,
    batch_dt=DAY,
    account_num=TEXT,
    valid_to=DAY,
    client_id=TEXT,
    passport_num=TEXT,
    fio=TEXT,
    link_status=TEXT,
)

FRAUD_REPORT = build_schema(
    event_dt=TIME, passport=TEXT, fio=TEXT, phone=TEXT, event_type=TEXT, report_dt=TIME
)
CITY_HOP = build_schema(
    card_num=TEXT, event_dt=TIME, city=TEXT, previous_dt=TIME, previous_city=TEXT
)
FINDING = build_schema(client_id=TEXT, rule=TEXT, card_num=TEXT, event_dt=TIME)
RULE_SUMMARY = build_schema(
    rule=TEXT, finding_count=LONG, card_count=LONG, first_dt=TIME, last_dt=TIME
)
FRAUD_CASE = build_schema(
    client_id=TEXT,
    fio=TEXT,
    passport_num=TEXT,
    phone=TEXT,
    rule_count=INT,
    finding_count=LONG,
    first_dt=TIME,
    last_dt=TIME,
    findings=ArrayType(RULE_SUMMARY),
)
FRAUD_LABELS = build_schema(trans_id=TEXT, is_fraud=INT)
FRAUD_ALERT = build_schema(
    trans_id=TEXT,
    event_dt=TIME,
    card_num=TEXT,
    amt=AMOUNT,
    client_id=TEXT,
    passport=TEXT,
    phone=TEXT,
    event_type=TEXT,
)
ACCOUNT_FINDING = build_schema(
    passport=TEXT, event_dt=TIME, tied_count=LONG, hit_count=LONG
)
BLACKLIST_MATCH = build_schema(OPERATION, passport=TEXT, batch_dt=DAY)
HOURLY_TOTALS = build_schema(
    terminal=TEXT, hour_start=TIME, row_count=LONG, reject_count=LONG, success_amt=TOTAL
)
REJECT_RUN = build_schema(
    card_num=TEXT,
    first_dt=TIME,
    second_dt=TIME,
    last_dt=TIME,
    row_count=LONG,
    max_amt=AMOUNT,
)

# Declared widths of string columns, in code points. They are audited, not enforced, to avoid data loss on load.
TEXT_WIDTH = 128
SNAPSHOT_ADDRESS_WIDTH = 500

# The three daily feeds.
TRANSACTIONS_FEED = "transactions"
TERMINALS_FEED = "terminals"
BLACKLIST_FEED = "blacklist"
FEEDS = (TRANSACTIONS_FEED, TERMINALS_FEED, BLACKLIST_FEED)
FEED_SCHEMAS = {
    TRANSACTIONS_FEED: TRANSACTION,
    TERMINALS_FEED: TERMINAL,
    BLACKLIST_FEED: BLACKLIST_ENTRY,
}
