"""A small edge-case extract. All names, passports, phone numbers and corrupt files are synthetic test data.

Values are drawn from small pools so that nulls, ties, duplicates and boundary cases occur together. The data is skewed:
one card has over a third of the transactions, one transaction has thousands of duplicates, and one terminal has
hundreds of versions.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq

from cardwarden.plans.calendar import MONTH_END
from cardwarden.sources.extract import TABLE_SCHEMAS
from tests.support.brute_force import OPEN_END_TIMESTAMP
from tests.support.files import build_transaction_file, build_workbook
from tests.support.frames import create_arrow_table

PASSPORTS = [f"00{n:02} 00000{n % 7}" for n in range(45)]
PASSPORTS += [None, "", "0001000001", " 0002 000002", "№ 0003-000003", "б/н"]
PHONE_NUMBERS = [f"+0 000 {n}" for n in range(70)] + [None, "", "0004 000004"]
CARD_NUMBERS = [f"0000 {n:04}" for n in range(120)]
TERMINAL_IDS = [f"T{n}" for n in range(14)]
# The last two sort differently by code point than by UTF-16 code unit.
CITIES = ["Альфа", "Альфа", "Бета", "альфа ", None, "", "Ａ", "\U0001f3e6"]
TERMINAL_TYPES = ["POS", "POS", "POS", "ATM", None]
ADDRESSES = [
    "ул. Первая",
    "ул. Первая",
    "ул. Первая",
    None,
    "я" * 128,
    "\U0001f3e6" * 129,
    "д" * 501,
]
EXPIRY_DATES = [
    None,
    None,
    date(2023, 1, 1),
    date(2030, 1, 1),
    date(9999, 12, 31),
    date(2024, 3, 26),
    date(2024, 3, 27),
]
EXPIRY_DATES += [date(2024, 2, n) for n in (20, 23, 24, 25, 26, 27, 29)]
BATCH_DATES = [date(2024, 2, n) for n in (5, 21, 22, 24, 25, 26, 27)]
# Before the epoch, in a daylight-saving gap, around a month-end, and around midnight on the most recent days.
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23),
    datetime(2023, 3, 12, 2),
    datetime(2024, 1, 31, 23),
]
BASE_TIMESTAMPS += [datetime(2024, 2, n, 23) for n in (15, 20, 23, 24, 25, 26)]


def write_extract(output_dir, **tables):
    """Write an extract with the given tables; the others are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
            row_group_size=1500,
        )
    return str(output_dir)


def write_edge_case_extract(output_dir, seed=0):
    rng = Random(seed)
    choice = rng.choice
    names = ["Альфа", "Бета", " Гамма", "", "ё" * 130, "Дельта", None]
    clients = [
        (
            f"VIP-{n}" if n % 9 == 0 else str(n),
            choice(names),
            "Имя",
            choice(names),
            None,
        )
        + (choice(PASSPORTS), choice(EXPIRY_DATES), choice(PHONE_NUMBERS))
        for n in range(60)
    ]
    clients[1] = (
        "1",
        "Альфа",
        "Имя",
        "Бета",
        None,
        PASSPORTS[5],
        date(2024, 2, 23),
        PHONE_NUMBERS[0],
    )
    accounts = [
        (
            f"A{n}",
            choice(EXPIRY_DATES),
            choice([*(c[0] for c in clients), None, "gone", "01"]),
        )
        for n in range(80)
    ]
    accounts[:3] = [
        ("A0", date(2024, 2, 20), "1"),
        ("A1", date(2024, 2, 20), "gone"),
        ("A2", date(2024, 2, 27), None),
    ]
    cards = [
        (card, f"A{n}" if n < 3 else choice([None, *(f"A{a}" for a in range(84))]))
        for n, card in enumerate(CARD_NUMBERS)
    ]
    blacklist = [
        (
            choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
            choice(PASSPORTS),
            choice(BATCH_DATES),
        )
        for _ in range(40)
    ]
    blacklist += [
        (None, "0006-000006", BATCH_DATES[0]),
        (None, None, BATCH_DATES[0]),
        (None, "", BATCH_DATES[-1]),
    ]
    snapshots = [
        (*_generate_terminal(rng), date(2024, 2, choice([17, 18, 19, 22, 23, 26])))
        for _ in range(110)
    ]
    return write_extract(
        output_dir,
        bank_clients=clients,
        bank_accounts=accounts,
        bank_cards=cards,
        card_transactions=_generate_transactions(rng),
        passport_blacklist=blacklist + blacklist[:5],
        terminal_history=_generate_terminal_history(rng),
        terminal_snapshots=[
            *snapshots,
            *snapshots[:9],
            (None, "POS", "Бета", None, date(2024, 2, 25)),
        ],
        landing_files=_generate_feed_files(rng),
        fraud_labels=[(f"{n:05}", int(n % 5 == 0)) for n in range(0, 3000, 3)],
    )


def _random_timestamp(rng):
    jitter = rng.choice([0, 0, 0, 0, 1, -1, 0.5, -0.000001, rng.randrange(200)])
    return rng.choice(BASE_TIMESTAMPS) + timedelta(
        seconds=200 * rng.randrange(40) + jitter
    )


def _generate_transaction(rng, card_num):
    choice = rng.choice
    amount = Decimal(rng.randrange(1, 90000)) / 100
    row = [
        f"{rng.randrange(3000):05}",
        _random_timestamp(rng),
        choice([amount] * 12 + [Decimal("0.00"), -amount, Decimal("99999999.99")]),
        card_num or choice([*CARD_NUMBERS, "", "0000 0001 ", "unknown"]),
        choice(["PAYMENT", "WITHDRAW", "DEPOSIT", "TRANSFER", "payment", 'PAY;"QR"']),
        choice(["SUCCESS"] * 8 + ["REJECT"] * 12 + ["Reject", "E" * 129]),
        choice([*TERMINAL_IDS, "", "t1"]),
    ]
    return tuple(None if rng.random() < 0.02 else value for value in row)


def _generate_transactions(rng):
    rows = [
        (
            *_generate_transaction(rng, CARD_NUMBERS[0] if n % 2 else None),
            rng.choice(BATCH_DATES),
        )
        for n in range(5000)
    ]
    redelivered_rows = [(*row[:7], rng.choice(BATCH_DATES)) for row in rows[:300]]
    duplicate_row = (
        "00007",
        datetime(1969, 12, 1),
        Decimal("5.00"),
        CARD_NUMBERS[0],
        "PAYMENT",
        "REJECT",
        "T0",
        BATCH_DATES[3],
    )
    all_rows = rows + redelivered_rows + [duplicate_row] * 2700
    rng.shuffle(all_rows)
    return all_rows


def _generate_terminal(rng):
    terminal_id = rng.choice([*TERMINAL_IDS, "T99", "", None])
    terminal_rng = Random(str(terminal_id))
    return (
        terminal_id,
        *(
            (rng if rng.random() < 0.25 else terminal_rng).choice(pool)
            for pool in (TERMINAL_TYPES, CITIES, ADDRESSES)
        ),
    )


def _generate_terminal_history(rng):
    versions = []
    for version_id in rng.sample(range(-5, 2000), 400):
        terminal_id, *attributes = _generate_terminal(rng)
        start = _random_timestamp(rng)
        if len(versions) < 70:
            end = rng.choice(
                [
                    OPEN_END_TIMESTAMP,
                    start - timedelta(seconds=0.5),
                    _random_timestamp(rng),
                    MONTH_END,
                ]
            )
        else:
            terminal_id = "T0"
            end = start + timedelta(
                seconds=rng.choice([199, 199, 198, 399, 3000, 90000])
            )
        versions.append(
            (version_id, terminal_id, *attributes, start, end, int(rng.random() < 0.3))
        )
    return versions


def _generate_feed_files(rng):
    choice = rng.choice

    def truncate_to_seconds(row):
        return tuple(
            value.replace(microsecond=0) if isinstance(value, datetime) else value
            for value in row
        )

    def generate_transaction_file():
        malformed_lines = [
            "",
            "  ",
            "1;2",
            ";;;;;;",
            "1;2;3;4;5;6;7;",
            "9;2024-02-30 10:00:00;1.234;c;t;r;x",
            '"";"";"1,5";;;;',
        ]
        return build_transaction_file(
            [truncate_to_seconds(_generate_transaction(rng, None)) for _ in range(60)]
            + malformed_lines,
            choice(["\n", "\r\n"]),
        )

    def generate_terminal_workbook():
        return build_workbook(
            [_generate_terminal(rng) for _ in range(12)] + [(7001, "POS")],
            choice(["shared", "inline", "runs"]),
        )

    def generate_blacklist_workbook():
        entries = [
            (
                choice([_random_timestamp(rng), "2024-02-01", "soon", None]),
                choice(PASSPORTS),
            )
            for _ in range(5)
        ]
        return build_workbook(
            map(truncate_to_seconds, entries), counts_from_1904=choice([True, False])
        )

    files = {}
    for office in ("north", "south/2024/sent again", "a+b %20 dt=1"):
        files |= {
            f"{office}/transactions_{d}2024.txt": generate_transaction_file()
            for d in ("2602", "2702", "0103", "0203")
        }
        files |= {
            f"{office}/terminals_{d}2024.xlsx": generate_terminal_workbook()
            for d in ("2702", "2902", "0103", "0203")
        }
        files |= {
            f"{office}/passport_blacklist_{d}2024.xlsx": generate_blacklist_workbook()
            for d in ("2702", "2802", "0103")
        }
    files |= {
        "copy/transactions_27022024.txt": files["north/transactions_27022024.txt"],
        "transactions_30022024.txt": generate_transaction_file(),
        "terminals_01032024.txt": generate_transaction_file(),
        "Отдел/выгрузка_01032024.old.txt": generate_transaction_file(),
        "_old/.sent 10:30/_transactions_02032024.txt": generate_transaction_file(),
        "[x]*?{y,z}#\\'/terminals_a:b_02032024.xlsx": generate_terminal_workbook(),
        "empty/transactions_02032024.txt": b"",
        "empty/terminals_28022024.xlsx": b"",
        "empty/notes.txt": b"",
        "header/transactions_02032024.txt": build_transaction_file([]),
        "cut/terminals_29022024.xlsx": generate_terminal_workbook()[:700],
        "terminals_latest.xlsx": generate_terminal_workbook(),
        "passport_blacklist_1032024.xlsx": generate_blacklist_workbook(),
        "TRANSACTIONS_27022024.TXT": generate_transaction_file(),
        "terminals_27022024.xlsx.d/readme.md": b"unrelated",
    }
    return [
        (path, datetime(2024, 3, 1, rng.randrange(24)), content)
        for path, content in files.items()
    ]
