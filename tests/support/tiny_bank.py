"""Sample bank data, small enough to verify screening by hand as of 2021-03-03. Clients and passports are synthetic."""

from cardwarden import schemas
from cardwarden.screening.holders import Bank
from tests.support.frames import day, create_df

AS_OF = day("2021-03-03")

# Client ID, patronymic, passport number, passport expiry date (inclusive).
CLIENTS = [
    ("1", "X", "P1", day("2030-01-01")),
    ("VIP-2", None, "P2", day("2021-03-02")),
    ("3", "X", "P3", AS_OF),
    ("4", "X", "P4", None),
    ("5", "X", "P5", day("2030-01-01")),
    ("6", "X", None, day("2030-01-01")),
]
# Card number, account expiry date (inclusive), account holder's client ID.
CARDS = [
    ("C1", day("2021-03-01"), "1"),
    ("C1b", day("2021-03-02"), "1"),
    ("C2", day("2030-01-01"), "VIP-2"),
    ("C3", AS_OF, "3"),
    ("C4", day("2030-01-01"), "4"),
    ("C5", None, "5"),
    ("C6", day("2021-03-01"), "6"),
    ("C7", day("2021-03-01"), "nobody"),
]


def create_sample_bank(spark):
    clients = [
        (client_id, "Альфа", client_id, patronymic, None, *passport_fields, "+0")
        for client_id, patronymic, *passport_fields in CLIENTS
    ]
    return Bank(
        create_df(spark, schemas.CARDS, [(card, f"A-{card}") for card, _, _ in CARDS]),
        create_df(
            spark,
            schemas.ACCOUNTS,
            [(f"A-{card}", valid_to, client_id) for card, valid_to, client_id in CARDS],
        ),
        create_df(spark, schemas.CLIENTS, clients),
    )
