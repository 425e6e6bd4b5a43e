"""Joins from transactions to their card, account and cardholder. Join keys use exact string matching."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardwarden.functions.people import full_name
from cardwarden.operators.bloom import build_bloom_filter, apply_bloom_filter
from cardwarden.operators.joins import join_dimension
from cardwarden.session import run_concurrently
from cardwarden.storage.scratch import (
    freeze,
    is_within_broadcast_threshold,
    materialize,
    materialize_if_large,
)

# About one byte per card, which gives a false positive rate of about 5%. The join then drops the false positives.
_CARDS_PER_FILTER_WORD = 8


@dataclass(frozen=True)
class Bank:
    """The three dimension tables, each with a unique key: ``card_num``, ``account_num`` and ``client_id``."""

    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame

    def frozen(self) -> "Bank":
        """Return a snapshot that is unaffected by dimension refreshes, as required by long-running streams."""
        snapshot_actions = (
            partial(freeze, df) for df in (self.cards, self.accounts, self.clients)
        )
        return Bank(*run_concurrently(self.cards.sparkSession, *snapshot_actions))


@dataclass(frozen=True)
class CardSet:
    """Cards prepared for joining to any volume of transactions.

    If the cards are too large to broadcast but their Bloom filter is not, ``summary`` holds that filter, which
    drops most transactions before the shuffle.
    """

    cards: DataFrame
    summary: DataFrame | None

    @classmethod
    def of(cls, cards: DataFrame) -> "CardSet":
        """Create a card set, materializing the cards and building a Bloom filter if their size requires it."""
        cards = materialize_if_large(cards)
        if is_within_broadcast_threshold(cards):
            return cls(cards, None)
        bloom_filter = materialize(
            build_bloom_filter(cards, "card_num", _CARDS_PER_FILTER_WORD)
        )
        return cls(
            cards, bloom_filter if is_within_broadcast_threshold(bloom_filter) else None
        )

    def match(self, transactions: DataFrame) -> DataFrame:
        """Return the transactions made with these cards, including all card columns."""
        candidates = (
            transactions
            if self.summary is None
            else apply_bloom_filter(transactions, "card_num", self.summary)
        )
        return join_dimension(candidates, self.cards, ["card_num"], probe=transactions)


def select_holder_details(clients: DataFrame) -> DataFrame:
    """Select the client columns needed for screening, with the full name as ``fio``."""
    return clients.select(
        "client_id",
        "passport_num",
        full_name().alias("fio"),
        "phone",
        "passport_valid_to",
    )


def accounts_of_clients(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return ``account_num`` and ``valid_to`` for the accounts held by ``clients``, plus all client columns."""
    return join_dimension(
        accounts.selectExpr("account_num", "valid_to", "client AS client_id"),
        clients,
        ["client_id"],
    )


def accounts_with_holders(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Left join accounts to their holders in ``clients``. All client columns are null for unmatched accounts."""
    keyed_clients = clients.withColumn("client", col("client_id"))
    return join_dimension(
        accounts.select("account_num", "valid_to", "client"),
        keyed_clients,
        ["client"],
        "left",
    ).drop("client")


def get_cards_for_accounts(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the ``card_num`` of each card on ``accounts``, plus all account columns."""
    return join_dimension(
        cards.select("card_num", "account_num"), accounts, ["account_num"]
    )


def get_cards_for_clients(bank: Bank, clients: DataFrame) -> DataFrame:
    """Return the ``card_num`` of each card held by ``clients``, plus all client columns."""
    accounts = accounts_of_clients(bank.accounts, clients).drop("valid_to")
    return get_cards_for_accounts(bank.cards, accounts).drop("account_num")


def get_transactions_for_cards(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the transactions made with ``cards``, including all card columns.

    This is the only join against the fact table, so the cards are filtered first, starting from the client dimension.
    """
    return (
        CardSet(cards, None)
        if is_within_broadcast_threshold(transactions)
        else CardSet.of(cards)
    ).match(transactions)


def enrich_with_holders(transactions: DataFrame, bank: Bank) -> DataFrame:
    """Enrich every transaction with its account, its holder and a ``link_status`` naming the first failed lookup."""
    accounts = accounts_with_holders(
        bank.accounts,
        select_holder_details(bank.clients).select("client_id", "passport_num", "fio"),
    )
    keyed_accounts = accounts.withColumn("named_account", col("account_num"))
    cards = bank.cards.selectExpr("card_num", "account_num AS named_account")
    status_expr = "CASE WHEN account_num IS NULL THEN 'no_account' WHEN client_id IS NULL THEN 'no_client' ELSE 'linked' END"
    enriched_cards = join_dimension(
        cards, keyed_accounts, ["named_account"], "left"
    ).drop("named_account")
    enriched_transactions = join_dimension(
        transactions,
        enriched_cards.withColumn("link_status", expr(status_expr)),
        ["card_num"],
        "left",
    )
    return enriched_transactions.fillna({"link_status": "no_card"})
