"""Propagate risk from the cards of blacklisted holders across the bipartite graph of cards and terminals."""

from pyspark.sql import DataFrame

from cardwarden.operators.bipartite import propagate_means
from cardwarden.operators.shaping import drop_null_rows
from cardwarden.screening.blacklist import find_blacklisted_clients
from cardwarden.screening.holders import Bank, get_cards_for_clients


def compute_terminal_risk(
    transactions: DataFrame,
    bank: Bank,
    blacklist: DataFrame,
    iterations: int = 10,
    prior_weight: float = 0.15,
) -> DataFrame:
    """Compute ``card_count`` and a ``risk`` score between 0 and 1 for each terminal with transactions.

    A card's prior is 1 if its holder is blacklisted, else 0. Each iteration sets a terminal's risk to the mean of its
    cards, then a card's risk to the weighted average of its prior (``prior_weight``) and its terminals' mean risk.
    """
    blacklisted_clients = find_blacklisted_clients(
        bank.clients.select("client_id", "passport_num"), blacklist
    )
    edges = drop_null_rows(transactions, "card_num", "terminal").select(
        "card_num", "terminal"
    )
    risk_scores = propagate_means(
        edges,
        get_cards_for_clients(bank, blacklisted_clients).select("card_num"),
        iterations,
        prior_weight,
    )
    return risk_scores.toDF("terminal", "card_count", "risk")
