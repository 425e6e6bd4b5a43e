"""Monitors over a stream of staged transactions.

Each monitor snapshots the dimension tables at startup, so they can be refreshed while it runs.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from cardwarden.functions.amounts import rejected, transaction_totals
from cardwarden.functions.times import day_of, start_of_hour
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import drop_null_rows
from cardwarden.schemas import CARD_USE, OPERATION, TRANSACTION
from cardwarden.screening.bursts import compute_run_changes
from cardwarden.screening.holders import (
    Bank,
    CardSet,
    get_cards_for_accounts,
    get_cards_for_clients,
    get_transactions_for_cards,
)
from cardwarden.screening.suspects import (
    TimingMode,
    find_account_suspects,
    find_suspect_cards,
    filter_has_passport_expiry,
)
from cardwarden.session import run_concurrently
from cardwarden.storage.scratch import (
    SingleEntryCache,
    freeze,
    is_within_broadcast_threshold,
    materialize,
)
from cardwarden.storage.tables import hash_bucket
from cardwarden.storage.warehouse import Warehouse
from cardwarden.streaming.running import start_stream

CARD_BUCKET = hash_bucket("card_num", 64)


def stream_fraud_alerts(
    warehouse: Warehouse,
    transactions: DataFrame,
    bank: Bank,
    blacklist: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append transactions made with an already invalid account or passport to ``fraud_alerts``.

    Nearly all cards expire eventually, so a large set is filtered by the micro-batch's latest date and cached for it.
    """
    cards = freeze(
        find_suspect_cards(bank, blacklist, date.max, TimingMode.EVENT_TIME).drop(
            "account_num", "fio"
        )
    )
    get_suspects_as_of = SingleEntryCache(
        warehouse.spark, lambda day: CardSet.of(cards.where(col("since") <= day))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_within_broadcast_threshold(cards):
            suspects = CardSet.of(cards)
        else:
            batch_df = materialize(batch_df)
            suspects = get_suspects_as_of(
                batch_df.agg(F.max(day_of("trans_date"))).first()[0]
            )
        matches = suspects.match(batch_df).where(day_of("trans_date") >= col("since"))
        alerts = matches.withColumnsRenamed(
            {"trans_date": "event_dt", "passport_num": "passport"}
        )
        warehouse.fraud_alerts.replace_partition(batch_id, alerts)

    return start_stream(
        warehouse,
        "fraud_alerts",
        transactions.select(*OPERATION.names),
        process_batch,
        every,
    )


def stream_account_findings(
    warehouse: Warehouse,
    transactions: DataFrame,
    bank: Bank,
    as_of: date,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each passport's earliest expired-account use, with tie and total counts, into ``account_findings``."""
    accounts = drop_null_rows(
        find_account_suspects(bank, as_of), "passport_num"
    ).select("account_num", "passport_num")
    cards = freeze(get_cards_for_accounts(bank.cards, accounts).drop("account_num"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches = get_transactions_for_cards(batch_df, cards).selectExpr(
            "passport_num AS passport",
            "trans_date AS event_dt",
            "1 AS tied_count",
            "1 AS hit_count",
        )
        warehouse.account_findings.upsert(matches, batch_id)

    card_uses = drop_null_rows(transactions, *CARD_USE.names).select(*CARD_USE.names)
    return start_stream(warehouse, "account_findings", card_uses, process_batch, every)


def stream_blacklist_matches(
    warehouse: Warehouse,
    transactions: DataFrame,
    blacklist: DataFrame,
    bank: Bank,
    every: str | None = None,
) -> StreamingQuery:
    """Join the transaction and blacklist streams, appending each match once both sides have arrived.

    A blacklist entry flags transactions of any age, so a stream-stream join would keep the entire fact table in
    state, with all rows for a hot passport in one task. Past rows are instead stored in tables bucketed by card,
    and a new blacklist entry reads only the buckets that contain its holders' cards.
    """
    clients = filter_has_passport_expiry(bank.clients).selectExpr(
        "client_id", "passport_num AS passport"
    )
    passport_cards = freeze(get_cards_for_clients(bank, clients).drop("client_id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        batch_entries = (
            batch_df.where("passport IS NOT NULL")
            .groupBy("passport")
            .agg(F.min("listed_dt").alias("listed_dt"))
        )
        card_updates = join_dimension(
            passport_cards, batch_entries, ["passport"]
        ).withColumn("listed_in", lit(batch_id))
        new_operations = batch_df.where("passport IS NULL").selectExpr(
            *OPERATION.names,
            "batch_dt",
            f"{CARD_BUCKET} AS card_bucket",
            f"{batch_id}L AS micro_batch",
        )
        run_concurrently(
            warehouse.spark,
            partial(warehouse.seen_operations.replace_partitions, new_operations),
            partial(warehouse.listed_cards.upsert, card_updates, batch_id),
        )
        blacklisted_cards = warehouse.listed_cards.read()
        newly_blacklisted = blacklisted_cards.where(col("listed_in") == batch_id)
        buckets = [
            bucket
            for (bucket,) in newly_blacklisted.selectExpr(CARD_BUCKET)
            .distinct()
            .collect()
        ]
        past_operations = warehouse.seen_operations.read(buckets).where(
            col("micro_batch") < batch_id
        )
        matches = get_transactions_for_cards(
            new_operations, blacklisted_cards
        ).unionByName(get_transactions_for_cards(past_operations, newly_blacklisted))
        warehouse.blacklist_matches.replace_partition(batch_id, matches)

    operations = drop_null_rows(transactions, "card_num").select(
        *OPERATION.names, "batch_dt"
    )
    blacklist_entries = drop_null_rows(blacklist, "passport_num").selectExpr(
        "passport_num AS passport", "batch_dt AS listed_dt"
    )
    combined_stream = operations.unionByName(
        blacklist_entries, allowMissingColumns=True
    )
    return start_stream(
        warehouse, "blacklist_matches", combined_stream, process_batch, every
    )


def blacklist_matches(warehouse: Warehouse) -> DataFrame:
    """Return the matches so far with ``known_dt``, the first batch date by which both sides had been delivered.

    ``known_dt`` is computed on read because a blacklist entry from an earlier batch may still arrive.
    """
    blacklisted_cards = warehouse.listed_cards.read().select("card_num", "listed_dt")
    matches = join_dimension(
        warehouse.blacklist_matches.read(), blacklisted_cards, ["card_num"]
    )
    return matches.selectExpr(
        *OPERATION.names, "passport", "greatest(batch_dt, listed_dt) AS known_dt"
    )


def stream_distinct_transactions(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate transactions into ``distinct_transactions``, no matter how late a duplicate arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines them
    map-side. A row is new if it was first and last seen in the same micro-batch.
    """
    deduplicated = (
        transactions.withColumn("seen_at", current_timestamp())
        .groupBy(*TRANSACTION.names)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.distinct_transactions.replace_partition(
            batch_id, batch_df.where("is_new")
        )

    return start_stream(
        warehouse,
        "distinct_transactions",
        deduplicated,
        process_batch,
        every,
        output_mode="update",
    )


def stream_hourly_totals(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert totals per terminal and clock hour into ``hourly_totals``. Late rows update their event-time hour."""
    totals = (
        drop_null_rows(transactions, "terminal", "trans_date")
        .groupBy("terminal", start_of_hour("trans_date").alias("hour_start"))
        .agg(*transaction_totals())
    )
    return start_stream(
        warehouse,
        "hourly_totals",
        totals,
        warehouse.hourly_totals.upsert,
        every,
        output_mode="update",
    )


def stream_reject_runs(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each card's rejection runs into ``reject_runs``. Use ``screening.bursts.filter_bursts`` to find bursts.

    Spark's session windows need a watermark to emit, and would then drop the late rows that bridge two runs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.reject_runs.upsert(
            compute_run_changes(warehouse.reject_runs, batch_df), batch_id
        )

    rejections = transactions.where(rejected()).select(
        "card_num", "trans_date", "amt", "oper_result"
    )
    return start_stream(warehouse, "reject_runs", rejections, process_batch, every)
