"""Streaming tests for late-arriving data and failures between writing and committing a micro-batch."""

from contextlib import contextmanager
from datetime import timedelta
from decimal import Decimal
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from cardwarden.schemas import BLACKLIST_BATCHES, TRANSACTION_BATCHES
from cardwarden.screening.bursts import filter_bursts
from cardwarden.sources.landing import Landing
from cardwarden.streaming import monitors
from cardwarden.streaming.running import STREAM_SETTINGS, read_staged_stream
from tests.support.faults import fail_after
from tests.support.files import deliver
from tests.support.frames import at, to_multiset, day, create_df, values
from tests.support.tiny_bank import AS_OF

NOON = at("2021-03-02 12:00:00")
SECONDS_PER_YEAR = 365 * 86_400
TABLES_MODULE = "cardwarden.storage.tables"
MOVE_TO_TARGET = "cardwarden.sources.landing.Landing.move_to"


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def make_transaction(card_num, offset_seconds, batch_date="2021-03-02"):
    return (
        None,
        seconds_after_noon(offset_seconds),
        Decimal(1),
        card_num,
        None,
        "REJECT",
        "T1",
        day(batch_date),
    )


class FileStreamSource:
    """A streaming source backed by a directory of staged Parquet files."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = deliver(folder, {})
        self.schema = schema

    def add(self, *rows):
        create_df(self.spark, self.schema, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)

    def stream(self):
        return read_staged_stream(self.spark, self.folder, self.schema)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "transactions", TRANSACTION_BATCHES)


def run_and_replay_batch(start_query, injected_failure):
    """Process the available data, fail before the commit, then restart the query to replay the micro-batch."""
    with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
        start_query().awaitTermination()
    start_query().awaitTermination()


@contextmanager
def stored_files_read(warehouse):
    """Record the input files of every warehouse scan within the context, excluding staging tables."""
    scanned_files = []
    original_parquet = DataFrameReader.parquet

    def read_and_record_files(*args, **kwargs):
        df = original_parquet(*args, **kwargs)
        scanned_files.extend(
            path
            for path in df.inputFiles()
            if warehouse.root in path and "/stg_" not in path
        )
        return df

    with patch.object(DataFrameReader, "parquet", read_and_record_files):
        yield scanned_files


def test_deduplicates_transactions_across_restarts(spark, warehouse, inbox):
    start_query = partial(
        monitors.stream_distinct_transactions, warehouse, inbox.stream()
    )
    inbox.add(
        make_transaction("C1", 0), make_transaction("C1", 0), make_transaction(None, 0)
    )
    start_query().awaitTermination()
    inbox.add(
        make_transaction("C1", 0, "2021-06-01"),
        make_transaction(None, 0, "2021-06-01"),
        make_transaction("C2", 0),
    )
    run_and_replay_batch(
        start_query, fail_after(f"{TABLES_MODULE}.Table.replace_partition")
    )
    assert values(warehouse.distinct_transactions.read(), "card_num") == [
        None,
        "C1",
        "C2",
    ]
    assert not any(spark.conf.get(key, None) for key in STREAM_SETTINGS)


def test_late_event_updates_hourly_total(warehouse, inbox):
    start_query = partial(monitors.stream_hourly_totals, warehouse, inbox.stream())
    inbox.add(make_transaction("C1", 0), make_transaction("C1", SECONDS_PER_YEAR))
    start_query().awaitTermination()
    inbox.add(make_transaction("C1", 3599.5))
    run_and_replay_batch(
        start_query, fail_after(f"{TABLES_MODULE}.VersionedTable.publish_by")
    )
    assert to_multiset(
        warehouse.hourly_totals.read(), "hour_start", "row_count"
    ) == to_multiset([(NOON, 2), (seconds_after_noon(SECONDS_PER_YEAR), 1)])


def test_late_event_merges_two_bursts(warehouse, inbox):
    start_query = partial(monitors.stream_reject_runs, warehouse, inbox.stream())
    inbox.add(
        *(make_transaction("C1", offset) for offset in (0, 1, 2, 1202, 1203, 1204)),
        make_transaction("C2", 0),
        make_transaction("C2", 9),
    )
    start_query().awaitTermination()
    assert values(filter_bursts(warehouse.reject_runs.read()), "first_dt") == [
        NOON,
        seconds_after_noon(1202),
    ]
    inbox.add(
        make_transaction("C1", 602),
        make_transaction("C1", -600),
        make_transaction("C2", 9),
    )
    run_and_replay_batch(
        start_query, fail_after(f"{TABLES_MODULE}.VersionedTable.publish_by")
    )
    assert to_multiset(filter_bursts(warehouse.reject_runs.read())) == to_multiset(
        [("C1", seconds_after_noon(-600), seconds_after_noon(1204), 8, 1)]
    )


def test_late_event_with_earlier_timestamp_replaces_account_finding(
    warehouse, inbox, bank
):
    start_query = partial(
        monitors.stream_account_findings, warehouse, inbox.stream(), bank, AS_OF
    )
    inbox.add(
        make_transaction("C1", 0),
        make_transaction("C1b", 0),
        make_transaction("C3", -9),
        make_transaction("C6", -9),
    )
    start_query().awaitTermination()
    assert to_multiset(warehouse.account_findings.read()) == to_multiset(
        [("P1", NOON, 2, 2)]
    )
    inbox.add(make_transaction("C1", -5), make_transaction("C1", 5))
    run_and_replay_batch(
        start_query, fail_after(f"{TABLES_MODULE}.VersionedTable.publish_by")
    )
    assert to_multiset(warehouse.account_findings.read()) == to_multiset(
        [("P1", seconds_after_noon(-5), 1, 4)]
    )


def test_new_blacklist_entry_flags_previously_processed_transactions(
    spark, tmp_path, warehouse, inbox, bank
):
    blacklist_source = FileStreamSource(spark, tmp_path / "listings", BLACKLIST_BATCHES)
    start_query = partial(
        monitors.stream_blacklist_matches,
        warehouse,
        inbox.stream(),
        blacklist_source.stream(),
        bank,
    )
    inbox.add(
        make_transaction("C5", 0),
        make_transaction("C5", 0),
        make_transaction("C4", 0),
        make_transaction("C1", 0),
    )
    blacklist_source.add((None, "P1", day("2021-03-09")))
    start_query().awaitTermination()
    inbox.add(make_transaction("C5", 1, "2021-03-07"))
    blacklist_source.add(
        *(
            (None, passport, day("2021-03-05"))
            for passport in ("P1", "P4", "P5", "P5", None)
        )
    )
    run_and_replay_batch(
        start_query,
        fail_after(
            f"{TABLES_MODULE}.Table.replace_partition",
            lambda table, *_: table == warehouse.blacklist_matches,
        ),
    )
    expected = [("P1", 5), ("P5", 5), ("P5", 5), ("P5", 7)]
    assert to_multiset(
        monitors.blacklist_matches(warehouse).selectExpr("passport", "day(known_dt)")
    ) == to_multiset(expected)
