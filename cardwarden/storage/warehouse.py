"""Warehouse table definitions. Each table is stored in a directory of the same name under a common root."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType, StructType

from cardwarden import schemas
from cardwarden.operators.bloom import BLOOM_FILTER_SCHEMA
from cardwarden.schemas import DAY, LONG, TEXT, build_schema
from cardwarden.screening.bursts import RUN_BUCKET
from cardwarden.screening.holders import Bank
from cardwarden.storage import merge_rules
from cardwarden.storage.notes import JsonStateFile
from cardwarden.storage.scratch import new_scratch_path
from cardwarden.storage.tables import (
    KeyedTable,
    MergeRule,
    Table,
    VersionedTable,
    day_bucket,
    hash_bucket,
)


class Warehouse:
    """Handles to the tables under ``root``. Nothing is created until a job writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoints = f"{self.root}/checkpoints"
        self.tables: dict[str, Table | VersionedTable | KeyedTable] = {}

        # Dimension tables, loaded by full refresh.
        self.cards = self.table("dim_cards", schemas.CARDS)
        self.accounts = self.table("dim_accounts", schemas.ACCOUNTS)
        self.clients = self.table("dim_clients", schemas.CLIENTS)

        # One staging table per feed: records from the most recently read files, with a reason for each rejection.
        self.staging = {
            feed: self.table(
                f"stg_{feed}",
                build_schema(feed_schema, schemas.FILE_ORIGIN, schemas.REJECTION),
            )
            for feed, feed_schema in schemas.FEED_SCHEMAS.items()
        }

        # Fact tables, partitioned by batch date. The path column holds the source file, or null for imported rows.
        self.transactions = self._fact("fact_transactions", schemas.TRANSACTION_BATCHES)
        self.blacklist = self._fact("fact_blacklist", schemas.BLACKLIST_FACT)
        self.terminal_snapshots = self._fact(
            "fact_terminal_snapshots", build_schema(schemas.TERMINAL, batch_dt=DAY)
        )
        self.facts = dict(
            zip(
                schemas.FEEDS,
                (self.transactions, self.terminal_snapshots, self.blacklist),
            )
        )

        # Each version's note records which snapshots have been merged into it.
        self.terminal_history = self.versioned_table(
            "dim_terminal_history", schemas.TERMINAL_HISTORY
        )

        # One current row per business key. Ids that differ only in their last digits share a bucket, so a
        # batch of consecutive ids rewrites only a few buckets.
        self.current_transactions = self.keyed_table(
            "current_transactions",
            schemas.CURRENT_TRANSACTIONS,
            ["trans_id"],
            hash_bucket("left(trans_id, length(trans_id) - 4)", 1024),
            merge_rules.latest_delivery,
        )
        self.blacklist_register = self.keyed_table(
            "blacklist_register",
            schemas.BLACKLIST_REGISTER,
            ["passport_num"],
            hash_bucket("passport_num"),
            merge_rules.widest_listing,
        )

        # Published results.
        self.fraud_report = self.table(
            "fraud_report",
            build_schema(schemas.FRAUD_REPORT, business_dt=DAY),
            "business_dt",
        )
        self.city_hops = self.versioned_table("city_hops", schemas.CITY_HOP)
        self.case_findings = self.versioned_table("case_findings", schemas.FINDING)
        self.fraud_cases = self.versioned_table("fraud_cases", schemas.FRAUD_CASE)
        self.holder_mart = self.table(
            "transaction_holder_mart", schemas.HOLDER_MART, "batch_dt"
        )
        self.blacklist_filter = self.versioned_table(
            "blacklist_filter", BLOOM_FILTER_SCHEMA
        )

        # Bookkeeping: quarantined input, a file ledger per feed, and the few transactions eligible for a report.
        self.quarantine = self.table(
            "quarantine", build_schema(schemas.QUARANTINE, load_id=TEXT), "load_id"
        )
        self.ledgers = {
            feed: self.keyed_table(
                f"ledger_{feed}", schemas.LEDGER, ["path"], day_bucket("batch_dt")
            )
            for feed in schemas.FEEDS
        }
        self.first_card_uses = self.table(
            "first_card_uses", build_schema(schemas.CARD_USE, batch_dt=DAY), "batch_dt"
        )

        # Fraud model: weights (the version note holds the exclusive training cutoff) and training-time card profiles.
        self.fraud_model = self.versioned_table(
            "fraud_model", build_schema(feature=TEXT, weight=DoubleType())
        )
        self.card_profiles = self.versioned_table(
            "card_profiles",
            build_schema(
                card_num=TEXT,
                card_operations=LONG,
                card_hours=LONG,
                card_log_amt=DoubleType(),
            ),
        )

        # Append-only monitor output, partitioned by micro-batch so that a replay overwrites its own partitions.
        self.distinct_transactions = self._stream_table(
            "distinct_transactions", schemas.TRANSACTION
        )
        self.fraud_alerts = self._stream_table("fraud_alerts", schemas.FRAUD_ALERT)
        self.seen_operations = self._stream_table(
            "seen_operations",
            build_schema(schemas.OPERATION, batch_dt=DAY, card_bucket=LONG),
            "card_bucket",
        )
        self.blacklist_matches = self._stream_table(
            "blacklist_matches", schemas.BLACKLIST_MATCH
        )

        # Tables upserted by streaming jobs.
        self.listed_cards = self.keyed_table(
            "listed_cards",
            schemas.BLACKLISTED_CARD,
            ["card_num"],
            hash_bucket("card_num"),
            merge_rules.first_listing,
        )
        self.earliest_card_uses = self.keyed_table(
            "earliest_card_uses",
            build_schema(schemas.CARD_USE, tied_count=LONG),
            ["card_num"],
            hash_bucket("card_num"),
            merge_rules.earliest_use,
        )
        self.listed_passports = self.keyed_table(
            "listed_passports",
            build_schema(passport_num=TEXT),
            ["passport_num"],
            hash_bucket("passport_num"),
        )
        self.account_findings = self.keyed_table(
            "account_findings",
            schemas.ACCOUNT_FINDING,
            ["passport"],
            hash_bucket("passport"),
            merge_rules.earliest_hit,
        )
        self.hourly_totals = self.keyed_table(
            "hourly_totals",
            schemas.HOURLY_TOTALS,
            ["terminal", "hour_start"],
            day_bucket("hour_start"),
        )
        self.reject_runs = self.keyed_table(
            "reject_runs",
            schemas.REJECT_RUN,
            ["card_num", "first_dt", "last_dt"],
            RUN_BUCKET,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory, scoped to the application's lifetime."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        """Register a table that supports appends and partition overwrites."""
        return self.tables.setdefault(
            name, Table(self.spark, f"{self.root}/{name}", schema, partition_by)
        )

    def versioned_table(self, name: str, schema: StructType) -> VersionedTable:
        """Register a table that supports atomic full overwrites."""
        return self.tables.setdefault(
            name, VersionedTable(self.spark, f"{self.root}/{name}", schema)
        )

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_expr: str,
        merge_rule: MergeRule | None = None,
    ) -> KeyedTable:
        """Register a table that supports upserts."""
        table = KeyedTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            tuple(keys),
            bucket_expr,
            merge_rule,
        )
        return self.tables.setdefault(name, table)

    def note(self, name: str) -> JsonStateFile:
        """Return the state file that tracks a job's progress."""
        return JsonStateFile(self.spark, f"{self.root}/notes/{name}")

    def bank(self) -> Bank:
        """Read the card, account and client dimensions."""
        return Bank(self.cards.read(), self.accounts.read(), self.clients.read())

    def register_views(self) -> None:
        """Register each table's current contents as a temp view named after its directory, for ``spark.sql``."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def _fact(self, name: str, schema: StructType) -> Table:
        table = Table(
            self.spark,
            f"{self.root}/{name}",
            build_schema(schema, path=TEXT),
            ("batch_dt",),
            has_revision=True,
        )
        return self.tables.setdefault(name, table)

    def _stream_table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        return self.table(
            name, build_schema(schema, micro_batch=LONG), *partition_by, "micro_batch"
        )
