"""Read a folder of Parquet extracts from the bank's systems, with one ``<name>.parquet`` per table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardwarden import schemas
from cardwarden.screening.holders import Bank
from cardwarden.storage.tables import Table, VersionedTable
from cardwarden.storage.warehouse import Warehouse

TABLE_SCHEMAS = {
    "bank_cards": schemas.CARDS,
    "bank_accounts": schemas.ACCOUNTS,
    "bank_clients": schemas.CLIENTS,
    "card_transactions": schemas.TRANSACTION_BATCHES,
    "passport_blacklist": schemas.BLACKLIST_BATCHES,
    "terminal_snapshots": schemas.TERMINAL_SNAPSHOTS,
    "terminal_history": schemas.TERMINAL_HISTORY,
    "landing_files": schemas.DELIVERED_FILES,
    "fraud_labels": schemas.FRAUD_LABELS,
}


@dataclass(frozen=True)
class ExtractReader:
    """Typed readers for the tables in ``folder``, which may also be the root of a warehouse."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``TABLE_SCHEMAS``. The explicit schema avoids a schema inference job."""
        if warehouse_table := self._warehouse_tables.get(name):
            column_renames = (
                {"batch_dt": "snapshot_dt"} if name == "terminal_snapshots" else {}
            )
            return (
                warehouse_table.read()
                .withColumnsRenamed(column_renames)
                .select(*TABLE_SCHEMAS[name].names)
            )
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def bank(self) -> Bank:
        """Read the card, account and client dimensions."""
        return Bank(
            self.table("bank_cards"), self.table("bank_accounts"), self.clients()
        )

    def clients(self) -> DataFrame:
        """Read the client dimension, with one row per client."""
        return self.table("bank_clients")

    def transactions(self) -> DataFrame:
        """Read the staged batches of the transaction feed."""
        return self.table("card_transactions")

    def blacklist(self) -> DataFrame:
        """Read the staged batches of the passport blacklist feed."""
        return self.table("passport_blacklist")

    def terminal_snapshots(self) -> DataFrame:
        """Read the full daily terminal snapshots that have not been merged yet."""
        return self.table("terminal_snapshots")

    def terminal_history(self) -> DataFrame:
        """Read the terminal version history produced by previous merges."""
        return self.table("terminal_history")

    def delivered_files(self) -> DataFrame:
        """Read the landing folder extract, with each file's ``path``, ``arrived_at`` and ``content``."""
        return self.table("landing_files")

    def fraud_labels(self) -> DataFrame:
        """Read the fraud labels that investigators assigned to a subset of transactions."""
        return self.table("fraud_labels")

    @cached_property
    def _warehouse_tables(self) -> dict[str, Table | VersionedTable]:
        warehouse = Warehouse(self.spark, self.folder)
        if not warehouse.transactions.exists():
            return {}
        return {
            "bank_cards": warehouse.cards,
            "bank_accounts": warehouse.accounts,
            "bank_clients": warehouse.clients,
            "card_transactions": warehouse.transactions,
            "passport_blacklist": warehouse.blacklist,
            "terminal_snapshots": warehouse.terminal_snapshots,
            "terminal_history": warehouse.terminal_history,
        }
