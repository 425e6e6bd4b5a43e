"""Multi-run warehouse plans. The extract's recorded files are replayed into a landing folder in one or two phases."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardwarden.functions.times import day_of
from cardwarden.jobs import terminal_history
from cardwarden.jobs.batches import collect_distinct_dates
from cardwarden.operators.shaping import union_by_name
from cardwarden.plans.calendar import BUSINESS_DATE, HANDOVER_DAY, LANDING_BUSINESS_DATE
from cardwarden.plans.terminals.queries import format_for_export
from cardwarden.schemas import BLACKLIST_FEED, TOTAL, TRANSACTIONS_FEED
from cardwarden.screening.rules import summarize_hits
from cardwarden.session import limit_listing_parallelism, run_concurrently
from cardwarden.sources.extract import ExtractReader
from cardwarden.sources.landing import Landing
from cardwarden.sources.manifest import find_duplicate_deliveries, route_files
from cardwarden.sources.replay import unpack_files
from cardwarden.storage import files
from cardwarden.storage.scratch import materialize, new_scratch_path, tidy
from cardwarden.storage.warehouse import Warehouse

ARCHIVE = "archive"


@dataclass(frozen=True)
class _Site:
    """A scratch warehouse with its own landing and archive folders."""

    extract: ExtractReader
    warehouse: Warehouse
    landing: str
    archive: str

    @classmethod
    def new(cls, spark: SparkSession, data_dir: str) -> "_Site":
        root = new_scratch_path(spark, "site")
        return cls(
            ExtractReader(spark, data_dir),
            Warehouse.scratch(spark),
            f"{root}/landing",
            f"{root}/{ARCHIVE}",
        )

    def recorded_files(self) -> DataFrame:
        return route_files(self.extract.delivered_files())

    def deliver(self, file_filter: Column | str = "true") -> None:
        unpack_files(self.recorded_files().where(file_filter), self.landing)

    def run_daily(self, archive: str | None = None) -> None:
        run_daily(
            self.warehouse,
            Landing.open(self.extract.spark, self.landing),
            self.extract.bank(),
            archive=archive,
        )


def terminal_history_after_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored terminal history after the daily run merges the landing folder's workbooks."""
    site = _Site.new(spark, data_dir)
    site.warehouse.terminal_history.publish(site.extract.terminal_history())
    site.deliver()
    site.run_daily()
    return format_for_export(site.warehouse.terminal_history.read())


def _sum_amount(name: str, amount_expr: str = "amt") -> Column:
    return F.sum(expr(amount_expr)).cast(TOTAL).alias(name)
