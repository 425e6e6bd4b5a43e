"""Incrementally update a daily fraud report, so that cost scales with new data rather than stored history."""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from cardwarden.jobs.batches import list_partition_dates
from cardwarden.jobs.loading import Delivery, load_files, settle_doubts
from cardwarden.jobs.publishing import publish_report
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import create_empty_df, drop_null_rows
from cardwarden.schemas import BLACKLIST_FEED, CARD_USE, TRANSACTIONS_FEED
from cardwarden.screening.holders import Bank, get_cards_for_clients
from cardwarden.screening.rules import fraud_report
from cardwarden.session import run_concurrently
from cardwarden.sources.feed import get_valid_records
from cardwarden.storage.scratch import materialize
from cardwarden.storage.warehouse import Warehouse


@dataclass(frozen=True)
class LiveReport:
    """A fraud report computed from two summary tables: each card's earliest use and the blacklisted passports.

    A state file records the fact table revisions that the summaries and the report reflect. If another job changes
    the facts, or a run is interrupted between loading and reporting, the revisions differ and both are rebuilt.
    """

    warehouse: Warehouse
    bank: Bank
    as_of: date | None = None

    def load(self, delivery: Delivery) -> None:
        """Load the delivered files and recompute the findings for the affected passports."""
        warehouse = self.warehouse
        state_file = self.warehouse.note("live-report")
        for feed in (TRANSACTIONS_FEED, BLACKLIST_FEED):
            settle_doubts(warehouse, feed)
        state = state_file.read() or {}
        is_in_sync = state.get("facts") == self._revisions()
        load_files(warehouse, delivery)

        if is_in_sync:
            card_uses, blacklisted = _summarize_facts(
                *(
                    self._arrived(delivery, feed)
                    for feed in (TRANSACTIONS_FEED, BLACKLIST_FEED)
                )
            )
            write_card_uses = warehouse.earliest_card_uses.upsert
            write_blacklisted = warehouse.listed_passports.upsert
        else:
            card_uses, blacklisted = _summarize_facts(
                warehouse.transactions.read(), warehouse.blacklist.read()
            )
            write_card_uses = warehouse.earliest_card_uses.overwrite
            write_blacklisted = warehouse.listed_passports.overwrite
        run_concurrently(
            warehouse.spark,
            partial(write_card_uses, card_uses),
            partial(write_blacklisted, blacklisted),
        )

        report_date = self.as_of or max(
            list_partition_dates(warehouse.transactions), default=None
        )
        if report_date and is_in_sync and state["day"] == str(report_date):
            publish_report(
                warehouse,
                self._restated(card_uses, blacklisted, report_date),
                report_date,
            )
        elif report_date:
            publish_report(
                warehouse, self._findings(self.bank, report_date), report_date
            )
        state_file.write({"facts": self._revisions(), "day": str(report_date)})

    def _restated(
        self, card_uses: DataFrame, blacklisted: DataFrame, report_date: date
    ) -> DataFrame:
        cards = join_dimension(
            self.bank.cards,
            card_uses.select("card_num").distinct(),
            ["card_num"],
            "left_semi",
        )
        cardholders = get_cards_for_clients(
            replace(self.bank, cards=cards),
            self.bank.clients.select("client_id", "passport_num"),
        )
        affected_passports = materialize(
            cardholders.select("passport_num").union(blacklisted).distinct()
        )
        clients = join_dimension(
            self.bank.clients, affected_passports, ["passport_num"], "left_semi"
        )
        existing_findings = self.warehouse.fraud_report.read([report_date]).drop(
            "business_dt"
        )
        unchanged_findings = join_dimension(
            existing_findings,
            affected_passports.toDF("passport"),
            ["passport"],
            "left_anti",
        )
        return unchanged_findings.unionByName(
            self._findings(replace(self.bank, clients=clients), report_date)
        )

    def _findings(self, bank: Bank, report_date: date) -> DataFrame:
        earliest_uses = self.warehouse.earliest_card_uses.read().selectExpr(
            "*", "explode(sequence(1, tied_count))"
        )
        null_date_exprs = (
            "CAST(NULL AS timestamp_ntz) AS entry_dt",
            "date(NULL) AS batch_dt",
        )
        return fraud_report(
            earliest_uses,
            bank,
            self.warehouse.listed_passports.read().selectExpr("*", *null_date_exprs),
            report_date,
        )

    def _arrived(self, delivery: Delivery, feed: str) -> DataFrame:
        staging = self.warehouse.staging[feed]
        return get_valid_records(
            staging.read()
            if delivery.days(feed)
            else create_empty_df(staging.spark, staging.schema)
        )

    def _revisions(self) -> list[str]:
        return [
            self.warehouse.transactions.revision(),
            self.warehouse.blacklist.revision(),
        ]


def _summarize_facts(
    transactions: DataFrame, blacklist: DataFrame
) -> tuple[DataFrame, DataFrame]:
    card_uses = drop_null_rows(transactions, *CARD_USE.names).selectExpr(
        *CARD_USE.names, "1 AS tied_count"
    )
    return (
        card_uses,
        drop_null_rows(blacklist, "passport_num").select("passport_num").distinct(),
    )
