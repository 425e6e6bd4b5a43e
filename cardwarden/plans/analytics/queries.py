"""Sketch-based estimates, link analysis and model scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardwarden.jobs.fraud_model import score_transactions, train_fraud_model
from cardwarden.operators.bloom import build_bloom_filter, apply_bloom_filter
from cardwarden.plans.calendar import FIRST_SCORED_DAY
from cardwarden.reports import estimates
from cardwarden.screening import behaviour, identity
from cardwarden.screening.scoring import Traffic
from cardwarden.screening.terminal_risk import compute_terminal_risk
from cardwarden.sources.extract import ExtractReader
from cardwarden.storage.warehouse import Warehouse


def approx_cards_per_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards per terminal."""
    return estimates.estimate_cards_per_terminal(
        ExtractReader(spark, data_dir).transactions()
    )


def approx_weekly_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active cards for each day and its trailing week."""
    return estimates.estimate_weekly_active_cards(
        ExtractReader(spark, data_dir).transactions()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile amounts per operation type and result."""
    return estimates.estimate_amount_quantiles(
        ExtractReader(spark, data_dir).transactions()
    )


def approx_heavy_cards_and_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards and terminals that account for at least 0.1% of all transactions."""
    return estimates.find_heavy_hitters(ExtractReader(spark, data_dir).transactions())


def approx_blacklist_prescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the blacklist and return the clients that may match it."""
    filter_table = Warehouse.scratch(spark).blacklist_filter
    extract = ExtractReader(spark, data_dir)
    filter_table.publish(build_bloom_filter(extract.blacklist(), "passport_num"))
    return apply_bloom_filter(
        extract.clients().select("client_id", "passport_num"),
        "passport_num",
        filter_table.read(),
    )


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client records by shared passport or phone, and count the blacklisted records in each cluster."""
    extract = ExtractReader(spark, data_dir)
    return identity.find_identity_clusters(extract.clients(), extract.blacklist())


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's hop count to the nearest blacklisted client via shared passports or phones."""
    extract = ExtractReader(spark, data_dir)
    return identity.compute_blacklist_link_distance(
        extract.clients(), extract.blacklist()
    )


def terminal_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each terminal by propagating risk from blacklisted holders' cards through shared terminals."""
    extract = ExtractReader(spark, data_dir)
    return compute_terminal_risk(
        extract.transactions(), extract.bank(), extract.blacklist()
    )


def fraud_score_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train and save a model on labelled transactions delivered before ``cutoff_date``, then score the newer ones."""
    warehouse = Warehouse.scratch(spark)
    extract = ExtractReader(spark, data_dir)
    traffic = Traffic.of(extract.transactions())
    train_fraud_model(warehouse, traffic, extract.fraud_labels(), before=cutoff_date)
    return score_transactions(
        warehouse, traffic.where(col("first_batch_dt") >= cutoff_date)
    )


def client_spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into four segments by card usage."""
    extract = ExtractReader(spark, data_dir)
    return behaviour.assign_spending_segments(extract.transactions(), extract.bank())


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction's deviation from its card's usual amounts, hours and locations."""
    extract = ExtractReader(spark, data_dir)
    return behaviour.compute_anomaly_scores(
        extract.transactions(), extract.terminal_history()
    )
