"""Audits of keys, references, column widths and control totals. Except for the totals, valid data returns no rows."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.reports import audits
from cardwarden.screening.blacklist import find_format_mismatches
from cardwarden.sources.extract import ExtractReader


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the staged feeds, distinguishing exact duplicates from conflicting rows."""
    return audits.audit_duplicate_keys(ExtractReader(spark, data_dir).table)


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned values in the five foreign keys."""
    return audits.audit_foreign_keys(ExtractReader(spark, data_dir).table)


def column_width_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored strings that exceed their declared column width."""
    return audits.audit_column_widths(ExtractReader(spark, data_dir).table)


def terminal_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminal versions with null keys, inverted intervals, overlaps or unexplained gaps."""
    return audits.audit_history(
        ExtractReader(spark, data_dir).terminal_history(), "terminal_id"
    )


def batch_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction batch's row count and amount, and how much of it is late, resent or incomplete."""
    return audits.compute_batch_control_totals(
        ExtractReader(spark, data_dir).transactions()
    )


def blacklist_format_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blacklisted clients that exact matching misses because the passport number is formatted differently."""
    extract = ExtractReader(spark, data_dir)
    return find_format_mismatches(extract.clients(), extract.blacklist())
