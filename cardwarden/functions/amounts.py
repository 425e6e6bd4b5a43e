"""Transaction status predicates and the aggregates used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from cardwarden.schemas import TOTAL

SUCCESS = "SUCCESS"
REJECT = "REJECT"


def is_successful() -> Column:
    """Return whether the transaction succeeded."""
    return col("oper_result") == SUCCESS


def rejected() -> Column:
    """Return whether the transaction was declined."""
    return col("oper_result") == REJECT


def success_amount() -> Column:
    """Sum the signed amounts of successful transactions, returning zero if there are none."""
    return (
        coalesce(F.sum(when(is_successful(), col("amt"))), lit(0))
        .cast(TOTAL)
        .alias("success_amt")
    )


def transaction_totals() -> list[Column]:
    """Return the ``row_count``, ``reject_count`` and ``success_amt`` aggregates."""
    return [
        count("*").alias("row_count"),
        count_if(rejected()).alias("reject_count"),
        success_amount(),
    ]
