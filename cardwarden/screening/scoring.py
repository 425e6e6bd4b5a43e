"""A fraud scoring model trained on investigators' labels.

The model is a logistic regression on features derived only from transactions, which prevents label leakage through
the features. It is stored as plain weights, so scoring is a single column expression.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    log1p,
    struct,
    xxhash64,
)

from cardwarden.functions.amounts import REJECT, rejected
from cardwarden.functions.times import NIGHT_END_HOUR, start_of_hour
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import drop_null_rows
from cardwarden.schemas import TRANSACTION
from cardwarden.storage.scratch import materialize, materialize_if_large

INTERCEPT = "intercept"
REGULARIZATION = 0.01

_HOURLY_KEY = ["card_num", "hour_start", "first_batch_dt"]

# Each feature is a SQL expression over a transaction and its card's activity. Null values default to zero.
FEATURES = {
    "log_amount": "log_amt",
    "above_card_mean": "greatest(log_amt - card_log_amt, 0)",
    "is_rejected": f"upper(oper_result) = '{REJECT}'",
    "is_withdrawal": "upper(oper_type) = 'WITHDRAW'",
    "is_transfer": "upper(oper_type) = 'TRANSFER'",
    "is_deposit": "upper(oper_type) = 'DEPOSIT'",
    "is_at_night": f"hour(trans_date) < {NIGHT_END_HOUR}",
    "nearness_to_midnight": "cos(hour(trans_date) * pi() / 12)",
    "card_volume": "ln(card_operations)",
    "hour_above_card_pace": "greatest(ln(hour_operations * card_hours / card_operations), 0)",
    "other_rejects_in_hour": f"ln(1 + hour_rejects - int(oper_result <=> '{REJECT}'))",
    "hour_has_other_terminal": "hour_has_other_terminal",
}


class Traffic(NamedTuple):
    """Deduplicated transactions (``operations``) and their aggregates per card, clock hour and batch (``activity``)."""

    operations: DataFrame
    activity: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame) -> "Traffic":
        """Deduplicate by ``trans_id``, keeping the record from the earliest batch (``first_batch_dt``)."""
        first_record = F.min(
            struct(col("batch_dt").alias("first_batch_dt"), *TRANSACTION.names[1:])
        ).alias("first")
        deduplicated = (
            drop_null_rows(transactions, "trans_id")
            .groupBy("trans_id")
            .agg(first_record)
            .select("trans_id", "first.*")
        )
        derived_columns = {
            "log_amt": log1p(F.abs("amt")),
            "hour_start": start_of_hour("trans_date"),
        }
        operations = materialize(deduplicated).withColumns(derived_columns)
        return cls(operations, materialize(_aggregate_hourly_activity(operations)))

    def where(self, condition: Column) -> "Traffic":
        """Filter to the batches that satisfy a ``condition`` on ``first_batch_dt``."""
        return Traffic(self.operations.where(condition), self.activity.where(condition))

    def card_profiles(self) -> DataFrame:
        """Return each card's transaction count, number of active hours and mean hourly log amount."""
        return self.activity.groupBy("card_num").agg(
            F.sum("hour_operations").alias("card_operations"),
            count("*").alias("card_hours"),
            avg("hour_log_amt").alias("card_log_amt"),
        )

    def features(self, profiles: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return ``passthrough_columns`` and ``FEATURES`` per transaction, using only its batch and ``profiles``."""
        feature_exprs = (
            f"coalesce(double({expression}), 0) AS {name}"
            for name, expression in FEATURES.items()
        )
        enriched = join_dimension(
            join_dimension(self.operations, self.activity, _HOURLY_KEY, "left"),
            profiles,
            ["card_num"],
            "left",
        )
        return enriched.selectExpr(*passthrough_columns, *feature_exprs)


def train(traffic: Traffic, profiles: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Fit the model on only the labelled transactions in ``traffic`` and return its weights by feature name.

    Unless both classes are present, fall back to an intercept-only model that predicts the smoothed fraud rate.
    """
    labelled_traffic = traffic._replace(
        operations=materialize_if_large(traffic.operations.join(labels, "trans_id"))
    )
    labelled_features = materialize(
        labelled_traffic.features(profiles, "is_fraud").hint("rebalance")
    )
    fraud_count, total_count = labelled_features.agg(
        count_if(col("is_fraud") == 1), count("*")
    ).first()
    if fraud_count in (0, total_count):
        return {
            INTERCEPT: math.log((fraud_count + 1) / (total_count - fraud_count + 1))
        }
    training_data = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled_features)
    model = LogisticRegression(
        labelCol="is_fraud", regParam=REGULARIZATION, tol=1e-4
    ).fit(training_data)
    return {
        INTERCEPT: model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    }


def compute_fraud_score(weights: Mapping[str, float]) -> Column:
    """Return the predicted fraud probability as a column expression over the output of ``Traffic.features``."""
    terms = (
        f"{weight!r}D * {1 if name == INTERCEPT else name}"
        for name, weight in sorted(weights.items())
    )
    return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def _aggregate_hourly_activity(operations: DataFrame) -> DataFrame:
    return (
        drop_null_rows(operations, *_HOURLY_KEY)
        .groupBy(*_HOURLY_KEY)
        .agg(
            count("*").alias("hour_operations"),
            count_if(rejected()).alias("hour_rejects"),
            (F.min(xxhash64("terminal")) < F.max(xxhash64("terminal"))).alias(
                "hour_has_other_terminal"
            ),
            avg("log_amt").alias("hour_log_amt"),
        )
    )
