"""Unsupervised behaviour models: client spending segmentation and per-card anomaly scoring."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    ln,
    nullifzero,
    stddev_pop,
    struct,
    try_divide,
)

from cardwarden.functions.times import NIGHT_END_HOUR
from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import drop_null_rows
from cardwarden.reports.terminals import with_terminal_version
from cardwarden.schemas import OPERATION
from cardwarden.screening.holders import Bank, get_cards_for_clients
from cardwarden.session import run_concurrently
from cardwarden.storage.scratch import materialize, materialize_if_large

# A client's profile is the mean of each feature over their transactions.
SPENDING_FEATURES = {
    "mean_log_amt": "ln(amt)",
    "withdraw_share": "int(oper_type <=> 'WITHDRAW')",
    "deposit_share": "int(oper_type <=> 'DEPOSIT')",
    "night_share": f"int(hour(trans_date) < {NIGHT_END_HOUR})",
}
# A feature whose standard deviation across clients is below this is constant up to floating-point error.
SPREAD_EPSILON = 1e-12

TIME_OF_DAY_BUCKETS = 4
# Card baselines are smoothed with two priors: the bank-wide time-of-day distribution and this log-amount variance.
# The priors carry the same weight as ``PRIOR_ROWS`` of the card's own transactions.
PRIOR_VARIANCE = 0.75
PRIOR_ROWS = 4


def build_spending_profiles(transactions: DataFrame, bank: Bank) -> DataFrame:
    """Average ``SPENDING_FEATURES`` per client over transactions with a timestamp and a positive amount.

    The fact table is pre-aggregated by card before any join.
    """
    sums = (
        expr(f"sum({expression}) AS {name}")
        for name, expression in SPENDING_FEATURES.items()
    )
    spending = transactions.where("amt > 0 AND trans_date IS NOT NULL")
    per_card = spending.groupBy("card_num").agg(count("*").alias("operations"), *sums)
    with_clients = per_card.join(
        get_cards_for_clients(bank, bank.clients.select("client_id")), "card_num"
    )
    return with_clients.groupBy("client_id").agg(
        *(
            expr(f"sum({name}) / sum(operations) AS {name}")
            for name in SPENDING_FEATURES
        )
    )


def assign_spending_segments(
    transactions: DataFrame, bank: Bank, num_segments: int = 4, num_seeds: int = 3
) -> DataFrame:
    """Return each client's profile and zero-based segment, assigned by k-means on the standardized features.

    K-means can converge to a poor local optimum, so ``num_seeds`` models are fitted and the lowest-cost one is kept.
    """
    profiles = materialize(build_spending_profiles(transactions, bank))
    feature_stats = profiles.agg(
        *(struct(avg(name), stddev_pop(name)) for name in SPENDING_FEATURES)
    ).first()
    standardized = {
        f"standard_{name}": (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(SPENDING_FEATURES, feature_stats)
        if stddev and stddev > SPREAD_EPSILON
    }
    if not standardized:
        return profiles.withColumn("segment", lit(0))
    features = VectorAssembler(
        inputCols=list(standardized), outputCol="features"
    ).transform(profiles.withColumns(standardized))
    estimators = (
        KMeans(k=num_segments, seed=seed, initSteps=3, maxIter=50, tol=0.01)
        for seed in range(num_seeds)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(
        *profiles.columns, col("prediction").alias("segment")
    )


def compute_anomaly_scores(
    transactions: DataFrame, terminal_history: DataFrame
) -> DataFrame:
    """Score each transaction's deviation from its card's baseline. Zero means no anomaly.

    ``amount_surprise`` grows with the standardized distance of the log amount from the mean of the card's other
    transactions. ``hour_surprise`` is the log ratio of a uniform share to the card's share of this time-of-day
    bucket, floored at zero. ``place_surprise`` is the log ratio of the card's transaction count in its most frequent
    city to its count in this one. ``anomaly_score`` is their sum. Components with missing inputs score zero.
    """
    operations = transactions.select(*OPERATION.names, "terminal")
    with_city = with_terminal_version(operations, terminal_history, ["terminal_city"])
    context_expr = f"struct(terminal_city AS city, int(hour(trans_date) * {TIME_OF_DAY_BUCKETS} / 24) AS band) AS setting"
    events = materialize_if_large(with_city.drop("version_id")).selectExpr(
        "*", context_expr, "log1p(abs(amt)) AS log_amt"
    )
    with_baselines = (
        join_dimension(
            events, _compute_card_baselines(events), ["card_num", "setting"], "left"
        )
        .selectExpr("*", "nullif(amounts - 1, 0) AS others")
        .selectExpr("*", "(log_sum - log_amt) / others AS usual")
        .selectExpr(
            "*",
            "greatest(square_sum - log_amt * log_amt - others * usual * usual, 0) AS scatter",
        )
    )
    # Negative log density of Student's t, shifted to a minimum of zero. Fewer other rows give heavier tails.
    scaled_sum_squares = f"(scatter + {PRIOR_VARIANCE * PRIOR_ROWS}) * (1 + 1 / others)"
    score_exprs = {
        "amount_surprise": f"(others + {PRIOR_ROWS}) / 2 * log1p(try_divide(pow(log_amt - usual, 2), {scaled_sum_squares}))",
        "hour_surprise": "hour_surprise",
        "place_surprise": "place_surprise",
    }
    score_columns = (
        f"coalesce({expression}, 0) AS {name}"
        for name, expression in score_exprs.items()
    )
    scored = with_baselines.selectExpr(
        *OPERATION.names, "terminal", "terminal_city", *score_columns
    )
    return scored.withColumn("anomaly_score", expr(" + ".join(score_exprs)))


def _compute_card_baselines(events: DataFrame) -> DataFrame:
    """Compute baselines per card and ``setting`` (city and time-of-day bucket). Windows run on pre-aggregated rows."""
    context_stats = (
        drop_null_rows(events, "card_num")
        .groupBy("card_num", "setting")
        .agg(
            count("setting.band").alias("timed"),
            count("setting.city").alias("placed"),
            count("log_amt").alias("amounts"),
            F.sum("log_amt").alias("log_sum"),
            expr("sum(log_amt * log_amt) AS square_sum"),
        )
    )
    card_window = Window.partitionBy("card_num")
    totals = context_stats.repartition("card_num").select(
        "card_num",
        "setting",
        F.sum("timed")
        .over(Window.partitionBy("card_num", "setting.band"))
        .alias("in_band"),
        F.sum("placed")
        .over(Window.partitionBy("card_num", "setting.city"))
        .alias("in_city"),
        *(
            F.sum(name).over(card_window).alias(name)
            for name in ("timed", "amounts", "log_sum", "square_sum")
        ),
    )
    # The card's leave-one-out share of this time-of-day bucket, smoothed towards the bank-wide share.
    pseudo_count = (
        PRIOR_ROWS * lit(_compute_time_of_day_shares(events))[col("setting.band")]
    )
    smoothed_share = (nullifzero("in_band") - 1 + pseudo_count) / (
        col("timed") - 1 + PRIOR_ROWS
    )
    score_columns = {
        "hour_surprise": greatest(-ln(smoothed_share * TIME_OF_DAY_BUCKETS), lit(0.0)),
        "place_surprise": ln(try_divide(F.max("in_city").over(card_window), "in_city")),
    }
    return totals.withColumns(score_columns).drop("timed", "in_band", "in_city")


def _compute_time_of_day_shares(events: DataFrame) -> list[float]:
    """Return the bank-wide share of transactions in each time-of-day bucket."""
    counts = dict(
        events.where("trans_date IS NOT NULL").groupBy("setting.band").count().collect()
    )
    return [
        counts.get(bucket, 0) / max(sum(counts.values()), 1)
        for bucket in range(TIME_OF_DAY_BUCKETS)
    ]
