"""Jobs that train the fraud model once and use the stored model to score later batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from cardwarden.screening.scoring import Traffic, compute_fraud_score, train
from cardwarden.storage.warehouse import Warehouse


def train_fraud_model(
    warehouse: Warehouse, traffic: Traffic, labels_df: DataFrame, before: date
) -> None:
    """Train on transactions first delivered before the cutoff date, and publish the weights and card profiles."""
    training_data = traffic.where(col("first_batch_dt") < before)
    warehouse.card_profiles.publish(training_data.card_profiles(), note=str(before))
    weights = train(training_data, warehouse.card_profiles.read(), labels_df)
    weight_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    weights_df = warehouse.spark.range(1, numPartitions=1).select(
        explode(weight_map).alias("feature", "weight")
    )
    warehouse.fraud_model.publish(weights_df, note=str(before))


def score_transactions(warehouse: Warehouse, traffic: Traffic) -> DataFrame:
    """Compute each transaction's ``score`` with the latest model. Other batches in the input do not affect it."""
    weights = dict(warehouse.fraud_model.read().collect())
    if not weights:
        raise LookupError(f"no fraud model has been trained in {warehouse.root}")
    key_columns = ("trans_id", "first_batch_dt")
    features_df = traffic.features(warehouse.card_profiles.read(), *key_columns)
    return features_df.select(*key_columns, compute_fraud_score(weights).alias("score"))
