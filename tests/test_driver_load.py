"""Tests for driver load with large dimensions and backlogs."""

from cardwarden.operators.joins import choose_join_strategy, join_dimension
from cardwarden.storage.scratch import is_within_broadcast_threshold, materialize
from tests.support.files import deliver
from tests.support.frames import get_physical_plan


def test_large_dimension_is_not_broadcast_despite_small_compressed_size(spark):
    cards_df = materialize(
        spark.range(900_000).selectExpr("lpad(id, 19, '0') AS card_num")
    )
    transactions_df = spark.range(0, 1_800_000, 1000).selectExpr(
        "lpad(id, 19, '0') AS card_num"
    )
    matched_df = join_dimension(transactions_df, cards_df, ["card_num"], "left_semi")
    assert (
        is_within_broadcast_threshold(cards_df)
        and choose_join_strategy(cards_df) == "shuffle_hash"
    )
    assert (
        "Broadcast" not in get_physical_plan(matched_df) and matched_df.count() == 900
    )
