"""Bitmap-prefiltered joins for lookups that match a minority of a corpus, avoiding a shuffle of the other rows.

The lookup's join keys are hashed into a fixed-size broadcast bitmap (a Bloom filter with one hash function). A row
whose bit is unset has no match. As the bitmap saturates, false positives increase until the join degrades to a plain
shuffle join. The join result is always exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from cardwarden.llm.texts import unique_column_name
from cardwarden.operators.joins import choose_join_strategy, coalesce_to_input_size
from cardwarden.storage.scratch import is_within_broadcast_threshold, materialize

# Maximum bitmap size in 64-bit words, regardless of data size.
BITMAP_WORDS = 1 << 20


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``df`` whose ``key`` is in ``keys_df``, possibly with false positives."""
    return _join_bitmap_filter(df, keys_df, key, "left_semi")


def left_join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left-join ``df`` with ``lookup_df``, which must be unique on ``key`` and share no other column names."""
    lookup_df = materialize(lookup_df)
    hinted = lookup_df.hint(choose_join_strategy(lookup_df))
    columns = [f"`{name}`" for name in df.columns + lookup_df.drop(key).columns]
    if is_within_broadcast_threshold(lookup_df):
        return df.join(hinted, key, "left").select(*columns)
    joined = (
        prefilter_by_keys(df, lookup_df, key).join(hinted, key, "left").select(*columns)
    )
    return joined.unionByName(
        _join_bitmap_filter(df, lookup_df, key, "left_anti"), allowMissingColumns=True
    )


def _join_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    index_col = unique_column_name(df, "word_no")
    bits_col = unique_column_name(df, "bits")
    # Equal keys only produce the same hash if they have the same data type.
    keys = keys_df.select(col(key).cast(df.schema[key].dataType.simpleString()))
    bitmap = coalesce_to_input_size(
        keys.groupBy(_word_index(key).alias(index_col)).agg(
            bit_or(_bit_mask(key)).alias(bits_col)
        )
    )
    is_bit_set = (col(index_col) == _word_index(key)) & (
        col(bits_col).bitwiseAND(_bit_mask(key)) != 0
    )
    return df.join(broadcast(bitmap), is_bit_set, how)


def _word_index(key: str) -> Column:
    return expr(f"pmod(xxhash64(`{key}`), {BITMAP_WORDS})")


def _bit_mask(key: str) -> Column:
    return expr(f"shiftleft(1L, int(shiftrightunsigned(xxhash64(`{key}`), 58)))")
