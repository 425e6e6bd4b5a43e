"""A distributed Bloom filter, stored as a table of 64-bit words so it never has to fit on one machine.

Each value sets a few bits in one word. The filter stores no raw values, but anyone with access can test for membership.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    expr,
    lit,
    pmod,
    xxhash64,
)

from cardwarden.operators.joins import join_dimension
from cardwarden.operators.shaping import drop_null_rows
from cardwarden.schemas import LONG, build_schema

BLOOM_FILTER_SCHEMA = build_schema(word_no=LONG, bits=LONG, word_count=LONG)

# Two values per word and seven bits per value give a false positive rate of about 1 in 3,000.
VALUES_PER_WORD = 2
BITS_PER_VALUE = 7
MIN_WORDS = 1024


def build_bloom_filter(
    df: DataFrame, column: str, values_per_word: int = VALUES_PER_WORD
) -> DataFrame:
    """Build a Bloom filter over ``column``, sized by its approximate distinct count, and return the non-zero words."""
    non_null_df = drop_null_rows(df, column)
    word_count = max(
        non_null_df.agg(approx_count_distinct(column)).first()[0] // values_per_word,
        MIN_WORDS,
    )
    words = non_null_df.groupBy(_word_index(column, word_count).alias("word_no")).agg(
        bit_or(_mask(column)).alias("bits")
    )
    return words.withColumn("word_count", lit(word_count).cast(LONG))


def apply_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose ``column`` matches the filter, including rare false positives. Nulls never match."""
    first_word = bloom_filter.first()
    if first_word is None:
        return df.limit(0)
    probe_columns = {
        "word_no": _word_index(column, first_word["word_count"]),
        "_mask": _mask(column),
    }
    probe_df = drop_null_rows(df, column).withColumns(probe_columns)
    all_bits_set = expr("bits & _mask = _mask")
    return join_dimension(
        probe_df,
        bloom_filter.drop("word_count"),
        ["word_no"],
        "left_semi",
        where=all_bits_set,
    ).drop(*probe_columns)


def _word_index(column: str, word_count: int) -> Column:
    return pmod(xxhash64(column), lit(word_count))


def _mask(column: str) -> Column:
    """Build a value's bit mask, using 6-bit slices of a second hash as the bit positions."""
    hash_expr = f"xxhash64('bits', `{column}`)"
    return expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_expr} >> {6 * i}) & 63))"
            for i in range(BITS_PER_VALUE)
        )
    )
