"""Bloom filter joins for looking up a batch's keys in a large history table without shuffling that table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.bitsets import bit_mask

# Maximum number of (word index, bit mask) rows in the Bloom filter. It also never has more rows than keys.
# The false positive rate is 0.04 percent with 10 million keys, and 9 percent with 100 million keys.
FILTER_WORDS = 2**23
_BITS_PER_KEY = 4


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on all of its columns, using null-safe equality. Column types must match.

    A Bloom filter drops nearly all non-matching rows before the shuffle, and an exact join removes the false positives.
    """
    distinct_keys = keys.distinct()
    return _exact_semi_join(bloom_semi_join(df, distinct_keys), distinct_keys)


def selective_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Run a `semi_join` optimised for many keys and few matches. Both sides are read twice and prefiltered."""
    candidates = bloom_semi_join(df, keys)
    return _exact_semi_join(
        candidates, bloom_semi_join(keys, candidates.select(*keys.columns)).distinct()
    )


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `semi_join` plus a few false positives, without shuffling `df`.

    `keys` may be too large to broadcast, so a blocked Bloom filter built from it is broadcast instead.
    """
    return _join_bloom_filter(df, keys, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` drops, without shuffling `df`."""
    return _join_bloom_filter(df, keys, "left_anti")


def _exact_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    # Join on a struct for null-safe equality: unlike plain join keys, struct fields match when both are null.
    join_key = F.struct(*keys.columns).alias("_key")
    return (
        df.select("*", join_key)
        .join(keys.select(join_key), "_key", "left_semi")
        .drop("_key")
    )


def _join_bloom_filter(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(FILTER_WORDS))
    key_mask = reduce(
        Column.bitwiseOR,
        [bit_mask(F.shiftright(key_hash, 6 * i)) for i in range(_BITS_PER_KEY)],
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)
