"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
SAMPLE_FILES = 200
MAX_HOT_KEYS = 64
NUM_SALTS = 1024

# Keys with fewer occurrences in a sample do not justify the replication cost of salting.
_MIN_OCCURRENCES = 20


def sample_for_hot_keys(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection."""
    return df.sample(SAMPLE_FRACTION, seed=0)


def sample_files(df: DataFrame) -> DataFrame:
    """Read up to `SAMPLE_FILES` evenly spaced files of a Parquet table. Row sampling would need a full scan."""
    files = sorted(df.inputFiles())
    if len(files) <= SAMPLE_FILES:
        return df
    return df.sparkSession.read.schema(df.schema).parquet(
        *files[:: math.ceil(len(files) / SAMPLE_FILES)]
    )


def find_hot_keys(sample_df: DataFrame, key: str) -> list:
    """Return a sample's most frequent keys, up to `MAX_HOT_KEYS`. They affect join performance, never results."""
    counts_df = sample_df.where(F.col(key).isNotNull()).groupBy(key).count()
    frequent_df = counts_df.where(F.col("count") >= _MIN_OCCURRENCES).orderBy(
        F.desc("count"), key
    )
    return [row[key] for row in frequent_df.limit(MAX_HOT_KEYS).collect()]


def hot_keys_from_counts(
    counts_df: DataFrame, key: str, count_col: str = "count"
) -> list:
    """Return up to `MAX_HOT_KEYS` hot keys from precomputed row counts per key."""
    frequent_df = counts_df.where(F.col(count_col) >= NUM_SALTS).orderBy(
        F.desc(count_col), key
    )
    return [row[key] for row in frequent_df.select(key).limit(MAX_HOT_KEYS).collect()]


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    hot_keys: Sequence = (),
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a skewed `fact_df` to a `lookup_df` that has few rows per key.

    Fact rows with a hot or null key are distributed over `NUM_SALTS` buckets by hashing `salt_by`, and only
    the lookup rows of hot keys are replicated. Because the salt is part of the join key, each side reads
    directly from its own shuffle. Adaptive query execution requires this to split the skewed partitions of
    keys missing from `hot_keys`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    is_hot = F.col(key).isin(list(hot_keys))
    fact_salt = F.when(
        is_hot | F.col(key).isNull(), F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS))
    ).otherwise(0)
    lookup_salts = F.sequence(
        F.lit(0).cast("bigint"), F.when(is_hot, NUM_SALTS - 1).otherwise(0)
    )
    replicated_df = lookup_df.withColumn("_salt", F.explode(lookup_salts))
    return (
        fact_df.withColumn("_salt", fact_salt)
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )
