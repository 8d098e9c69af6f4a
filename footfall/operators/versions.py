"""Deduplication of versioned records to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.lookups import bloom_semi_join, bloom_anti_join


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key.

    Spark applies the row number filter both before and after the shuffle (a partial WindowGroupLimit), so
    each input task shuffles one row per key regardless of the number of versions. Unlike taking the max of
    a struct, this allows column pruning.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *[F.desc(column) for column in order_by]
    )
    return (
        df.withColumn("_place", F.row_number().over(latest_first))
        .where("_place = 1")
        .drop("_place")
    )


def latest_per_key_low_shuffle(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest_per_key`, optimised for wide, stored or cached data with mostly unique keys.

    Duplicate keys are detected by hash, and only their rows are shuffled.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes_df = (
        hashed_df.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    deduplicated_df = latest_per_key(
        bloom_semi_join(hashed_df, duplicate_hashes_df).drop("_hash"), keys, order_by
    )
    return (
        bloom_anti_join(hashed_df, duplicate_hashes_df)
        .drop("_hash")
        .unionByName(deduplicated_df)
    )


def latest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    nullable_cols: Sequence[str],
) -> DataFrame:
    """Return the latest row for each key, using the latest non-null value for each of `nullable_cols`."""
    other_cols = [
        column
        for column in df.columns
        if column not in (*keys, *order_by, *nullable_cols)
    ]
    non_null_exprs = [
        F.max(F.when(F.col(column).isNotNull(), F.struct(*order_by, column)))[
            column
        ].alias(column)
        for column in nullable_cols
    ]
    latest_row = F.max(F.struct(*order_by, *other_cols)).alias("_newest")
    aggregated_df = df.groupBy(*keys).agg(latest_row, *non_null_exprs)
    return aggregated_df.select(*keys, *nullable_cols, "_newest.*").select(*df.columns)
