"""Consumer lag between the broker and the landed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.bitsets import bit_mask, word_index
from footfall.sources.inputs import PARTITION_KEYS


def partition_lag(broker_records: DataFrame, landed_records: DataFrame) -> DataFrame:
    """Return the latest produced and landed offsets, the lag and the missing offset count per partition.

    Landed offsets are packed into 64-bit masks before the shuffle. This gives an exact distinct count
    while shuffling one row for up to 64 messages.
    """
    offset = F.col("kafka_offset")
    produced = (
        broker_records.where(offset >= 0)
        .groupBy(*PARTITION_KEYS)
        .agg(F.max(offset).alias("produced_offset"))
    )
    offset_masks = (
        landed_records.where(offset >= 0)
        .groupBy(*PARTITION_KEYS, word_index(offset))
        .agg(
            F.bit_or(bit_mask(offset)).alias("mask"),
            F.min(offset).alias("least"),
            F.max(offset).alias("greatest"),
        )
    )
    consumed = offset_masks.groupBy(*PARTITION_KEYS).agg(
        F.max("greatest").alias("landed_offset"),
        (F.max("greatest") - F.min("least") - F.sum(F.bit_count("mask")) + 1).alias(
            "skipped"
        ),
    )
    offset_lag = F.coalesce("produced_offset", F.lit(-1)) - F.coalesce(
        "landed_offset", F.lit(-1)
    )
    return produced.join(consumed, PARTITION_KEYS, "full").select(
        *PARTITION_KEYS,
        "produced_offset",
        "landed_offset",
        F.greatest(offset_lag, F.lit(0)).alias("offset_lag"),
        F.coalesce("skipped", F.lit(0)).alias("missing_offsets"),
    )
