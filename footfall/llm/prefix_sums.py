"""Distributed prefix sums (running totals) over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.storage import stage


def with_prefix_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` within each group. With no keys, all rows form one group.

    Rows are range-partitioned by (keys, order_by), so a large group spans many partitions. Each partition computes
    local sums, and only one total per partition and group is sorted across partitions.
    """
    # Range boundaries are sampled, so stage the result to give both passes below the same partitions.
    partitioned = df.repartitionByRange(*keys, *order_by)
    staged = stage(
        partitioned.withColumn(
            "_part", F.struct(F.spark_partition_id().alias("_range"), *keys)
        )
    )

    def sum_preceding(
        amount: Column,
        partition_cols: Sequence[Column | str],
        order_cols: Sequence[str],
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    totals = staged.groupBy("_part", *keys).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_part", sum_preceding(F.col("_total"), keys, ["_part"]).alias("_offset")
    )
    local_sums = staged.withColumn("_within", sum_preceding(value, ["_part"], order_by))
    return local_sums.join(offsets, "_part").select(
        *df.columns, (F.col("_offset") + F.col("_within")).alias("before")
    )
