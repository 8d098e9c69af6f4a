"""Skew-safe lookups of preceding rows that avoid sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.storage import stage

# Target number of ranges. Fewer are used if ranges would be smaller than `SHORTEST_RANGE`.
NUM_RANGES = 16_384
SHORTEST_RANGE = 10_000


def with_previous_and_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add `previous` and `earliest`: the last and first non-null `value` among a group's preceding rows.

    Works as a lag, or as an as-of join when only some rows have a value. If `keys` is empty, all rows form
    one group. `order_by` should not produce ties.

    A window partitioned by group would send a hot key to a single task. Instead, rows are sorted globally by
    (keys, order_by) and split into equal-sized ranges, so a large group spans many of them. Each range is
    processed independently, then joined with the values carried over from preceding ranges. The carry-over
    table has at most `NUM_RANGES` rows plus two per shuffle partition, regardless of data size, so it is
    safe to sort in one task and to broadcast.
    """
    # The sort's partition boundaries are sampled. Staging keeps row positions stable across both passes below.
    indexed_df = stage(
        df.orderBy(*keys, *order_by).withColumn(
            "_place", F.monotonically_increasing_id()
        )
    )
    range_size = max(indexed_df.count() // NUM_RANGES + 1, SHORTEST_RANGE)
    ranged_df = indexed_df.withColumn("_range", F.expr(f"_place div {range_size}"))
    group_key = F.struct(*keys) if keys else F.lit(0)

    def build_ranked_value(rank: Column) -> Column:
        return F.when(
            value.isNotNull(),
            F.struct(group_key.alias("group"), rank, value.alias("value")),
        )

    # The max struct belongs to the last group, the only one that can continue into the next range.
    boundaries_df = ranged_df.groupBy("_range").agg(
        F.max(build_ranked_value(F.col("_place"))).alias("_last"),
        F.max(build_ranked_value(-F.col("_place"))).alias("_first"),
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_over_df = boundaries_df.withColumns(
        {column: F.max(column).over(preceding_ranges) for column in ("_last", "_first")}
    )

    def get_carry_over(column: str) -> Column:
        return F.when(F.col(column)["group"] == group_key, F.col(column)["value"])

    preceding_rows = (
        Window.partitionBy("_range", *keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_range_df = ranged_df.withColumns(
        {
            "previous": F.last(value, True).over(preceding_rows),
            "earliest": F.first(value, True).over(preceding_rows),
        }
    )
    return within_range_df.join(F.broadcast(carry_over_df), "_range").select(
        *df.columns,
        F.coalesce("previous", get_carry_over("_last")).alias("previous"),
        F.coalesce(get_carry_over("_first"), "earliest").alias("earliest"),
    )
