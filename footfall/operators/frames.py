"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def from_rows(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Build a small DataFrame, such as a report, from literals so that reading it needs no Python worker."""
    if not rows:
        return empty_frame(spark, schema)
    literals = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*literals)))


def union_all(
    frames: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union DataFrames by column name. With `allow_missing_columns`, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), frames)


def prepend_literals(rows: DataFrame, **literals: object) -> DataFrame:
    """Add constant columns before the existing columns."""
    return rows.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )


def union_with_label(label_column: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        prepend_literals(rows, **{label_column: name}) for name, rows in frames.items()
    )


def top_rows(
    rows: DataFrame,
    order_by: Sequence[Column],
    limit: int,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows in sort order, optionally prepending a 1-based row number as `rank_column`.

    Each task keeps only its local top rows, which avoids a full sort.
    """
    top = rows.orderBy(*order_by).limit(limit)
    return (
        top.select(
            F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
        )
        if rank_column
        else top
    )
