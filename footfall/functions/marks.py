"""Data quality flags: arrays of short error codes for a row. The arrays are never null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_quality_flags(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the flags whose condition is true, in the given order."""
    return concat_quality_flags(
        *[
            F.when(condition, F.array(F.lit(flag)))
            for flag, condition in conditions.items()
        ]
    )


def concat_quality_flags(*flag_arrays: Column | str) -> Column:
    """Concatenate flag arrays, treating nulls (e.g. from the unmatched side of a join) as empty."""
    return F.concat(
        *[F.coalesce(flags, F.array().cast("array<string>")) for flags in flag_arrays]
    )
