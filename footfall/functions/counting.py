"""Aggregate functions for pre-aggregated counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(counts: Column | str) -> Column:
    """Sum the counts, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(counts), F.lit(0))
