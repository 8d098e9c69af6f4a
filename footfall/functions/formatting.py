"""Human-readable number formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_UNITS = ("", " thousand", " million", " billion", " trillion")
SIZE_UNITS = (" B", " KiB", " MiB", " GiB", " TiB")

# Divide counts as decimals, because floating point cannot distinguish an exact rounding tie from a near one.
_COUNT_TYPE = "decimal(18,0)"


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return a ratio of counts as a percentage, rounded half-even to two decimals, or null if `denominator` is 0."""
    return F.bround(
        F.try_divide(numerator.cast(_COUNT_TYPE) * 100, denominator.cast(_COUNT_TYPE)),
        2,
    ).cast("double")


def readable_quantity(count: Column) -> Column:
    """Format a count, e.g. '25.35 thousand'."""
    return _format_with_unit(count, 1_000, QUANTITY_UNITS)


def readable_size(size: Column) -> Column:
    """Format a size in bytes, e.g. '1.50 MiB'."""
    return _format_with_unit(size, 1_024, SIZE_UNITS)


def _format_with_unit(amount: Column, base: int, units: Sequence[str]) -> Column:
    def format_scaled(power: int) -> Column:
        scaled = F.round(
            amount.cast(_COUNT_TYPE) / F.lit(base**power).cast(_COUNT_TYPE), 2
        )
        return F.concat(scaled.cast("string"), F.lit(units[power]))

    unit_cases = [
        F.when(amount >= base**power, format_scaled(power))
        for power in range(len(units) - 1, 0, -1)
    ]
    return F.coalesce(*unit_cases, format_scaled(0))
