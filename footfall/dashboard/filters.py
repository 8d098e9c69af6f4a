"""User-selectable dashboard filters."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.layers.access import DateRange, filter_range


@dataclass(frozen=True)
class Filters:
    """An inclusive date range and the selected countries, device types and browsers. Unset filters match all rows."""

    first_day: date | None = None
    last_day: date | None = None
    countries: Sequence[str] = ()
    device_types: Sequence[str] = ()
    browsers: Sequence[str] = ()

    @property
    def days(self) -> DateRange:
        return self.first_day, self.last_day

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the filters, skipping any whose column is missing from `df`."""
        if "event_date" in df.columns:
            df = filter_range(df, "event_date", *self.days)
        selections = {
            "geo_country": self.countries,
            "device_type": self.device_types,
            "browser_name": self.browsers,
        }
        for column, values in selections.items():
            if values and column in df.columns:
                df = df.where(F.col(column).isin(*values))
        return df
