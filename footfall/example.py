"""Dates and saved dashboard filters for the example dataset, a shop's clickstream from early 2025.

The predefined queries use these values as defaults, so their results are reproducible when they are called
with only a data directory. Jobs and the CLI do not use them.
"""

from datetime import UTC, date, datetime

LOAD_TIME = datetime(2025, 3, 12, tzinfo=UTC)

# Earlier load times, for queries that replay several loads.
MID_FEBRUARY = datetime(2025, 2, 20, tzinfo=UTC)
START_OF_MARCH = datetime(2025, 3, 1, tzinfo=UTC)
SECOND_WEEK_OF_MARCH = datetime(2025, 3, 8, tzinfo=UTC)

# Models are trained on the three weeks between these two Mondays and tested on later data.
TRAINING_START = datetime(2025, 2, 10, tzinfo=UTC)
TRAINING_END = datetime(2025, 3, 3, tzinfo=UTC)

FIRST_WEEK_OF_MARCH = (date(2025, 3, 1), date(2025, 3, 7))

# Dashboard filters for one week in the main markets, on the main browsers.
MAIN_MARKETS = {
    "first_day": date(2025, 2, 24),
    "last_day": date(2025, 3, 2),
    "countries": ("US", "DE", "IN", "BR"),
    "device_types": ("Mobile", "Computer"),
    "browsers": ("Lumora", "Quillet"),
}
