"""Parse StatsD lines (`dotted.name:number|type` with an optional `|@rate`) into named, labelled metrics."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.parsing import DECIMAL, matches
from footfall.functions.times import MINUTE, floor_time
from footfall.monitoring.metric_names import STATSD_NAMES

METRIC_TYPES = {"c": "counter", "g": "gauge", "ms": "timer"}
INVALID = "invalid"
WILDCARD_LABELS = ("dag_id", "task_id")

_LINE_PATTERN = rf"[^:|]++:{DECIMAL}\|(?:{'|'.join(METRIC_TYPES)})(?:\|@{DECIMAL})?"
_SEPARATORS = r":|\|@?"


def parse_lines(
    lines: DataFrame, name_mapping: Mapping[str, str] = STATSD_NAMES
) -> DataFrame:
    """Parse `line_text` into `kind`, `metric`, labels and `metric_value`. All but `kind` are null for invalid lines.

    Counters are divided by their sample rate, and timers are converted to seconds. In `name_mapping`, `*` matches
    one segment of a dotted name. Unmapped names have each non-alphanumeric character replaced by an underscore.
    """
    text = F.col("line_text")
    split_lines = lines.withColumn(
        "parts", F.when(matches(text, _LINE_PATTERN), F.split(text, _SEPARATORS))
    )
    name, raw_value, type_code, sample_rate = (
        F.get("parts", index) for index in range(4)
    )
    raw_value = raw_value.cast("double")
    sample_rate = F.coalesce(sample_rate.cast("double"), F.lit(1.0))
    is_valid = F.isnotnull("parts") & (sample_rate > 0) & (sample_rate <= 1)
    kind = F.coalesce(
        *[
            F.when(is_valid & (type_code == code), kind)
            for code, kind in METRIC_TYPES.items()
        ],
        F.lit(INVALID),
    )
    value = (
        F.when(type_code == "c", F.try_divide(raw_value, sample_rate))
        .when(type_code == "ms", raw_value / 1000)
        .otherwise(raw_value)
    )
    parsed = split_lines.withColumns(
        {
            "kind": kind,
            "name": F.when(is_valid, name),
            "metric_value": F.when(is_valid, value),
        }
    )

    mapping_cases = []
    for template, metric in name_mapping.items():
        pattern = re.escape(template).replace(r"\*", "[^.]++")
        wildcard_indices = [
            index
            for index, part in enumerate(template.split("."), start=1)
            if part == "*"
        ]
        labels = [
            F.split_part("name", F.lit("."), F.lit(index)) for index in wildcard_indices
        ]
        mapping_cases.append(
            F.when(matches(F.col("name"), pattern), F.array(F.lit(metric), *labels))
        )
    with_series = parsed.withColumn(
        "series",
        F.coalesce(
            *mapping_cases, F.array(F.regexp_replace("name", "[^A-Za-z0-9]", "_"))
        ),
    )
    series_columns = [
        F.get("series", index).alias(column)
        for index, column in enumerate(("metric", *WILDCARD_LABELS))
    ]
    return with_series.select(*lines.columns, "kind", *series_columns, "metric_value")


def aggregate_per_minute(parsed: DataFrame) -> DataFrame:
    """Aggregate to one `value` per series and minute: sum for counters, latest for gauges and mean for timers.

    Exact duplicates, including the sender and the microsecond of arrival, are the same line stored twice and
    are dropped. The same text with a different timestamp is a separate event.
    """
    kind, value = F.col("kind"), F.col("metric_value")
    aggregated_value = (
        F.when(kind == "counter", F.sum(value))
        .when(kind == "gauge", F.max(F.struct("received_ts", value))["metric_value"])
        .otherwise(F.avg(value))
    )
    minute = floor_time("received_ts", MINUTE).alias("minute_start")
    grouped = (
        parsed.where(kind != INVALID)
        .distinct()
        .groupBy("instance_name", "kind", "metric", *WILDCARD_LABELS, minute)
    )
    return grouped.agg(
        F.count("*").alias("lines"),
        aggregated_value.alias("value"),
        F.max(value).alias("greatest"),
    )
