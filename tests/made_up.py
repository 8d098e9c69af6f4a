"""Test data builders. All data is synthetic, including the accounts, addresses and corrupted messages."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.example import LOAD_TIME
from footfall.layers.access import DerivedLayers
from footfall.layers.feeds import FEEDS
from footfall.monitoring import metric_names as names
from footfall.sources.inputs import RAW_SCHEMA, SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
MISSING = object()


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012d}"


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(", "))
    ]
    return pa.table(
        [[row[index] for row in rows] for index in range(len(fields))],
        pa.schema(fields),
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_inputs(folder: Path, tables: dict[str, list[tuple]], part: int = 0) -> str:
    """Write one Parquet part file for each of the given input tables."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]),
            folder / f"{name}.parquet" / f"part-{part}.parquet",
        )
    return str(folder)


def landed(
    message: dict | str, time: str = "2025-02-15", offset: int = 0, partition: int = 0
) -> tuple:
    text = message if isinstance(message, str) else json.dumps(message)
    return parse_utc(time), "topic", partition, offset, parse_utc(time), text


def make_browser_message(
    event: int, visit: int = 1, time: str = "2025-02-15 10:00:00", **fields
) -> dict:
    message = {
        "event_id": make_uuid(event),
        "event_timestamp": time,
        "event_type": "pageview",
        "click_id": make_uuid(visit),
    }
    return message | fields


def location(event: int, path: str = "/home", **fields) -> dict:
    return {"event_id": make_uuid(event), "page_url_path": path} | fields


def make_device_message(visit: int, user: int = 1, **fields) -> dict:
    return {
        "click_id": make_uuid(visit),
        "user_domain_id": make_uuid(user),
        "device_type": "Mobile",
    } | fields


def make_geo_message(visit: int, country: str = "DE", **fields) -> dict:
    return {
        "click_id": make_uuid(visit),
        "geo_latitude": "1.5",
        "geo_longitude": "2",
        "geo_country": country,
    } | fields


def make_layers(spark: SparkSession, **raw_rows: list[tuple]) -> DerivedLayers:
    """Build DerivedLayers from raw rows keyed by feed name."""
    return DerivedLayers(
        spark,
        lambda feed: make_df(spark, raw_rows.get(feed.name, []), RAW_SCHEMA),
        LOAD_TIME,
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small tables with many ties, boundary values, duplicates and malformed values."""
    rng = random.Random(seed)
    tables = {
        feed.raw_name: _make_raw_rows(rng, feed.name, feed.topic) for feed in FEEDS
    }
    return tables | {
        "topic_messages": _make_records(rng),
        "metric_samples": _samples(rng),
        "alert_rules": _ALERT_RULES,
        "statsd_lines": [
            (parse_utc(f"2025-03-10 00:00:0{n % 3}"), "a", line)
            for n, line in enumerate(_STATSD_LINES * 2)
        ],
    }


def make_edge_case_message(rng: random.Random, feed: str) -> str:
    def pick(*choices):
        return rng.choice(choices)

    # Event, visit and user IDs overlap on purpose. Visit 0 is a hot key with a third of the rows.
    event_id = make_uuid(rng.randrange(500))
    click_id = make_uuid(
        0 if rng.random() < 0.33 else rng.randrange(45 if feed == "browser" else 40)
    )
    event_ts = parse_utc(
        pick("2025-02-19 23:00", "2025-02-28 23:00", "2025-03-02 22:30")
    ) + timedelta(
        minutes=pick(0, 1, 30, 60, 90, 150, 181), microseconds=pick(0, 0, 1, 59_999_999)
    )
    fields = {
        "browser": {
            "event_id": event_id,
            "event_timestamp": pick(
                *[f"{event_ts:%F %T.%f}"] * 60,
                event_ts.isoformat(),
                *_EDGE_CASE_TIMESTAMPS,
            ),
            "event_type": pick(
                *["pageview"] * 6, "purchase", "add_to_cart", "click", "Pageview"
            ),
            "click_id": click_id,
            "browser_name": pick("Lumora", "Quillet", "lumora", "Zéphyrin"),
            "browser_user_agent": pick('Agent "quoted" \\ {x}', "Agent/1"),
            "browser_language": pick("en", "true", "12", "[1]"),
        },
        "location": {
            "event_id": event_id,
            "page_url": f"https://shop.example/{rng.randrange(9)}",
            "page_url_path": pick(*_PATHS),
            "referer_url": pick("https://shop.example/home", None),
            "utm_medium": pick("cpc", "email", None),
            "utm_source": pick("find", "Find", "ｆind", "😀", None),
            "utm_campaign": pick("spring", "2025"),
        },
        "device": {
            "click_id": pick(click_id, make_uuid(rng.randrange(45, 90))),
            "os": "Pebblon",
            "device_type": pick("Mobile", "Computer", "Tablet"),
            "device_is_mobile": pick(
                True, False, 0, 1, 255, 256, -1, 1.0, "1", "007", "true", " 1"
            ),
            "user_custom_id": pick(
                None, "{}@x.example", " {}@X.example ", "É{}", "é{}"
            ),
            "user_domain_id": make_uuid(rng.randrange(25)),
        },
        "geo": {
            "click_id": pick(click_id, make_uuid(rng.randrange(80, 120))),
            "geo_latitude": pick(
                "1.5",
                "-.5",
                "+5.",
                "12",
                "1e2",
                "1,5",
                "NaN",
                "5d",
                " 5",
                1.5,
                "9" * 20,
            ),
            "geo_longitude": pick("2.5", "-7", "."),
            "geo_country": pick("US", "DE", "FR", "us"),
            "ip_address": "192.0.2.1",
        },
    }[feed]
    if fields.get("user_custom_id"):
        fields["user_custom_id"] = fields["user_custom_id"].format(rng.randrange(14))
    for name, value in list(fields.items()):
        if rng.random() < 0.08:
            wrong_type_values = (1739600000, True, [value], {name: value})
            fields[name] = pick(
                MISSING, None, "", *wrong_type_values, f"{value}\n", str(value).upper()
            )
    if rng.random() < 0.05:
        fields["extra field"] = {"event_id": make_uuid(1), "click_id": make_uuid(1)}
    present_fields = {
        name: value for name, value in fields.items() if value is not MISSING
    }
    text = json.dumps(
        present_fields,
        ensure_ascii=pick(True, False),
        separators=pick((", ", ": "), (",", ":")),
    )
    if rng.random() < 0.1:
        with_trailing_data = (text + "}", text + " x", text * 2)
        return pick(
            "",
            "null",
            text[:-9],
            f"[{text}]",
            *with_trailing_data,
            f" {text}\t",
            text[:-1] + ",}",
        )
    return text


def _make_raw_rows(rng: random.Random, feed: str, topic: str) -> list[tuple]:
    ingest_times = (
        "2025-01-31 23:59:59.999",
        "2025-02-20",
        "2025-02-28 23:59:59.999",
        "2025-03-01",
        "2025-03-13",
    )
    rows = []
    for _ in range(700 if feed in ("browser", "location") else 400):
        ingest_ts = parse_utc(rng.choice(ingest_times))
        kafka_position = (
            ("", -1, -1)
            if rng.random() < 0.3
            else (topic, rng.randrange(2), 2**33 + rng.randrange(200))
        )
        row = (
            ingest_ts,
            *kafka_position,
            ingest_ts - timedelta(seconds=rng.randrange(3)),
            make_edge_case_message(rng, feed),
        )
        rows += [row] * rng.choice((1, 1, 1, 1, 2))
    rng.shuffle(rows)
    return rows


def _make_records(rng: random.Random) -> list[tuple]:
    rows = []
    for topic in (*(feed.topic for feed in FEEDS), "Browser_events", "other"):
        for partition in (1, 2):
            for offset in rng.sample(range(180, 230), 15):
                timestamp_ms = rng.choice((1_741_600_000_999, -1_500, 0, None))
                payload = rng.choice(
                    (
                        b"",
                        None,
                        "é\n".encode(),
                        make_edge_case_message(rng, "geo").encode(),
                    )
                )
                rows += [
                    (topic, partition, 2**33 + offset, timestamp_ms, payload)
                ] * rng.choice((1, 1, 3))
    rng.shuffle(rows)
    return rows


def _samples(rng: random.Random) -> list[tuple]:
    no_labels = (None,) * 5
    topic_labels = [
        (topic, "0", None, None, None)
        for topic in ("orders", "__internal", "_one", None)
    ]
    label_sets_by_metric = {
        names.BROKERS: [no_labels],
        names.TOPIC_PARTITIONS: topic_labels,
        names.TOPIC_OFFSET: topic_labels,
        names.CONSUMER_LAG: [
            ("orders", "0", "landing", None, None),
            ("orders", "1", "landing", None, None),
            no_labels,
        ],
        names.TASK_SECONDS: [(None, None, None, "etl", "load"), no_labels],
        names.TASK_RUNS: [(None, None, None, "etl", "load")],
        names.MEMORY_USED: [no_labels, topic_labels[0]],
        names.MEMORY_TOTAL: [no_labels],
        names.CORE_PREFIX + "0": [no_labels],
        names.CORE_PREFIX + "1": [no_labels],
        names.CPU_MICROSECONDS: [no_labels],
    }
    rows = []
    for metric, label_sets in label_sets_by_metric.items():
        for instance, labels in [
            (instance, labels) for instance in "ab" for labels in label_sets
        ]:
            time, value = parse_utc("2025-03-09 23:40"), 0.0
            for _ in range(rng.randrange(20, 70)):
                time += timedelta(
                    seconds=rng.choice(
                        (*[15, 30, 60] * 6, 0.000001, 14.999999, 300, 700)
                    )
                )
                value = rng.choice(
                    (value, value + 3, value + 40, value + 40, value + 40, 0.0)
                )
                sample_value = (
                    value
                    if rng.random() < 0.92
                    else rng.choice((None, float("nan"), float("-inf")))
                )
                rows += [(metric, instance, *labels, time, sample_value)] * rng.choice(
                    (1, 1, 2)
                )
    rng.shuffle(rows)
    return rows


_PATHS = (
    "/home",
    "/home",
    "/product/1",
    "/product",
    "/cart",
    "/payment",
    "/confirmation",
    "/😀",
)
_EDGE_CASE_TIMESTAMPS = (
    "1740787199",
    "2025-03-01",
    "1900-01-01T00:00:00+05:00",
    "2031-02-03 04:05:06",
    "2025-02-30 10:00:00",
    "2025",
)

_ALERT_RULES = [
    ("few_brokers", names.BROKERS, None, "gauge", "<", 80.0, 60, 60, "Alerting"),
    ("lagging", names.CONSUMER_LAG, None, "gauge", ">", 40.0, 100, 45, "NoData"),
    ("at_once", names.CONSUMER_LAG, names.BROKERS, "gauge", ">", 0.0, 0, 7, "OK"),
    ("rarely_checked", names.BROKERS, None, "gauge", ">", -1.0, -5, 1000, "ok"),
    ("slow_topic", names.TOPIC_OFFSET, None, "rate", "<", 0.7, 120, 30, "NoData"),
    (
        "memory",
        names.MEMORY_USED,
        names.MEMORY_TOTAL,
        "percent",
        ">",
        85.0,
        60,
        60,
        "NoData",
    ),
    (
        "of_itself",
        names.MEMORY_TOTAL,
        names.MEMORY_TOTAL,
        "percent",
        ">",
        99.0,
        60,
        30,
        "NoData",
    ),
    ("no_divisor", names.MEMORY_USED, None, "percent", ">", 1.0, 0, 60, "NoData"),
    ("unknown_kind", names.BROKERS, None, "median", ">", 1.0, 0, 60, "NoData"),
    ("unknown_comparison", names.BROKERS, None, "gauge", ">=", 1.0, 0, 60, "NoData"),
    ("never_checked", names.BROKERS, None, "gauge", ">", 1.0, 0, 0, "NoData"),
    ("unknown_metric", "missing", None, "gauge", ">", 1.0, 0, 60, "NoData"),
]

_STATSD_LINES = [
    "airflow.dag.etl.load.duration:1500|ms",
    "airflow.dag.etl.group.load.duration:1500|ms|@0.5",
    "airflow.dag..load.duration:1|ms",
    "airflow.ti.finish.etl.load.failed:2|c|@.25",
    "airflow.ti.finish.étl.lo ad.success:1e1|c|@1",
    "airflow.scheduler_heartbeat:1|c",
    "airflow.scheduler_heartbeat\n:1|c",
    "airflowXscheduler_heartbeat:1|c",
    "Airflow.pool-😀@x:-3.|g|@0.1",
    "level:1|g",
    "level:2|g",
    *(
        "a:1|c|@0",
        "a:1|c|@1.5",
        "a:1|c|@",
        "a:1|c|0.5",
        "a:1|C",
        "a:1|h",
        "a: 1|c",
        "a:NaN|g",
        "a:1|c\n",
    ),
    *(":1|c", "a:b:1|c", "a:1", ""),
]
