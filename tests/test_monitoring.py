"""Tests for rates, panels and alerts, using synthetic samples and hand-computed expected values."""

from datetime import datetime, timedelta

import pytest

from footfall.monitoring import alerts, lag, panels, series, statsd
from footfall.monitoring import metric_names as names
from footfall.sources.inputs import SCHEMAS
from tests.comparing import to_sorted_tuples
from tests.made_up import parse_utc, make_df

START = parse_utc("2025-03-10 11:58")


def at_second(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_metric_samples(
    metric: str,
    values_by_second: dict[float, float | None],
    instance: str = "a",
    **labels: str
) -> list[tuple]:
    return [
        (metric, instance, *map(labels.get, series.LABELS), at_second(second), value)
        for second, value in values_by_second.items()
    ]


@pytest.fixture
def samples(spark):
    return lambda *row_lists: make_df(
        spark, sum(row_lists, []), SCHEMAS["metric_samples"]
    )


@pytest.fixture
def rule(spark):
    def make_rule(
        rule_type: str,
        comparison: str,
        threshold: float,
        pending_seconds: int,
        no_data_state: str = "NoData",
    ):
        row = (
            "rule",
            "m",
            "of",
            rule_type,
            comparison,
            threshold,
            pending_seconds,
            60,
            no_data_state,
        )
        return make_df(spark, [row], SCHEMAS["alert_rules"])

    return make_rule


def collect_by_second(df, *columns: str) -> dict:
    return {
        (eval_ts - START).total_seconds(): tuple(values)
        for eval_ts, *values in to_sorted_tuples(df.select("eval_ts", *columns))
    }


def test_rate_handles_counter_reset_and_excludes_window_start(samples):
    counter_rows = make_metric_samples(
        "jobs_total", {0: 100, 30: 130, 45: None, 60: 15, 90: 75}
    )
    rates_df = panels.counter_rates(
        samples(counter_rows, counter_rows, make_metric_samples("jobs", {0: 1, 30: 2}))
    )
    # At t=60s, the t=0 sample is outside the 1-minute window but inside the 5-minute one. At t=300s it is outside both.
    assert collect_by_second(rates_df.where("window_seconds = 60"), "per_second") == {
        60: (15 / 30,)
    }
    assert collect_by_second(rates_df.where("window_seconds = 300"), "per_second") == {
        60: (45 / 60,),
        **dict.fromkeys((120, 180, 240), (105 / 90,)),
        300: (75 / 60,),
    }


def test_gauge_value_becomes_stale_at_five_minutes(samples):
    samples_df = samples(
        make_metric_samples("queue", {0: 1, 10: float("nan")}),
        make_metric_samples("parts", {0.5: 2}),
        make_metric_samples("last", {300: 3}),
    )
    gauges_df = panels.gauge_values(samples_df)
    latest_df = series.latest_values(samples_df)
    assert collect_by_second(
        gauges_df.where("metric = 'queue'"), "level"
    ) == dict.fromkeys(range(0, 300, 60), (1,))
    assert to_sorted_tuples(latest_df.select("metric", "stale")) == [
        ("last", False),
        ("parts", False),
        ("queue", True),
    ]


def test_panels_aggregate_across_series(samples):
    samples_df = samples(
        make_metric_samples(names.TASK_SECONDS, {30: 10, 60: 100}, task_id="load"),
        make_metric_samples(names.TASK_RUNS, {30: 1, 60: 4}, task_id="load"),
        *(
            make_metric_samples(
                names.TOPIC_OFFSET,
                {30: 0, 60: 60},
                topic="orders",
                topic_partition=partition,
            )
            for partition in "01"
        ),
        make_metric_samples(names.TOPIC_OFFSET, {30: 0, 60: 60}, topic="__internal"),
        *(
            make_metric_samples(names.TOPIC_PARTITIONS, {60: 3}, topic=topic)
            for topic in ("orders", "carts")
        ),
        *(
            make_metric_samples(
                names.CONSUMER_LAG,
                {30: 99, 60: 5},
                consumergroup="g",
                topic_partition=partition,
            )
            for partition in "01"
        ),
        make_metric_samples(names.MEMORY_USED, {60: 3})
        + make_metric_samples(names.MEMORY_TOTAL, {60: 4}),
        make_metric_samples(names.CPU_MICROSECONDS, {30: 0, 60: 15e6}),
        *(make_metric_samples(names.CORE_PREFIX + core, {60: 2400}) for core in "01"),
    )
    assert collect_by_second(
        panels.task_durations(samples_df), "runs_per_second", "mean_seconds"
    )[60] == pytest.approx((0.1, 30))
    assert set(
        collect_by_second(
            panels.topic_rates(samples_df), "topic", "messages_per_second"
        ).values()
    ) == {("orders", 4)}
    broker_stats = collect_by_second(
        panels.broker_stats(samples_df),
        "brokers",
        "topics",
        "total_partitions",
        "total_lag",
    )
    assert broker_stats[60] == (None, 2, 6, 10)
    usage = collect_by_second(panels.server_load(samples_df), "memory_pct", "cpu_pct")
    assert (usage[60], usage[120]) == ((75, 25), (75, None))


@pytest.mark.parametrize(
    ("hold", "firing"), [(0, 60), (61, 180), (120, 180), (121, None)]
)
def test_alert_fires_at_first_evaluation_after_pending_period(
    samples, rule, hold, firing
):
    samples_df = samples(make_metric_samples("m", {0: 5, 60: 6, 240: 5}))
    episodes_df = alerts.find_alert_episodes(
        samples_df, rule("gauge", ">", 5, hold)
    ).select("pending_at", "firing_at", "last_breach_at")
    assert to_sorted_tuples(episodes_df) == (
        [(at_second(60), at_second(firing), at_second(180))] if firing else []
    )


def test_zero_denominator_interrupts_percent_breach(samples, rule):
    samples_df = samples(
        make_metric_samples("m", {0: 9}),
        make_metric_samples("of", {0: 10, 120: 0, 180: 10}),
    )
    episodes_df = alerts.find_alert_episodes(
        samples_df, rule("percent", ">", 85, 60)
    ).select("pending_at", "last_breach_at")
    assert sorted(to_sorted_tuples(episodes_df)) == [
        (at_second(0), at_second(60)),
        (at_second(180), at_second(240)),
    ]


def test_no_data_period_starts_five_minutes_after_last_sample_and_can_be_ongoing(
    samples, rule
):
    samples_df = samples(
        make_metric_samples("m", {0: 1, 421: 1}), make_metric_samples("other", {780: 1})
    )
    periods_df = alerts.find_no_data_periods(
        samples_df, rule("gauge", ">", 5, 120)
    ).drop("rule_name", "instance_name", "alert_state")
    assert sorted(to_sorted_tuples(periods_df)) == [
        (at_second(300), at_second(420), 3, True),
        (at_second(780), at_second(780), 1, False),
    ]
    assert alerts.find_no_data_periods(
        samples_df, rule("gauge", ">", 5, 120, no_data_state="OK")
    ).isEmpty()


def test_statsd_deduplicates_identical_lines_only_at_same_timestamp(spark):
    lines = [
        (0, "beat:1|c|@0.5"),
        (0, "beat:1|c|@0.5"),
        (0.001, "beat:1|c|@0.5"),
        (1, "beat:1|x"),
    ]
    lines += [
        (2, "slots:7|g"),
        (3, "slots:4|g"),
        (4, "run:1000|ms"),
        (5, "run:2000|ms"),
    ]
    lines_df = make_df(
        spark,
        [(at_second(second), "a", text) for second, text in lines],
        SCHEMAS["statsd_lines"],
    )
    per_minute_df = statsd.aggregate_per_minute(statsd.parse_lines(lines_df)).select(
        "metric", "lines", "value"
    )
    assert to_sorted_tuples(per_minute_df) == [
        ("beat", 2, 4),
        ("run", 2, 1.5),
        ("slots", 2, 4),
    ]


def test_lag_counts_skipped_offsets_across_bitmap_words_and_ignores_file_sourced_rows(
    spark,
):
    schema = "kafka_topic string, kafka_partition int, kafka_offset bigint"
    ingested_df = make_df(
        spark,
        [*(("t", 0, offset) for offset in (62, 62, 63, 66)), ("", -1, -1)],
        schema,
    )
    lag_df = lag.partition_lag(
        make_df(spark, [("t", 0, 70), ("t", 1, 4)], schema), ingested_df
    )
    assert to_sorted_tuples(lag_df) == [("t", 0, 70, 66, 4, 2), ("t", 1, 4, None, 5, 0)]
