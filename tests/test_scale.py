"""Query plan checks for scalability regressions that results on small data would not reveal."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.layers.feeds import BROWSER, DEVICE, FEEDS, GEO, LOCATION
from footfall.layers.opening import open_layers
from footfall.operators.lookups import semi_join
from footfall.operators.skew import (
    find_hot_keys,
    salted_join,
    sample_for_hot_keys,
    sample_files,
)
from footfall.ready_made import QUERIES
from footfall.sources.storage import scratch_path

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table (1/3 of rows share one key, 1/6 have a null key) and an aggregated lookup table."""
    facts_df = spark.range(120_000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id END AS key",
        "md5(string(id)) AS payload",
    )
    return (
        facts_df,
        spark.range(120_000).groupBy((F.col("id") % 100_000).alias("key")).count(),
    )


def test_salted_join_balances_partition_sizes(configured, many_tasks, skewed):
    facts_df, lookup_df = skewed
    with configured(NO_BROADCASTS):
        joined_df = salted_join(
            facts_df,
            lookup_df,
            "key",
            "id",
            find_hot_keys(sample_for_hot_keys(facts_df), "key"),
            "left",
        )
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("count"))
            .collect()
        ]
    assert len(partition_sizes) == 7 and max(partition_sizes) < 1.25 * min(
        partition_sizes
    )


def test_aqe_skew_join_splits_unsalted_hot_key(configured, many_tasks, skewed):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with configured(NO_BROADCASTS | small_partition_conf):
        joined_df = salted_join(*skewed, "key", "id", how="left").agg(
            F.max("payload"), F.sum("count")
        )
        joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_semi_join_filters_history_before_shuffle(spark, configured):
    with configured(NO_BROADCASTS):
        history_df = spark.range(100_000).selectExpr("string(id) AS key")
        operators = re.findall(
            r"- (\w+)",
            get_executed_plan(
                semi_join(history_df, spark.range(9).selectExpr("string(id) AS key"))
            ),
        )
    operators_from_scan = operators[operators.index("Range") :: -1]
    assert operators_from_scan.index("BroadcastHashJoin") < operators_from_scan.index(
        "Exchange"
    )


def test_crawler_visit_is_detected_as_hot_key(spark, large_dir):
    layers = open_layers(spark, large_dir)
    top_visit = (
        layers.events("click_id")
        .groupBy("click_id")
        .count()
        .orderBy(F.desc("count"))
        .first()
    )
    assert layers.hot_visits() == [top_visit.click_id]


def test_hot_keys_are_found_without_reading_all_files(
    spark, skewed, tmp_path, rows_read, monkeypatch
):
    monkeypatch.setattr("footfall.operators.skew.SAMPLE_FILES", 2)
    skewed[0].write.parquet(str(tmp_path / "facts"))
    sample_df = sample_for_hot_keys(
        sample_files(spark.read.parquet(str(tmp_path / "facts")))
    )
    assert (
        find_hot_keys(sample_df, "key") == [0] and rows_read(sample_df.count) == 30_000
    )


@pytest.mark.parametrize(
    ("name", "feeds"),
    [
        ("daily_traffic", FEEDS),
        ("daily_campaigns", (BROWSER, LOCATION, DEVICE)),
        ("daily_pages", (BROWSER, LOCATION)),
        ("events_by_country", (BROWSER, GEO)),
    ],
)
def test_mart_parses_each_feed_once_and_deduplicates_before_shuffle(
    spark, small_dir, name, feeds
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert plan.count("FileScan") == plan.count("from_json") == len(feeds)
    expected_dedup_steps = len(feeds) + sum(feed.repetitive for feed in feeds)
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("Window [")
        == expected_dedup_steps
    )
    assert "Expand" not in plan


def test_metric_filters_are_pushed_down_and_rates_use_two_shuffles(spark, small_dir):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(metric,",
        get_executed_plan(QUERIES["topic_throughput"](spark, small_dir)),
    )
    assert (
        get_executed_plan(QUERIES["counter_rates"](spark, small_dir)).count("Exchange")
        == 2
    )


def test_consumer_lag_prunes_payload_columns(spark, small_dir):
    assert not re.search(
        r"raw#|payload#", get_executed_plan(QUERIES["consumer_lag"](spark, small_dir))
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert str(scratch_path(spark, "any")).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "any")
