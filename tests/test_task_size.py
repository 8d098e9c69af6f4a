"""Tests that load tasks stay small enough to avoid spilling when tables are large relative to the cluster."""

import pytest
from pyspark.sql import functions as F

from footfall.layers.feeds import BROWSER, DEVICE
from footfall.layers.opening import derive_layers
from footfall.layers.tables import raw_table
from footfall.plans import loads
from footfall.sources.inputs import SCHEMAS
from tests.made_up import (
    make_browser_message,
    make_device_message,
    make_geo_message,
    landed,
    make_layers,
    make_uuid,
    write_inputs,
)

MESSAGES, DIGESTS = 4000, 200
TOTAL_BYTES = MESSAGES * DIGESTS * 64


@pytest.fixture(scope="module")
def many_messages(spark, tmp_path_factory) -> str:
    tables = {name: [] for name in SCHEMAS if name != BROWSER.raw_name}
    tables |= {
        "device_raw": [landed(make_device_message(1))],
        "geo_raw": [landed(make_geo_message(1))],
    }
    input_dir = write_inputs(tmp_path_factory.mktemp("many"), tables)
    # Pad the messages with synthetic digests to make them large and hard to compress.
    digests = F.expr(
        f"array_join(transform(sequence(1, {DIGESTS}), n -> sha2(id || '/' || n, 256)), '')"
    )
    event_id = F.format_string("%08x-0000-4000-8000-000000000001", "id")
    message = F.replace(
        F.replace("raw", F.lit(make_uuid(2)), event_id), F.lit("digests"), digests
    )
    template_df = make_layers(
        spark, browser=[landed(make_browser_message(2, visit=1, extra="digests"))]
    ).raw(BROWSER)
    messages_df = (
        spark.range(MESSAGES, numPartitions=8)
        .crossJoin(F.broadcast(template_df))
        .withColumn("raw", message)
    )
    messages_df.drop("id").write.parquet(
        f"{input_dir}/{BROWSER.raw_name}.parquet", compression="zstd"
    )
    return input_dir


@pytest.fixture
def share_held(configured, stages_of):
    """Run an action as if on one core and return the peak stage's memory per task as a fraction of TOTAL_BYTES."""

    def measure(action) -> float:
        with configured({"spark.sql.files.minPartitionNum": "1"}):
            stages = stages_of(action)
        return (
            max(
                stage.peakExecutionMemory() / max(stage.numTasks(), 1)
                for stage in stages
            )
            / TOTAL_BYTES
        )

    return measure


def test_typed_load_splits_large_raw_file_across_tasks(
    spark, warehouse, many_messages, share_held
):
    warehouse.append(
        raw_table(BROWSER),
        derive_layers(spark, many_messages).raw(BROWSER).coalesce(1),
        "large",
    )
    assert len(warehouse.raw(BROWSER).inputFiles()) == 1
    assert share_held(lambda: loads.load_typed(warehouse, [BROWSER])) < 0.45
    assert warehouse.typed(BROWSER).count() == MESSAGES


def test_parsed_message_cache_is_smaller_than_raw_payloads(
    spark, warehouse, monkeypatch
):
    def get_cached_bytes() -> int:
        return sum(
            rdd.memSize() + rdd.diskSize()
            for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        )

    def replace_and_measure(table, df, original_replace=warehouse.replace) -> None:
        original_replace(table, df)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        cache_sizes.append(get_cached_bytes() - baseline_bytes)

    # The synthetic filler simulates the field names repeated in every message.
    rows = [
        landed(make_device_message(n + 1, extra="filler " * 1000)) for n in range(200)
    ]
    loads.copy_raw(make_layers(spark, device=rows), warehouse, feeds=[DEVICE])
    baseline_bytes = get_cached_bytes()
    cache_sizes = []
    monkeypatch.setattr(warehouse, "replace", replace_and_measure)
    loads.load_typed(warehouse, [DEVICE])
    assert 0 < max(cache_sizes) < sum(len(payload) for *_, payload in rows) / 2
