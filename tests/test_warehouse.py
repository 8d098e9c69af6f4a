import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from footfall.cli import main
from footfall.dashboard import serving
from footfall.errors import CheckFailed
from footfall.example import LOAD_TIME
from footfall.layers import marts
from footfall.layers.entities import EVENT
from footfall.layers.feeds import BROWSER, FEEDS, GEO, FieldKind
from footfall.layers.lineage import trace_events
from footfall.layers.opening import derive_layers
from footfall.layers.tables import (
    EVENTS,
    QUALITY_SUMMARY,
    REQUIRED_TABLES,
    VISITS,
    raw_table,
)
from footfall.layers.warehouse import Warehouse
from footfall.plans import loads
from footfall.plans.gated_run import run_gated
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.made_up import (
    parse_utc,
    make_browser_message,
    make_device_message,
    make_geo_message,
    landed,
    make_layers,
    location,
    make_uuid,
)


def list_files(folder) -> set[Path]:
    return {
        path for path in Path(urlparse(str(folder)).path).rglob("*") if path.is_file()
    }


def expire_month(warehouse, table, month_id: int) -> None:
    """Drop a month partition to simulate a retention policy."""
    shutil.rmtree(urlparse(f"{warehouse.folder(table)}/month_id={month_id}").path)
    warehouse.catalog.table_rewritten(table)


def make_events(spark, load_time, event_times: dict[int, str]):
    rows = [
        landed(make_browser_message(event_id, time=event_time))
        for event_id, event_time in event_times.items()
    ]
    return make_layers(spark, browser=rows).assembled(EVENT, load_time)


def get_event_months(warehouse) -> list[tuple]:
    return to_sorted_tuples(warehouse.scan(EVENTS).select("event_id", "month_id"))


def load_single_visit(warehouse, *extra_browser_rows):
    rows_by_feed = {
        "browser": [landed(make_browser_message(1)), *extra_browser_rows],
        "device": [landed(make_device_message(1))],
        "geo": [landed(make_geo_message(1))],
    }
    return loads.copy_raw(
        make_layers(warehouse.spark, **rows_by_feed), warehouse.initialise()
    )


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir):
    warehouse = loads.copy_raw(
        derive_layers(spark, awkward_dir), Warehouse.scratch(spark).initialise()
    )
    return loads.rebuild(warehouse, LOAD_TIME)


def test_another_catalog_can_attach_existing_warehouse(spark, loaded):
    attached = Warehouse(spark, str(loaded.root), prefix="attached_").attach()
    attached.verify()
    for mart in marts.MARTS:
        assert_same_rows(
            spark.sql(f"SELECT * FROM attached_dm.{mart.name}"), loaded.mart(mart)
        )


def test_verify_reports_missing_objects_without_creating_them(spark, warehouse):
    with pytest.raises(CheckFailed, match="stg.browser_raw.*dm.v_utm_effectiveness"):
        warehouse.attach().verify()
    assert not warehouse.root.exists()

    warehouse.initialise()
    spark.sql(f"DROP VIEW {warehouse.catalog.name('dm', 'v_daily_traffic')}")
    with pytest.raises(CheckFailed, match="lacks dm.v_daily_traffic$"):
        warehouse.verify()
    warehouse.initialise()


def test_verify_only_command_does_not_modify_catalog(spark, warehouse):
    def run_verify_only(prefix: str) -> int:
        return main(
            [
                "init",
                "--verify-only",
                "--warehouse",
                str(warehouse.root),
                "--prefix",
                prefix,
            ],
            spark,
        )

    catalog = warehouse.initialise().catalog
    spark.sql(f"DROP VIEW {catalog.name('dm', 'v_daily_traffic')}")
    spark.sql(f"DROP TABLE {catalog.name('ods', 'geo_by_click')}")
    assert run_verify_only(catalog.prefix) == 1
    assert not catalog.has("dm", "v_daily_traffic") and not catalog.has(
        "ods", "geo_by_click"
    )
    assert run_verify_only("as_in_a_new_session_") == 0
    assert not spark.catalog.databaseExists("as_in_a_new_session_dm")


def test_catalog_tables_match_declared_schemas(loaded):
    for table in (*REQUIRED_TABLES, QUALITY_SUMMARY):
        assert dict(loaded.catalog.read(table.layer, table.name).dtypes) == table.types


def test_replace_keeps_old_rows_on_failure_and_overwrites_them_on_success(
    spark, warehouse
):
    warehouse.initialise().replace(
        EVENTS, make_events(spark, LOAD_TIME, {1: "2025-02-05"})
    )
    replacement_df = make_events(spark, LOAD_TIME, {2: "2025-03-06"})
    with pytest.raises(Exception, match="lost the source"):
        warehouse.replace(
            EVENTS,
            replacement_df.withColumn(
                "event_type", F.raise_error("lost the source").cast("string")
            ),
        )
    assert to_sorted_tuples(
        warehouse.catalog.read("dds", "event").select("event_id")
    ) == [(make_uuid(1),)]
    warehouse.replace(EVENTS, replacement_df)
    assert to_sorted_tuples(
        warehouse.catalog.read("dds", "event").select("event_id")
    ) == [(make_uuid(2),)]


def test_two_warehouses_cannot_share_databases(spark, warehouse, tmp_path):
    warehouse.initialise()
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path), warehouse.catalog.prefix).initialise()


def test_append_is_idempotent_per_load_id_and_months_expire_independently(
    spark, warehouse
):
    table = raw_table(BROWSER)
    raw_df = make_layers(
        spark, browser=[landed("a", "2025-02-28 23:59:59"), landed("b", "2025-03-01")]
    ).raw(BROWSER)
    warehouse.initialise()
    for load_id, expected_count in (("first", 2), ("first", 2), ("second", 4)):
        warehouse.append(table, raw_df, load_id)
        assert warehouse.catalog.read("stg", table.name).count() == expected_count

    march_files = list_files(warehouse.folder(table) / "month_id=202503")
    expire_month(warehouse, table, 202502)
    assert list_files(warehouse.folder(table) / "month_id=202503") == march_files
    assert to_sorted_tuples(warehouse.raw(BROWSER).select("raw")) == [("b",), ("b",)]
    assert warehouse.catalog.read("stg", table.name).count() == 2


def test_merge_moves_key_between_partitions_without_rewriting_others(spark, warehouse):
    first_load_time = parse_utc("2025-04-01")
    second_load_time = parse_utc("2025-04-02")
    initial_df = make_events(
        spark, first_load_time, {1: "2025-01-05", 2: "2025-02-05", 3: "2025-03-05"}
    )
    warehouse.initialise().merge(EVENTS, initial_df, first_load_time)
    january_files = list_files(warehouse.folder(EVENTS) / "month_id=202501")
    for _ in range(2):
        warehouse.merge(
            EVENTS,
            make_events(spark, second_load_time, {2: "2025-03-06", 4: "2025-03-07"}),
            second_load_time,
        )
    expected = [
        (make_uuid(1), 202501),
        (make_uuid(2), 202503),
        (make_uuid(3), 202503),
        (make_uuid(4), 202503),
    ]
    assert get_event_months(warehouse) == expected
    assert list_files(warehouse.folder(EVENTS) / "month_id=202501") == january_files

    warehouse.merge(EVENTS, initial_df, first_load_time)
    assert get_event_months(warehouse) == expected
    assert warehouse.catalog.read("dm", marts.EVENTS_ENRICHED.name).count() == 4


def test_merge_failure_during_partition_overwrite_loses_no_data(
    spark, warehouse, monkeypatch
):
    first_load_time = parse_utc("2025-04-01")
    second_load_time = parse_utc("2025-04-02")
    warehouse.merge(
        EVENTS,
        make_events(
            spark, first_load_time, {1: "2025-02-05 10:00:00", 2: "2025-02-05 11:00:00"}
        ),
        first_load_time,
    )
    updates_df = make_events(spark, second_load_time, {2: "2025-03-06"})

    def drop_partition_then_fail(table, *_):
        expire_month(warehouse, table, 202502)
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "_overwrite", drop_partition_then_fail)
        warehouse.merge(EVENTS, updates_df, second_load_time)
    assert get_event_months(warehouse) == [
        (make_uuid(1), 202502),
        (make_uuid(2), 202503),
    ]
    warehouse.merge(EVENTS, updates_df, second_load_time)
    assert get_event_months(warehouse) == [
        (make_uuid(1), 202502),
        (make_uuid(2), 202503),
    ]


def test_date_filter_prunes_partitions(loaded):
    events_df = loaded.events("event_date", days=(date(2025, 3, 2), date(2025, 3, 2)))
    assert {row.event_date for row in events_df.collect()} == {date(2025, 3, 2)}
    scan = events_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1


@pytest.mark.parametrize("mart", marts.MARTS, ids=lambda mart: mart.name)
def test_date_filter_on_view_prunes_partitions(loaded, configured, mart):
    with configured({"spark.sql.adaptive.enabled": "false"}):
        view_df = serving.read_view(
            loaded, mart.name, (date(2025, 3, 1), date(2025, 3, 2))
        )
        assert view_df.collect()
    leaves = view_df._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "dds.event" in leaf.nodeName()
    ]
    assert scan.metrics().apply("numPartitions").value() == 2


def make_entity_rows(spark, table, num_rows: int, load_time):
    """Generate entity table rows with hashed keys, spread over 60 days."""
    column_values = {
        table.key: F.md5(F.col("id").cast("string")),
        "dds_update_ts": F.lit(load_time),
    }
    column_values["event_date"] = F.date_add(
        F.lit(date(2025, 1, 1)), (F.col("id") % 60).cast("int")
    )
    columns = [
        column_values.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in table.types.items()
    ]
    return spark.range(num_rows, numPartitions=30).select(*columns)


@pytest.mark.parametrize("table", [EVENTS, VISITS], ids=str)
def test_single_row_lookup_and_merge_skip_most_files(
    spark, warehouse, configured, rows_read, table
):
    with configured({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        warehouse.replace(table, make_entity_rows(spark, table, 30_000, LOAD_TIME))
    original_files = set(warehouse.read(table).inputFiles())
    update_time = parse_utc("2025-04-01")
    update_df = make_entity_rows(spark, table, 1, update_time).withColumn(
        "event_date", F.lit(date(2025, 2, 2))
    )
    key = update_df.first()[table.key]
    assert (
        0
        < rows_read(warehouse.read(table).where(F.col(table.key) == key).collect)
        < 3000
    )

    merged_df = warehouse.merge(table, update_df, update_time)
    assert (
        len(original_files) > 20
        and len(original_files - set(merged_df.inputFiles()))
        <= len(original_files) / 10
    )
    assert to_sorted_tuples(merged_df.groupBy("dds_update_ts").count()) == [
        (LOAD_TIME, 29_999),
        (update_time, 1),
    ]


def test_trace_events_ignores_case_and_duplicates_and_skips_raw_layer(warehouse):
    loads.rebuild(load_single_visit(warehouse), LOAD_TIME)
    lineage_df = trace_events(
        warehouse, [make_uuid(1).upper(), make_uuid(1), "unknown"]
    )
    missing = to_sorted_tuples(
        lineage_df.where("NOT found").select("event_id", "lookup_key")
    )
    assert missing == [
        (make_uuid(1), make_uuid(1)),
        *[("unknown", "unknown")] * 3,
        *[("unknown", None)] * 3,
    ]
    assert lineage_df.count() == 12 and not any(
        "/stg/" in file for file in lineage_df.inputFiles()
    )


def test_typed_load_parses_each_message_once(loaded, monkeypatch):
    parse_count = loaded.spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda payload: parse_count.add(1) or payload
    ).asNondeterministic()
    original_type_messages = loads.type_messages
    monkeypatch.setattr(
        loads,
        "type_messages",
        lambda raw_df, feed: original_type_messages(
            raw_df.withColumn("raw", counting_udf("raw")), feed
        ),
    )
    loads.load_typed(loaded)
    assert parse_count.value == sum(loaded.raw(feed).count() for feed in FEEDS)


def test_clean_run_passes_quality_gate_and_is_idempotent(warehouse):
    load_single_visit(warehouse, landed("not JSON"))
    reports = [run_gated(warehouse, LOAD_TIME) for _ in range(2)]
    reports[0].require_success()
    assert [step.measure for step in reports[0].steps] == [4, 3, 1, 2, 0, 20, 20]
    assert reports[0] == reports[1]


def test_orphan_event_fails_integrity_check_and_skips_summary(warehouse):
    report = run_gated(
        load_single_visit(warehouse, landed(make_browser_message(2, visit=9))),
        LOAD_TIME,
    )
    assert [step.status for step in report.steps[3:]] == [
        "success",
        "failed",
        "skipped",
        "skipped",
    ]
    assert warehouse.events().count() == 2
    assert not warehouse.folder(QUALITY_SUMMARY).exists()
    with pytest.raises(CheckFailed, match="check_dds_integrity failed with measure 1"):
        report.require_success()


def test_runs_require_schema_and_raw_data(warehouse):
    assert [step.status for step in run_gated(warehouse, LOAD_TIME).steps] == [
        "failed"
    ] + ["skipped"] * 6
    with pytest.raises(CheckFailed, match="raw tables are empty"):
        loads.rebuild(warehouse, LOAD_TIME)


def test_incremental_run_retains_entities_after_raw_messages_expire(spark, warehouse):
    run_gated(load_single_visit(warehouse), parse_utc("2025-03-01"))
    expire_month(warehouse, raw_table(BROWSER), 202502)
    loads.copy_raw(
        make_layers(spark, browser=[landed(make_browser_message(2), "2025-03-05")]),
        warehouse,
        "march",
    )
    run_gated(warehouse, LOAD_TIME, full_refresh=False).require_success()
    assert to_sorted_tuples(warehouse.events("event_id", "dds_update_ts")) == [
        (make_uuid(1), parse_utc("2025-03-01")),
        (make_uuid(2), LOAD_TIME),
    ]


def test_replay_updates_table_and_catalog_schema_without_rewriting_raw_data(warehouse):
    loads.load_typed(load_single_visit(warehouse), [GEO])
    raw_files = list_files(warehouse.root / "stg")
    loads.load_typed(
        warehouse,
        [GEO.retyped(geo_longitude=FieldKind.INTEGER, geo_latitude=FieldKind.INTEGER)],
    )
    replayed_df = warehouse.catalog.read("ods", GEO.typed_name).select(
        "geo_longitude", "parse_errors"
    )
    assert (replayed_df.dtypes[0][1], to_sorted_tuples(replayed_df)) == (
        "bigint",
        [(2, ["bad_geo_latitude"])],
    )
    assert warehouse.quarantine(GEO).count() == 1
    assert list_files(warehouse.root / "stg") == raw_files
