import pytest
from pyspark.sql import functions as F

from footfall.functions.formatting import (
    readable_quantity,
    readable_size,
    rounded_percent,
)
from footfall.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_timestamp,
    parse_uuid,
)
from footfall.functions.times import floor_time, from_epoch_millis, utc_date
from tests.comparing import records
from tests.made_up import parse_utc, make_df, make_uuid


@pytest.fixture
def check(spark):
    def check_cases(column_fn, data_type: str, cases: dict):
        df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
        results = records(df.withColumn("result", column_fn(F.col("value"))))
        assert {row["value"]: row["result"] for row in results} == cases

    return check_cases


def expect_nulls(*invalid_inputs) -> dict:
    return dict.fromkeys((*invalid_inputs, "", None))


def test_parse_timestamp(check):
    valid_cases = {
        "2025-03-09 02:30:00.123456": parse_utc("2025-03-09 02:30:00.123456"),
        "2025-03-09T02:30:00.999999999Z": parse_utc("2025-03-09 02:30:00.999999"),
        "2025-03-09 02:30:00-18:00": parse_utc("2025-03-09 20:30"),
        "2024-02-29": parse_utc("2024-02-29"),
        "1900-01-01 00:00:00.5+01:00": parse_utc("1899-12-31 23:00:00.500"),
        "2299-12-31": parse_utc("2299-12-31"),
        "0000000001": parse_utc("1970-01-01 00:00:01"),
    }
    out_of_range = (
        "2025-02-29",
        "2025-13-01",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "1899-12-31",
        "2300-01-01",
    )
    invalid_zones = (
        "2025-01-01 00:00:00+18:01",
        "2025-01-01 00:00:00+01:60",
        "2025-01-01 00:00:00+0100",
        "2025-01-01Z",
    )
    invalid_formats = (
        "2025",
        "2025-1-1",
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01 10:00",
        "173960000",
        "1739600000000",
    )
    check(
        parse_timestamp,
        "string",
        valid_cases
        | expect_nulls(
            *out_of_range,
            *invalid_zones,
            *invalid_formats,
            "2025-01-01 00:00:00.1234567890",
        ),
    )


def test_parse_uuid(check):
    valid_id = make_uuid(1)
    invalid_ids = (
        valid_id + "\n",
        " " + valid_id,
        valid_id[:-1],
        "{" + valid_id + "}",
        valid_id.replace("-", ""),
        valid_id.replace("a", "g"),
    )
    check(
        parse_uuid,
        "string",
        {valid_id: valid_id, valid_id.upper(): valid_id} | expect_nulls(*invalid_ids),
    )


def test_parse_decimal(check):
    valid_cases = {
        "1.5": 1.5,
        "-.5": -0.5,
        "+5.": 5.0,
        "007": 7.0,
        "2E-2": 0.02,
        "1.e1": 10.0,
    }
    check(
        parse_decimal,
        "string",
        valid_cases
        | expect_nulls(".", "1e", "1,5", "5d", " 5", "NaN", "Infinity", "0x1p3", "５"),
    )


def test_parse_integer(check):
    valid_cases = {
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    check(
        parse_integer,
        "string",
        valid_cases | expect_nulls(str(2**63), "1.0", "1e1", "7 "),
    )


def test_time_functions_use_utc_and_floor_pre_epoch_timestamps(check):
    post_epoch = parse_utc("2025-03-01 00:00:00")
    pre_epoch = parse_utc("1969-12-31 23:59:59.5")
    check(
        utc_date,
        "timestamp",
        {post_epoch: post_epoch.date(), pre_epoch: pre_epoch.date()},
    )
    check(
        lambda ts: floor_time(ts, 300),
        "timestamp",
        {post_epoch: post_epoch, pre_epoch: parse_utc("1969-12-31 23:55")},
    )


def test_from_epoch_millis_returns_null_on_overflow(check):
    check(
        from_epoch_millis,
        "bigint",
        {1_500: parse_utc("1970-01-01 00:00:01.5"), 2**63 - 1: None, None: None},
    )


def test_rounded_percent_rounds_half_to_even(check):
    cases = {1: 0.0, 3: 0.02, 203: 1.02, 205: 1.02, 20_000: 100.0}
    check(lambda numerator: rounded_percent(numerator, F.lit(20_000)), "bigint", cases)
    check(
        lambda denominator: rounded_percent(F.lit(1), denominator),
        "bigint",
        {0: None, 3: 33.33},
    )


def test_formats_human_readable_quantities_and_sizes(check):
    quantities = {
        0: "0.00",
        999: "999.00",
        1_005: "1.01 thousand",
        999_999: "1000.00 thousand",
    }
    check(
        readable_quantity,
        "bigint",
        quantities | {10**6: "1.00 million", 5 * 10**15: "5000.00 trillion"},
    )
    check(
        readable_size,
        "bigint",
        {1_023: "1023.00 B", 1_536: "1.50 KiB", 100 * 1024**4: "100.00 TiB"},
    )
