"""Tests for the value, time and path column expressions."""

from datetime import date, datetime

from pyspark.sql.functions import col

from sojourn.functions import paths, times, values
from tests.builders import at, table
from tests.support import assert_rows


def assert_maps(spark, function, cases, input_type="string"):
    input_df = table(spark, f"value {input_type}", [(value,) for value in cases])
    assert_rows(input_df.select("value", function(col("value"))), cases.items())


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"4": 4.0, " -1.5 ": -1.5, "+.5e2": 50.0, "7.": 7.0, "1E-2": 0.01}
    missing_or_non_finite = [None, "", " ", ".", "NaN", "Infinity", "1e999", "-1e999"]
    malformed = ["71,5", "12.5f", "1d", "0x10", "\t9", "9\n", "٩", "1 2"]
    assert_maps(
        spark,
        values.parse_number,
        valid | dict.fromkeys(missing_or_non_finite + malformed),
    )


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    valid = {
        "2024-03-10 02:30:00": at(9_000),
        "2024-03-10 00:00:01.000001": at(1.000001),
    }
    invalid = [
        "2024-03-10",
        "2024-3-10 00:00:00",
        "2024-03-10T00:00:00",
        " 2024-03-10 00:00:00",
        "2024-02-30 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 23:59:60",
        "2024-03-10 00:00:00.",
        "2024-03-10 00:00:00.1234567",
        "2024-03-10 00:00:00Z",
    ]
    assert_maps(spark, values.parse_timestamp, valid | dict.fromkeys(invalid))


def test_recode_valve_requires_exact_match(spark):
    assert_maps(
        spark,
        values.recode_valve,
        {"OPEN": "ON", "CLOSE": "OFF", "open": "open", None: None},
    )


def test_second_conversions_ignore_dst_and_handle_pre_epoch_timestamps(spark):
    just_before_1970 = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    cases = {
        times.second_of_day: {at(9_000.75): 9_000, just_before_1970: 86_399},
        times.effective_second: {
            at(9_000): 9_000,
            at(9_000.000001): 9_001,
            just_before_1970: 86_400,
        },
        times.epoch_second: {at(9_000.75): 1_710_037_800, just_before_1970: -1},
    }
    for function, expected in cases.items():
        assert_maps(spark, function, expected, "timestamp_ntz")


def test_day_key_round_trips_through_day_path(spark):
    day_df = table(
        spark,
        "plant_no int, code string, log_day date",
        [(4, "101", date(2024, 2, 29))],
    )
    path_df = day_df.select(paths.day_path().alias("path"))
    assert_rows(
        path_df.withColumns(paths.parse_day_key(col("path"))),
        [("p04/101/20240229", 4, "101", date(2024, 2, 29))],
    )


def test_tag_id_strips_only_final_extension(spark):
    assert_maps(
        spark,
        paths.tag_id_of,
        {"p03/1/20240101/data.1a.dat": "data.1a", "x.dat.dat": "x.dat"},
    )
