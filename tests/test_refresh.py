"""Tests that a refresh selects its input lines cheaply and aligns them in tasks of bounded size."""

from sojourn.functions.times import DAY_S
from sojourn.plans import refresh
from sojourn.sinks.layout import filter_by_day_ranges
from tests.builders import at, make_single_unit_metadata, rules, table
from tests.support import assert_rows
from tests.test_scaling import get_executed_plan


def test_short_day_ranges_are_merged_into_one_in_filter(spark):
    day_ranges = [
        *(range(start, start + 2) for start in range(0, 150, 3)),
        range(190, 2_000_000),
    ]
    filtered_df = filter_by_day_ranges(
        spark.range(200).selectExpr("id", "date_from_unix_date(int(id)) AS log_day"),
        day_ranges,
    )
    assert get_executed_plan(filtered_df).count(" OR ") == 1
    assert_rows(
        filtered_df.select("id"),
        [
            (day,)
            for day in range(200)
            if any(day in day_range for day_range in day_ranges)
        ],
    )


def test_candidate_days_scan_input_only_for_long_runs(spark, tmp_path):
    logged_days = [("101", at(day * DAY_S).date()) for day in (0, 50, 500)]
    table(spark, "code string, log_day date", logged_days).write.parquet(
        f"{tmp_path}/days"
    )
    days_df = spark.read.parquet(f"{tmp_path}/days")
    assert not refresh.get_candidate_days(
        make_single_unit_metadata(spark, (0, 9)).runs, days_df
    ).inputFiles()
    assert_rows(
        refresh.get_candidate_days(
            make_single_unit_metadata(spark, (0, 9), (DAY_S, 99 * DAY_S)).runs, days_df
        ),
        logged_days[:2],
    )
