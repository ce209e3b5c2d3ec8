"""Report queries, each run against a ``PlantTables`` directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sojourn.analytics import (
    bookings,
    concurrence,
    condensing,
    deadband,
    episodes,
    fleet,
    oscillation,
    overheating,
    phases,
    run_checks,
    run_course,
    sensor_health,
    staleness,
    triggers,
    tuning,
)
from sojourn.operators.catalog import resolve_tags
from sojourn.operators.queries import evaluate_rule_sets
from sojourn.operators.samples import get_numeric_samples
from sojourn.scratch import written
from sojourn.sources.tables import PlantTables


def phase_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each run into intervals before, during and at the end of operation."""
    return phases.segment_runs_by_phase(PlantTables(spark, sf_dir).frames)


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each unit's overheat dwell time for every integer threshold from 70 to 99."""
    return overheating.sweep_thresholds(PlantTables(spark, sf_dir).frames)


def calibrate_hot_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each unit's lowest overheat threshold that keeps sustained alarms within two percent of its time."""
    return overheating.calibrate_threshold(PlantTables(spark, sf_dir).frames)


def hot_interval_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each overheat interval with its peak temperature and degree-seconds over the threshold."""
    tables = PlantTables(spark, sf_dir)
    return overheating.compute_overheat_severity(tables.frames, tables.rules())


def hysteresis_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect overheat alarms of at least 30 seconds that trigger above 90 degrees and clear below 87."""
    return overheating.detect_hysteresis_alarms(PlantTables(spark, sf_dir).frames)


def hunting_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each unit's hunting for twelve combinations of detector parameters."""
    return tuning.sweep_hunting(PlantTables(spark, sf_dir).frames)


def compare_rule_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure agreement between the initial and operating rule sets, per run and category."""
    return tuning.rule_set_agreement(
        evaluate_rule_sets(spark, sf_dir, keep=["log_day"])
    )


def alignment_option_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the dwell time due to leading zero-fill and that lost by truncating at the earliest-ending sensor."""
    tables = PlantTables(spark, sf_dir)
    return tuning.compute_dwell_by_alignment(
        tables.readings, tables.tags, tables.runs, tables.rules()
    )


def value_dwell_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a dwell time histogram of each unit's temperatures and level, with a bin width of five."""
    return tuning.compute_dwell_histogram(PlantTables(spark, sf_dir).frames)


def dwell_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up stored dwell time per category by month, unit, plant and for the whole fleet."""
    tables = PlantTables(spark, sf_dir)
    return fleet.roll_up_dwell_time(tables["stored_summaries"], tables.runs)


def worst_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rule's top ten runs by percentage of time spent in its condition."""
    tables = PlantTables(spark, sf_dir)
    return fleet.rank_runs(tables["stored_summaries"], tables["production_runs"])


def dwell_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each run's dwell time with its unit's previous five runs to detect degradation."""
    tables = PlantTables(spark, sf_dir)
    return fleet.compare_to_rolling_baseline(
        tables["stored_summaries"], tables["production_runs"]
    )


def dwell_by_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate dwell time per unit, category and eight-hour shift."""
    tables = PlantTables(spark, sf_dir)
    return fleet.aggregate_dwell_by_shift(
        tables["stored_intervals"], tables["production_runs"]
    )


def approx_duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of each rule's interval durations."""
    return fleet.compute_duration_quantiles(
        PlantTables(spark, sf_dir)["stored_intervals"]
    )


def approx_affected_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct runs and units affected per category from stored monthly sketches."""
    tables = PlantTables(spark, sf_dir)
    sketches = fleet.build_monthly_sketches(
        tables["stored_intervals"], tables["production_runs"]
    )
    return fleet.estimate_affected_counts(written(sketches))


def stitch_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge stored intervals across midnight and brief dropouts to expose chattering rules."""
    return episodes.merge_into_episodes(PlantTables(spark, sf_dir)["stored_intervals"])


def any_condition_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's time in any condition, counting overlapping seconds once."""
    tables = PlantTables(spark, sf_dir)
    return episodes.compute_condition_durations(
        tables["stored_intervals"], tables["production_runs"]
    )


def rule_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which conditions tend to co-occur."""
    return episodes.compute_rule_overlap(PlantTables(spark, sf_dir)["stored_intervals"])


def rule_succession(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which conditions tend to follow one another within five minutes."""
    return episodes.compute_rule_succession(
        PlantTables(spark, sf_dir)["stored_intervals"]
    )


def run_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each run was evaluated, so that missing data isn't mistaken for a good run."""
    tables = PlantTables(spark, sf_dir)
    return run_checks.compute_run_coverage(tables.readings, tables.tags, tables.runs)


def reconcile_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile stored summaries against the stored intervals and runs, classifying each mismatch."""
    tables = PlantTables(spark, sf_dir)
    return run_checks.find_summary_mismatches(
        tables["stored_summaries"],
        tables["stored_intervals"],
        tables["production_runs"],
    )


def overlapping_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find overlapping runs on the same unit, whose shared seconds are double-counted."""
    return run_checks.find_overlapping_runs(
        PlantTables(spark, sf_dir)["production_runs"]
    )


def sensor_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each sensor's duplicates, invalid timestamps, overwrites, blanks, error markers and late arrivals."""
    tables = PlantTables(spark, sf_dir)
    return sensor_health.profile_sensors(
        tables.readings, resolve_tags(tables["tag_catalog"])
    )


def signal_suppliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each signal's source tag per unit and day, to trace a finding back to its sensor."""
    tables = PlantTables(spark, sf_dir)
    return sensor_health.get_source_tags(tables.readings, tables.tags)


def sensor_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find reporting gaps of over ten minutes during a run, which the per-second forward fill would hide."""
    tables = PlantTables(spark, sf_dir)
    return sensor_health.find_reporting_gaps(tables.readings, tables.runs)


def stuck_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find temperature and level sensors that are stuck at a constant value."""
    return sensor_health.find_stuck_values(
        _load_samples(spark, sf_dir, ["temp1", "temp2", "dp_level"])
    )


def hourly_time_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly time-weighted statistics per sensor."""
    return condensing.compute_hourly_stats(_load_samples(spark, sf_dir))


def approx_signal_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles per unit and signal, as suggested cold and hot thresholds."""
    return condensing.compute_signal_quantiles(_load_samples(spark, sf_dir))


def compress_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply deadband compression to the numeric samples, keeping the forward-fill error within 0.55."""
    tables = PlantTables(spark, sf_dir)
    return deadband.apply_deadband(tables.readings, tables.tags)


def stale_dwell_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of each rule's dwell time that depends on values forward-filled for over ten minutes."""
    tables = PlantTables(spark, sf_dir)
    return staleness.compute_stale_dwell(
        tables.readings, tables.tags, tables.runs, tables.rules()
    )


def interval_triggers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify what started and ended each threshold rule interval."""
    tables = PlantTables(spark, sf_dir)
    return triggers.find_interval_triggers(tables.frames, tables.rules())


def level_oscillation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the dominant period and strength of fast level oscillations, per run and day."""
    return oscillation.find_dominant_periods(PlantTables(spark, sf_dir).frames)


def typical_run_course(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each signal's quantile band over run progress, per plant."""
    tables = PlantTables(spark, sf_dir)
    return run_course.compute_quantile_bands(tables.frames, tables["equipment"])


def unbooked_operation(
    spark: SparkSession, sf_dir: str, least_amp: float = bookings.OPERATING_AMP
) -> DataFrame:
    """Infer each unit's operating intervals from its current draw and measure the time no booked run covers."""
    tables = PlantTables(spark, sf_dir)
    return bookings.match_intervals_to_runs(
        bookings.find_operating_intervals(tables.readings, tables.tags, least_amp),
        tables.runs,
    )


def plant_wide_conditions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each plant's running units over time, and the units concurrently in the same condition."""
    tables = PlantTables(spark, sf_dir)
    return concurrence.count_affected_units(tables["stored_intervals"], tables.runs)


def _load_samples(
    spark: SparkSession, sf_dir: str, signals: Sequence[str] | None = None
) -> DataFrame:
    tables = PlantTables(spark, sf_dir)
    return get_numeric_samples(tables.readings, tables.tags, signals)
