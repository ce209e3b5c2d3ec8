"""Queries that apply the operators to a ``PlantTables`` directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sojourn.functions.times import at_second, epoch_hour
from sojourn.operators.alignment import UNIT_DAY_KEY, day_grids
from sojourn.operators.catalog import resolve_tags
from sojourn.operators.classify import (
    classify_frames,
    build_flag_matrix,
    flag_seconds,
    assess_rule_readiness,
)
from sojourn.operators.hunting import (
    LEVEL_SIGNAL,
    find_change_points,
    find_hits,
    group_hits,
)
from sojourn.operators.intervals import track_flags
from sojourn.operators.nearest import join_nearest
from sojourn.operators.runs import assess_runs, map_units_to_plants
from sojourn.operators.samples import (
    clean_samples,
    forward_fill_per_second,
    deduplicate_lines,
    get_numeric_samples,
)
from sojourn.operators.scaling import join_lookup
from sojourn.operators.timeline import to_timeline
from sojourn.operators.totals import (
    deduplicate_intervals,
    summarize_rule_activity,
    summarise_dwell,
    aggregate_intervals,
)
from sojourn.rules import filter_by_categories, route_by_plant
from sojourn.signals import STATE_SIGNALS
from sojourn.sources.tables import PlantTables

RULE_SET_OF_PLANT = {3: "operating", 4: "initial"}


def load_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all production runs with their plant and validation status."""
    tables = PlantTables(spark, sf_dir)
    return assess_runs(tables["production_runs"], tables["equipment"])


def resolve_tag_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Determine which sensor catalog tags are used and resolve their signal names."""
    return resolve_tags(PlantTables(spark, sf_dir)["tag_catalog"])


def dedupe_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate readings by sensor and timestamp, keeping the last line in the file."""
    return deduplicate_lines(PlantTables(spark, sf_dir).readings)


def clean_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return typed samples with signal names for the tags in use. Blanks and errors become null."""
    tables = PlantTables(spark, sf_dir)
    return clean_samples(tables.readings, tables.tags)


def grid_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time range that can be aligned per unit and day, and the sensor that limits it."""
    tables = PlantTables(spark, sf_dir)
    bounds = [
        at_second("log_day", name).alias(name)
        for name in ("grid_start", "grid_end", "latest_end")
    ]
    grids = day_grids(tables.readings, tables.tags)
    return grids.select(*UNIT_DAY_KEY, "tag_count", *bounds, "limiting_tag")


def resample_hold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the level sensors to one value per second using forward fill."""
    tables = PlantTables(spark, sf_dir)
    return forward_fill_per_second(
        tables.readings, tables.tags.filter(col("signal_name") == LEVEL_SIGNAL)
    )


def nearest_temperature_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each ``temp1`` sample with the non-null ``temp2`` sample nearest in time."""
    tables = PlantTables(spark, sf_dir)
    samples = get_numeric_samples(tables.readings, tables.tags, ["temp1", "temp2"])
    pairs = join_nearest(
        samples.filter("signal_name = 'temp1'").drop("signal_name"),
        samples.filter("signal_name = 'temp2' AND num_value IS NOT NULL").drop(
            "signal_name"
        ),
    )
    return pairs.selectExpr(
        "code",
        "tag_id",
        "ts",
        "num_value AS temp1",
        "match.ts AS match_ts",
        "match.num_value AS temp2",
    )


def track_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ON intervals of the process valve and each level switch."""
    flags = {name: col(name) == "ON" for name in STATE_SIGNALS}
    return track_flags(to_timeline(PlantTables(spark, sf_dir).frames), flags).drop(
        "log_day"
    )


def dwell_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the pending intervals per run and rule, including their percentage of operating time."""
    tables = PlantTables(spark, sf_dir)
    return summarise_dwell(
        deduplicate_intervals(tables["pending_intervals"]), tables["production_runs"]
    )


def rule_readiness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per run and day, which rules could not be evaluated because a signal was missing."""
    tables = PlantTables(spark, sf_dir)
    return assess_rule_readiness(tables.frames, tables.rules())


def threshold_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every second at which a threshold rule matches."""
    tables = PlantTables(spark, sf_dir)
    return flag_seconds(tables.frames, tables.rules())


def rule_flag_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per second with a 0/1 column per rule, for plotting or model training."""
    tables = PlantTables(spark, sf_dir)
    return build_flag_matrix(tables.frames, tables.rules())


def classify_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the intervals of all conditions in the prepared frames."""
    tables = PlantTables(spark, sf_dir)
    return classify_frames(tables.frames, tables.rules()).drop("rule_set")


def active_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize rule activity in the prepared frames. Rules that never match are omitted."""
    return summarize_rule_activity(classify_intervals(spark, sf_dir))


def evaluate_rule_sets(
    spark: SparkSession, sf_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute intervals for the initial and operating rule sets in one pass, without skipping any day."""
    tables = PlantTables(spark, sf_dir)
    rules = tables.rules("initial") + tables.rules("operating")
    return classify_frames(tables.frames, rules, required=(), keep=keep)


def plant_rule_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute dwell time per run and rule, classifying each unit with its plant's rule set."""
    tables = PlantTables(spark, sf_dir)
    rules = route_by_plant(
        {plant_no: tables.rules(name) for plant_no, name in RULE_SET_OF_PLANT.items()}
    )
    frames = join_lookup(
        tables.frames,
        map_units_to_plants(tables["equipment"]),
        ["code"],
        epoch_hour("ts"),
    )
    intervals = classify_frames(frames, rules, keep=["plant_no"])
    return aggregate_intervals(intervals, "run_id", "rule_id", "plant_no", "rule_set")


def cold_liquid_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return intervals when the liquid was too cold before, during or at the end of operation."""
    return _category_intervals(spark, sf_dir, "B_TD", "D_TD", "E_TD")


def hot_liquid_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return intervals when the liquid was too hot before, during or at the end of operation."""
    return _category_intervals(spark, sf_dir, "B_TI", "D_TI", "E_TI")


def cooling_water_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return intervals when cooling water was left open before operation."""
    return _category_intervals(spark, sf_dir, "B_CWO")


def low_level_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return intervals when a level switch reported low liquid before or at the end of operation."""
    return _category_intervals(spark, sf_dir, "B_LLU", "E_LLU")


def hunting_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return intervals when the level was unstable before or at the end of operation."""
    return _category_intervals(spark, sf_dir, "B_PLH", "E_PLH")


def level_change_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows where the level changes."""
    return find_change_points(PlantTables(spark, sf_dir).frames).select(
        "run_id", "ts", LEVEL_SIGNAL
    )


def hunting_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows where the level spikes above its lookback window minimum, in any phase."""
    return find_hits(PlantTables(spark, sf_dir).frames).select(
        "run_id", "ts", LEVEL_SIGNAL, "window_min"
    )


def level_hunting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return intervals of unstable level across entire runs, in any phase."""
    return group_hits(find_hits(PlantTables(spark, sf_dir).frames)).drop("log_day")


def _category_intervals(
    spark: SparkSession, sf_dir: str, *categories: str
) -> DataFrame:
    tables = PlantTables(spark, sf_dir)
    rules = filter_by_categories(tables.rules(), *categories)
    return classify_frames(tables.frames, rules, required=()).drop("rule_set")
