"""Entry points for the machine learning jobs. Each reads a ``PlantTables`` directory."""

from pyspark.sql import DataFrame, SparkSession

from sojourn.learning.early_warning import predict_overheat_risk
from sojourn.learning.limits import compute_control_limits, find_idle_load_threshold
from sojourn.learning.linear_models import impute_signal, score_run_anomalies
from sojourn.learning.neighbours import find_nearest_runs
from sojourn.learning.profiles import cluster_profiles, build_run_profiles
from sojourn.learning.redundancy import group_correlated_sensors
from sojourn.operators.samples import get_numeric_samples
from sojourn.sources.tables import PlantTables


def clipped_control_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute outlier-robust three-sigma control limits for each sensor."""
    tables = PlantTables(spark, sf_dir)
    return compute_control_limits(get_numeric_samples(tables.readings, tables.tags))


def redundant_sensor_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find groups of highly correlated sensors within each unit."""
    tables = PlantTables(spark, sf_dir)
    return group_correlated_sensors(get_numeric_samples(tables.readings, tables.tags))


def similar_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each run's five nearest neighbours by condition profile, within 1.2 times the nearest distance."""
    return find_nearest_runs(
        build_run_profiles(PlantTables(spark, sf_dir)["stored_summaries"]), stretch=1.2
    )


def cluster_run_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group runs with abnormal conditions into five clusters by condition profile."""
    return cluster_profiles(
        build_run_profiles(PlantTables(spark, sf_dir)["stored_summaries"])
    )


def learn_current_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn the electrical current threshold between idle and operating states for each unit."""
    return find_idle_load_threshold(PlantTables(spark, sf_dir).frames)


def estimate_missing_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute the second temperature where its probe failed, using the first temperature and the current."""
    return impute_signal(PlantTables(spark, sf_dir).frames)


def overheat_early_warning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-minute risk of exceeding 90 degrees within five minutes, with the actual outcome."""
    return predict_overheat_risk(PlantTables(spark, sf_dir).frames)


def run_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each run for multivariate signal anomalies that fixed rules do not cover."""
    return score_run_anomalies(PlantTables(spark, sf_dir).frames)
