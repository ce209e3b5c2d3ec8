"""Build per-run condition profiles and cluster them with k-means."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, count, expr

from sojourn.functions.literals import typed_literal
from sojourn.functions.values import rule_category
from sojourn.rules import STANDARD_CATEGORIES
from sojourn.scratch import checkpointed

# Number of independent k-means restarts. All restarts share each pass over the profiles.
NUM_RESTARTS = 24

# Squared distances within this tolerance differ only by floating-point error and count as ties.
_TIE_TOLERANCE = 1e-12


def build_run_profiles(
    summaries: DataFrame, categories: Sequence[str] = tuple(STANDARD_CATEGORIES)
) -> DataFrame:
    """Return each run's ``profile``: its dwell time in each of ``categories``, normalized to sum to 1.

    Runs with none of the categories are omitted.
    """
    category_index = array_position(
        typed_literal(categories, "array<string>"), rule_category()
    )
    fractions_sql = ", ".join(
        f"sum(IF(slot = {index}, duration_s, 0)) / sum(duration_s)"
        for index in range(1, len(categories) + 1)
    )
    matched = summaries.withColumn("slot", category_index).filter("slot > 0")
    return matched.groupBy("run_id").agg(expr(f"array({fractions_sql}) AS profile"))


def profiles_to_matrix(profiles: pa.ListArray) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per profile."""
    return profiles.flatten().to_numpy().reshape(len(profiles), -1)


def cluster_profiles(
    profiles: DataFrame, groups: int = 5, tolerance: float = 0.005
) -> DataFrame:
    """Cluster runs with k-means (k = ``groups``), returning ``cluster_id`` and ``distance`` to the cluster mean.

    All ``NUM_RESTARTS`` restarts are initialized and fitted on the full dataset, and each pass collects only
    per-cluster aggregates. Iteration stops when the best restart has no empty cluster and at most a
    ``tolerance`` fraction of runs would be reassigned. Every earlier pass lowers its error, which
    guarantees convergence.

    MLlib's k-means uses a single initialization that depends on the partitioning. Here sampling is seeded by
    a hash of the profile, so the result is deterministic.
    """
    profiles = checkpointed(profiles)
    points = checkpointed(profiles.groupBy("profile").agg(count("*").alias("runs")))
    if points.isEmpty():
        return profiles.selectExpr("run_id", "0 AS cluster_id", "0D AS distance")

    centroids = _starting_centres(points, groups)
    state = _run_kmeans_step(points, centroids, centroids)
    while True:
        next_state = _run_kmeans_step(points, centroids, state.means)
        best_restart = int(
            np.argmax(next_state.errors <= next_state.errors.min() * (1 + 1e-9))
        )
        if (
            state.all_filled[best_restart]
            and next_state.moved_shares[best_restart] <= tolerance
        ):
            return _assign_clusters(
                profiles, centroids[best_restart], state.means[best_restart]
            )
        centroids, state = state.means, next_state


@dataclass(frozen=True)
class _KMeansStepResult:
    """Result of one k-means iteration, with one entry per restart.

    Attributes:
        means: the cluster means. An empty cluster is reseeded with the profile farthest from its centroid.
        all_filled: whether every cluster is non-empty.
        moved_shares: the fraction of runs that are closer to another centroid than to their previous cluster's.
        errors: the sum of squared distances from each run to its nearest centroid (inertia).
    """

    means: np.ndarray
    all_filled: np.ndarray
    moved_shares: np.ndarray
    errors: np.ndarray


def _starting_centres(points: DataFrame, groups: int) -> np.ndarray:
    """Choose initial centroids with k-means++, as an array of shape (restart, cluster, dimension).

    Returns fewer than ``groups`` centroids only if there are too few distinct profiles.

    Each profile is weighted by its run count times its squared distance to the nearest chosen centroid.
    Weighted sampling picks the profile with the smallest key: an exponential variate divided by that weight.
    """
    sampled: list[np.ndarray] = []
    while len(sampled) < groups:
        centroids = np.stack(sampled, axis=1) if sampled else None

        def sample_candidate(
            batch: pa.RecordBatch, profiles: np.ndarray, restart: int
        ) -> Iterator[dict]:
            weights = batch["runs"].to_numpy().astype(float)
            if centroids is not None:
                weights *= _squared_distances(profiles, centroids[restart]).min(axis=1)
            if len(rows := np.flatnonzero(weights)):
                sampling_keys = (
                    profiles_to_matrix(batch["variates"])[rows, restart] / weights[rows]
                )
                yield {
                    "wait": sampling_keys.min(),
                    "profile": profiles[rows[sampling_keys.argmin()]],
                }

        uniform_sql = f"(pmod(xxhash64(profile, {len(sampled)}, attempt), {2**52}) + 0.5D) / {2**52}"
        variates = expr(
            f"transform(sequence(1, {NUM_RESTARTS}), attempt -> -ln({uniform_sql}))"
        )
        candidates = _reduce_per_restart(
            points.withColumn("variates", variates),
            sample_candidate,
            "wait double, profile array<double>",
        )
        selected = sorted(
            candidates.groupBy("attempt")
            .agg(expr("min(struct(wait, profile)).profile"))
            .collect()
        )
        if not selected:
            break
        sampled.append(np.array([profile for _, profile in selected]))
    return np.stack(sampled, axis=1)


def _run_kmeans_step(
    points: DataFrame, old: np.ndarray, new: np.ndarray
) -> _KMeansStepResult:
    """Assign profiles to each restart's ``new`` centroids, counting reassignments from the ``old`` ones."""

    def compute_partial_sums(
        batch: pa.RecordBatch, profiles: np.ndarray, restart: int
    ) -> Iterator[dict]:
        run_counts = batch["runs"].to_numpy()
        distances = _squared_distances(profiles, new[restart])
        old_labels = _squared_distances(profiles, old[restart]).argmin(axis=1)
        new_labels = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        is_reassigned = (
            distances[np.arange(len(run_counts)), old_labels]
            > min_distances + _TIE_TOLERANCE
        )
        terms = np.column_stack(
            [np.ones(len(run_counts)), is_reassigned, min_distances, profiles]
        )
        for cluster in np.unique(new_labels):
            rows = np.flatnonzero(new_labels == cluster)
            farthest_row = rows[min_distances[rows].argmax()]
            yield {
                "group": cluster,
                "sums": run_counts[rows] @ terms[rows],
                "worst": terms[farthest_row, 2:],
            }

    totals_sql = ", ".join(f"sum(sums[{index}])" for index in range(3 + new.shape[2]))
    partial_sums = _reduce_per_restart(
        points,
        compute_partial_sums,
        "group long, sums array<double>, worst array<double>",
    )
    totals = np.zeros((*new.shape[:2], 3 + new.shape[2]))
    farthest = np.zeros((*new.shape[:2], 1 + new.shape[2]))
    for *index, cluster_sums, cluster_farthest in (
        partial_sums.groupBy("attempt", "group")
        .agg(expr(f"array({totals_sql})"), F.max("worst"))
        .collect()
    ):
        totals[*index], farthest[*index] = cluster_sums, cluster_farthest

    run_counts, reassigned, errors = totals[:, :, :3].sum(axis=1).T
    is_nonempty = totals[:, :, :1] > 0
    fallback = farthest[np.arange(len(new)), farthest[:, :, 0].argmax(axis=1), None, 1:]
    # Round so that the result does not depend on floating-point summation order.
    means = (totals[:, :, 3:] / np.maximum(totals[:, :, :1], 1)).round(13)
    return _KMeansStepResult(
        np.where(is_nonempty, means, fallback),
        is_nonempty.all(axis=(1, 2)),
        reassigned / run_counts,
        errors,
    )


def _reduce_per_restart(
    points: DataFrame,
    reducer: Callable[[pa.RecordBatch, np.ndarray, int], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``reducer`` to each batch once per restart, storing the restart index in the ``attempt`` column."""
    restarts = range(NUM_RESTARTS)

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = profiles_to_matrix(batch["profile"])
            if rows := [
                {"attempt": i, **row}
                for i in restarts
                for row in reducer(batch, profiles, i)
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    return points.mapInArrow(reduce_batches, f"attempt long, {schema}")


def _assign_clusters(
    profiles: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = profiles_to_matrix(batch["profile"])
            labels = (
                _squared_distances(points, centroids).argmin(axis=1).astype(np.int32)
            )
            distance = np.linalg.norm(points - means[labels], axis=1)
            yield pa.record_batch(
                {"run_id": batch["run_id"], "cluster_id": labels, "distance": distance}
            )

    return profiles.mapInArrow(
        assign_batches, "run_id long, cluster_id int, distance double"
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    deltas = points[:, None] - centroids
    return np.einsum("pca,pca->pc", deltas, deltas)
