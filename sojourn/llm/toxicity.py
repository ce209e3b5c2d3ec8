"""Score documents for toxicity with gradient-boosted trees and isotonic calibration.

The trees use only the dense ``toxicity_features`` of the text and no other columns. Their raw scores rank
texts well but aren't probabilities, so they are calibrated with isotonic regression on held-out examples.
Training uses a bounded sample of the labelled documents. Scoring is a single pass with no shuffle.
"""

import json
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from sojourn.llm.arrays import list_array
from sojourn.llm.boosting import BoostedTrees, Calibration
from sojourn.llm.shingles import compute_min_hashes
from sojourn.llm.toxicity_features import (
    BROADCAST_ROWS,
    FEATURES,
    Lexicon,
    learn_lexicons,
    extract_text_features,
)
from sojourn.scratch import workspace

THRESHOLD = 0.7

# Number of folds for out-of-fold lexicons. The last is held out for calibration, and the rest train the trees.
FOLDS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the toxicity model.

    Attributes:
        max_examples: maximum number of labelled documents to train on. Documents are sampled by ID hash,
            the sampled IDs are broadcast, and the trees are trained in a single process. The lexicon
            includes every informative term in the sample.
        known_words: words to include in the lexicon regardless of the labels.
        trees, depth, step: number of trees, tree depth and learning rate.
    """

    max_examples: int = 30_000
    known_words: tuple[str, ...] = ()
    trees: int = 40
    depth: int = 3
    step: float = 0.25
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_examples > BROADCAST_ROWS:
            raise ValueError(f"max_examples can be {BROADCAST_ROWS} at most.")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Null labels, null IDs and labels with no matching document are ignored. Conflicting labels resolve to
        toxic. Exact duplicates and most near-duplicates count as one example. With no examples, every score is 0.
        """
        with workspace(docs.sparkSession) as scratch:
            examples = scratch.written(_sample_training_examples(docs, labels, config))
            *fold_lexicons, lexicon = learn_lexicons(
                examples, FOLDS, config.known_words
            )
            sample = examples.select(
                "label", "fold", _features_by_fold(fold_lexicons)
            ).toArrow()

        def get_features_and_labels(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Select examples by ``mask`` and add an empty non-toxic one, so there is always a negative example."""
            subset = sample.filter(mask)
            values = np.append(
                subset["features"].combine_chunks().flatten(), np.zeros(len(FEATURES))
            )
            return values.reshape(-1, len(FEATURES)), np.append(subset["label"], 0)

        is_holdout = sample["fold"].to_numpy() == FOLDS - 1
        trees = BoostedTrees.fit(
            *get_features_and_labels(~is_holdout),
            config.trees,
            config.depth,
            config.step,
        )
        holdout_features, holdout_labels = get_features_and_labels(is_holdout)
        return cls(
            lexicon,
            trees,
            Calibration.fit(trees.rate(holdout_features), holdout_labels),
        )

    def probability(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic. Null is scored as empty text."""

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration.apply(
                    self.trees.rate(extract_text_features(texts, self.lexicon))
                )
            )

        return predict_probability(text)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, the ``probability`` as ``score``, and ``predicted`` (1 if ``score >= threshold``).

        Rows are scored independently, so null IDs and duplicates are preserved. Other columns are ignored,
        regardless of their names. Empty input returns no rows.
        """
        scored = docs.select("doc_id", self.probability("text").alias("score"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self.probability("text") < threshold)

    def to_json(self) -> str:
        """Serialize the model to a JSON string."""
        return json.dumps(
            {name: vars(component) for name, component in vars(self).items()},
            default=np.ndarray.tolist,
        )

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        """Deserialize a model from the output of ``to_json``."""
        components = json.loads(text)
        return cls(
            *(
                field.type(*map(np.array, components[field.name].values()))
                for field in fields(cls)
            )
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return ``text``, ``label`` and ``fold`` for one sampled document per near-duplicate cluster and label.

    Without deduplication, every rare word in a heavily duplicated document would look toxic.
    """

    @arrow_udf("long")
    def compute_cluster_ids(texts: pa.Array) -> pa.Array:
        return pa.array(compute_min_hashes(texts).view(np.int64))

    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    sampled_labels = valid_labels.orderBy(
        xxhash64("doc_id", lit(config.seed)), "doc_id"
    ).limit(config.max_examples)
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    clusters = sample.withColumn("family", compute_cluster_ids("text")).groupBy(
        "family", "label"
    )
    return clusters.agg(F.min("text").alias("text")).select(
        "text", "label", pmod("family", lit(FOLDS)).cast("int").alias("fold")
    )


def _features_by_fold(lexicons: list[Lexicon]) -> Column:
    """Build the ``features`` column from each example's text, using its out-of-fold lexicon."""

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(FEATURES)))
        for fold, lexicon in enumerate(lexicons):
            in_fold = folds.to_numpy() == fold
            features[in_fold] = extract_text_features(texts.filter(in_fold), lexicon)
        return list_array(features.ravel(), len(FEATURES) * np.arange(len(texts) + 1))

    return compute_features("text", "fold").alias("features")
