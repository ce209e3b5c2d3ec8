"""Tests for toxicity scoring on held-out documents. The insults are nonsense words made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sojourn.llm import queries, toxicity_features
from sojourn.llm.boosting import BoostedTrees, Calibration
from sojourn.llm.tables import read_table
from sojourn.llm.toxicity import ToxicityModel
from sojourn.llm.toxicity_features import FEATURES, Lexicon, extract_text_features
from tests.builders import make_arrow_table, table
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows, collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(rng, insults=("zorbling", "zorbled", "snarfit")):
    return " ".join(f"{prose(rng, 20)} {rng.choice(insults)}" for _ in range(3))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_toxic_text(rng) if doc_id % 5 == 0 else prose(rng, 63))
        for doc_id in range(400)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows),
        (1, None),
        (None, 1),
        (999, 1),
        (5, 1),
    ]
    return ToxicityModel.fit(
        documents(spark, [*rows, *rows[:9], (None, None)]),
        table(spark, LABEL_SCHEMA, labels),
    )


def test_held_out_precision_recall_and_brier_score(spark, larger_plant):
    scores_df = queries.toxicity_scores(spark, larger_plant).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, larger_plant, "labels"), "doc_id")
    score, predicted, toxic, quality = np.array(
        collect_rows(labelled_df.select("score", "predicted", "toxic", "quality"))
    ).T
    assert ((score >= 0) & (score <= 1) & (predicted == (score >= 0.7))).all()
    assert toxic[predicted == 1].mean() >= 0.95
    # Some low-quality texts are labelled toxic but contain no insult, which lowers overall recall.
    assert (
        predicted[toxic == 1].mean() >= 0.9
        and predicted[(toxic == 1) & (quality == 1)].mean() >= 0.95
    )
    assert ((score - toxic) ** 2).mean() < 0.01


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    rng = random.Random(3)
    texts = {
        doc_id: generate_toxic_text(rng) if doc_id % 4 == 0 else prose(rng, 63)
        for doc_id in range(-5, 300)
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in texts}

    def compute_scores(flipped):
        folder = tmp_path / str(flipped)
        folder.mkdir()
        docs = [
            (doc_id, text, *[str(doc_id % 4 * flipped)] * 2)
            for doc_id, text in texts.items()
        ]
        labels = [
            (doc_id, int((doc_id % 4 == 0) != (flipped and held_out[doc_id])))
            for doc_id in texts
        ]
        schema = "doc_id bigint, text string, lang string, source string"
        pq.write_table(make_arrow_table(schema, docs), folder / "documents.parquet")
        pq.write_table(
            make_arrow_table(LABEL_SCHEMA, labels), folder / "labels.parquet"
        )
        return queries.toxicity_scores(spark, str(folder))

    baseline_df = compute_scores(flipped=False)
    assert_rows(
        baseline_df.drop("score"),
        [(doc_id, held_out[doc_id], int(doc_id % 4 == 0)) for doc_id in texts],
    )
    assert_rows(compute_scores(flipped=True), collect_rows(baseline_df))


def test_oversized_lexicon_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(toxicity_features, "BROADCAST_ROWS", 3)
    rng = random.Random(4)
    rows = [
        (doc_id, generate_toxic_text(rng) if doc_id % 5 == 0 else prose(rng, 63))
        for doc_id in range(100)
    ]
    with pytest.raises(ValueError, match="fewer examples"):
        ToxicityModel.fit(
            documents(spark, rows),
            table(spark, LABEL_SCHEMA, [(i, int(i % 5 == 0)) for i, _ in rows]),
        )


def test_flags_variants_and_obfuscated_insults_but_not_edge_case_rows(spark, model):
    rng = random.Random(1)
    toxic = [
        (doc_id, generate_toxic_text(rng, [word]))
        for doc_id, word in enumerate(["zorbled", "ZORBLING!", "$n4rf1t"])
    ]
    clean = [
        (None, prose(rng, 63)),
        (7, prose(rng, 100_000)),
        *((9, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = documents(spark, toxic + clean)
    assert_rows(
        model.score(docs_df).drop("score"),
        [(row[0], int(row in toxic)) for row in toxic + clean],
    )
    assert_rows(
        model.drop_toxic(docs_df), [(*row, *CONFLICTING_COLUMNS) for row in clean]
    )
    assert_rows(model.score(documents(spark, [])), [])


def test_lexicon_contains_insults_and_their_stems(model):
    features = extract_text_features(
        pa.array(["zorbling", "zorbings", "bacodi"]), model.lexicon
    )
    columns = [FEATURES.index(f"{kind}_sure_count") for kind in ("word", "short_stem")]
    assert features[:, columns].tolist() == [[1, 1], [0, 1], [0, 0]]


def test_json_round_trip_preserves_scores(spark, model):
    docs_df = documents(
        spark, [(1, generate_toxic_text(random.Random(2))), (2, "plain")]
    )
    assert_rows(
        ToxicityModel.from_json(model.to_json()).score(docs_df),
        collect_rows(model.score(docs_df)),
    )


def test_model_fitted_without_labels_scores_zero(spark):
    docs_df = documents(spark, [(1, "zorbling"), (2, None)])
    assert_rows(
        ToxicityModel.fit(docs_df, table(spark, LABEL_SCHEMA, [])).score(docs_df),
        [(1, 0.0, 0), (2, 0.0, 0)],
    )


def test_boosted_trees_learn_xor_interaction():
    features = np.random.default_rng(0).random((4_000, 5))
    labels = (features[:, 1] > 0.3) != (features[:, 3] > 0.6)
    trees = BoostedTrees.fit(
        features[:3_000], labels[:3_000], trees=20, depth=3, step=0.3
    )
    assert ((trees.rate(features[3_000:]) > 0.5) == labels[3_000:]).mean() > 0.98


def test_calibration_matches_isotonic_regression():
    rng = np.random.default_rng(1)
    raw_scores = np.sort(rng.random(40))
    labels = rng.random(40) < raw_scores**2
    padded = [0, *labels, 1]
    expected = [
        max(min(np.mean(padded[a:b]) for b in range(i + 1, 43)) for a in range(i + 1))
        for i in range(1, 41)
    ]
    assert Calibration.fit(raw_scores, labels).apply(raw_scores) == pytest.approx(
        expected
    )


def test_features_match_hand_computed_values():
    lexicon = Lexicon.of(np.zeros(0, np.int64), np.zeros(0), ["snarfit"])
    texts = ["YOU “sn4rfit”! Sooo a b c d snarfit", "you", None]
    toxic, clean, empty = (
        dict(zip(FEATURES, row))
        for row in extract_text_features(pa.array(texts), lexicon)
    )
    num_bytes = len(texts[0].encode())
    expected = {
        "word_density": 2 / 8,
        "second_person_rate": 1 / 8,
        "second_person_proximity": 1 / 8,
        "capital_rate": 4 / num_bytes,
        "exclamation_rate": 1 / num_bytes,
        "disguise_rate": 1 / 8,
        "disguised_term_rate": 1 / 8,
        "stretch_rate": 1 / num_bytes,
    }
    assert {name: toxic[name] for name in expected} == pytest.approx(expected)
    assert clean["second_person_proximity"] == 0 and not any(empty.values())
