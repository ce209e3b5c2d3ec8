"""Dense text features for toxicity classification, and the lexicon that most of them use.

The lexicon is learned from labelled documents, so it adapts to their languages. It contains whole words
as well as stems, which match inflected forms not seen in training. A term's weight is the probability
that it is specific to toxic documents, rather than occurring in them by chance.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, zeroifnull

from sojourn.llm.arrays import (
    TextArray,
    build_byte_lookup,
    find_words,
    flatten_bytes,
    hash_spans,
    list_sums,
    mix64,
    sizes_to_offsets,
    iter_text_slices,
)
from sojourn.llm.boosting import sigmoid
from sojourn.scratch import staged

# Maximum word prefix length, in bytes, for each term type.
TERM_BYTES = {"word": 2**31, "long_stem": 6, "stem": 5, "short_stem": 4}

# Second-person pronouns in English, German, French and Spanish, and the maximum distance in words at which they count.
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur du dich dir dein deine tu te toi ton ta tes vous tú usted ustedes"
NEARBY_WORDS = 4

# Leetspeak characters used to evade filters, and the letters they replace.
DISGUISES, DISGUISED = b"013457@$", b"oieastas"

# Prior odds that a term is toxic, and how exclusive such a term is assumed to be to toxic documents.
PRIOR_ODDS = 1 / 1_000
EXCLUSIVENESS = 0.9
LEAST_WEIGHT, SURE_WEIGHT = 0.2, 0.999

# Maximum number of IDs or terms (16 bytes each) to broadcast to executors. Exceeding it raises an error.
BROADCAST_ROWS = 2_000_000

FEATURES = (
    *[
        f"{kind}_{name}"
        for kind in (*TERM_BYTES, "any")
        for name in ("density", "sure_density", "sure_count")
    ],
    *(
        "second_person_rate",
        "second_person_proximity",
        "capital_rate",
        "punctuation_rate",
    ),
    *(
        "exclamation_rate",
        "disguise_rate",
        "disguised_term_rate",
        "stretch_rate",
        "log_words",
    ),
)

_LETTERS = build_byte_lookup([*ascii_lowercase.encode(), *range(0x80, 0x100)])
_IS_WORD_BYTE = _LETTERS | build_byte_lookup(digits.encode() + DISGUISES)
_DEOBFUSCATION_TABLE = np.frombuffer(bytes.maketrans(DISGUISES, DISGUISED), np.uint8)


@dataclass(frozen=True)
class Words:
    """The lowercased, deobfuscated words in a batch of texts.

    Attributes:
        terms: hash matrix with one row per term type in ``TERM_BYTES`` and one column per word.
        offsets: offsets delimiting each text's words.
        is_disguised: whether each word mixes letters with leetspeak characters.
    """

    terms: np.ndarray
    offsets: np.ndarray
    is_disguised: np.ndarray

    @classmethod
    def of(cls, texts: TextArray) -> "Words":
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        in_word = _IS_WORD_BYTE.take(data)
        # Unicode general punctuation, such as curly quotes and dashes, is three bytes starting with E2 80.
        punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
        in_word[punctuation_starts[:, None] + np.arange(3)] = False
        # Treat runs of three or more symbols as decoration rather than obfuscation.
        is_symbol = (data == ord("$")) | (data == ord("@"))
        run_starts = np.flatnonzero(is_symbol[:-2] & is_symbol[1:-1] & is_symbol[2:])
        in_word[run_starts[:, None] + np.arange(3)] = False

        starts, sizes, word_offsets = find_words(in_word, offsets)
        deobfuscated = _DEOBFUSCATION_TABLE.take(data)
        terms = [
            hash_spans(deobfuscated, starts, np.minimum(sizes, max_bytes))
            + np.uint64(kind)
            for kind, max_bytes in enumerate(TERM_BYTES.values())
        ]
        is_leet = (deobfuscated != data) & in_word
        is_letter = _LETTERS.take(data) & in_word
        transitions = np.flatnonzero(
            is_leet[1:] & is_letter[:-1] | is_letter[1:] & is_leet[:-1]
        )
        is_obfuscated = np.searchsorted(
            transitions, starts + sizes - 1
        ) > np.searchsorted(transitions, starts)
        return cls(np.array(terms).view(np.int64), word_offsets, is_obfuscated)


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes and their weights, which range from 0 to 1."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, weights: np.ndarray, known_words: Iterable[str] = ()
    ) -> "Lexicon":
        """Build a lexicon from terms weighted at least ``LEAST_WEIGHT``, plus ``known_words`` with weight 1."""
        known_terms = Words.of(pa.array(list(known_words), pa.string())).terms[0]
        is_informative = weights >= LEAST_WEIGHT
        terms, first_indices = np.unique(
            np.append(known_terms, terms[is_informative]), return_index=True
        )
        return cls(
            terms,
            np.append(np.ones(len(known_terms)), weights[is_informative])[
                first_indices
            ],
        )

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Look up the weight of each term, defaulting to 0 for terms not in the lexicon."""
        indices = pc.index_in(terms, pa.array(self.terms)).fill_null(len(self.terms))
        return np.append(self.weights, 0.0)[indices.to_numpy()]


def extract_text_features(texts: TextArray, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, computed over the full text. Null and empty texts produce zeros."""
    pronouns = Words.of(pa.array([SECOND_PERSON_PRONOUNS])).terms[0]
    feature_chunks = [
        _extract_features(chunk, lexicon, pronouns) for chunk in iter_text_slices(texts)
    ]
    return np.vstack([np.zeros((0, len(FEATURES))), *feature_chunks])


def learn_lexicons(
    examples: DataFrame, n_folds: int, known_words: Iterable[str] = ()
) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each ``fold`` of ``examples``, followed by one learned from all examples.

    To avoid target leakage, training features must come from a lexicon that hasn't seen their text.
    Otherwise they would look far more predictive than they are on unseen text.

    Raises:
        ValueError: if there are too many informative terms to broadcast. The lexicon is never truncated.
    """
    groups = [(fold, label) for fold in range(n_folds) for label in (0, 1)]
    count_columns = [
        f"{'toxic' if label else 'clean'}_{fold}" for fold, label in groups
    ]

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"], 4 * 1024 * 1024):
                chunk = batch[offset : (offset := offset + len(texts))]
                terms, counts = _count_terms(
                    texts,
                    2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy(),
                    n_folds,
                )
                yield pa.record_batch([terms, *counts], ["term", *count_columns])

    schema = ", ".join(f"{name} long" for name in ["term", *count_columns])
    counts = examples.select("text", "fold", "label").mapInArrow(
        count_partition_terms, schema
    )
    totals = np.array(
        counts.agg(*[zeroifnull(F.sum(name)) for name in count_columns]).first()
    )
    base_rate = (totals[1::2].sum() + 1) / (totals.sum() + 2)
    toxic_term_rate = base_rate + EXCLUSIVENESS * (1 - base_rate)
    log_likelihood_ratios = math.log((1 - toxic_term_rate) / (1 - base_rate)), math.log(
        toxic_term_rate / base_rate
    )

    def build_log_odds_sql(holdout_fold: int) -> str:
        summands = [
            f"sum({name}) * {log_likelihood_ratios[label]}D"
            for name, (fold, label) in zip(count_columns, groups)
            if fold != holdout_fold
        ]
        return (
            f"{math.log(PRIOR_ODDS)}D + {' + '.join(summands)} AS odds_{holdout_fold}"
        )

    scored_terms = counts.groupBy("term").agg(
        *[expr(build_log_odds_sql(fold)) for fold in range(n_folds + 1)]
    )
    max_log_odds = greatest(*scored_terms.columns[1:])
    with staged(
        scored_terms.filter(max_log_odds >= math.log(LEAST_WEIGHT / (1 - LEAST_WEIGHT)))
    ) as informative_terms:
        if (n_terms := informative_terms.count()) > BROADCAST_ROWS:
            raise ValueError(
                f"The lexicon would have {n_terms} terms, over {BROADCAST_ROWS}. Learn from fewer examples."
            )
        terms, *log_odds = (
            column.to_numpy() for column in informative_terms.toArrow().columns
        )
    return [Lexicon.of(terms, sigmoid(values), known_words) for values in log_odds]


def _count_terms(
    texts: TextArray, group_ids: np.ndarray, n_folds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms and a row of counts per (fold, label) group. Each word counts once per text."""
    words = Words.of(texts)
    text_indices = np.arange(len(texts)).repeat(np.diff(words.offsets))
    first_indices = np.unique(
        words.terms[0].view(np.uint64) + mix64(text_indices.view(np.uint64)),
        return_index=True,
    )[1]
    terms, term_indices = np.unique(words.terms[:, first_indices], return_inverse=True)
    bins = group_ids[text_indices[first_indices]] * len(terms) + term_indices.reshape(
        len(TERM_BYTES), -1
    )
    return terms, np.bincount(bins.ravel(), minlength=2 * n_folds * len(terms)).reshape(
        2 * n_folds, -1
    )


def _extract_features(
    texts: TextArray, lexicon: Lexicon, pronouns: np.ndarray
) -> np.ndarray:
    words, (data, offsets) = Words.of(texts), flatten_bytes(texts)
    n_words = np.diff(words.offsets)
    text_indices = np.arange(len(texts)).repeat(n_words)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(values)
        return np.bincount(
            text_indices[nonzero], values[nonzero], len(texts)
        ) / np.maximum(n_words, 1)

    def average_over_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.maximum(
            np.diff(offsets), 1
        )

    weights = [lexicon.weigh(terms) for terms in words.terms]
    max_weights = np.maximum.reduce(weights)
    columns = []
    for weight in (*weights, max_weights):
        is_confident = weight >= SURE_WEIGHT
        columns += [
            average_over_words(weight),
            average_over_words(is_confident),
            list_sums(is_confident, words.offsets),
        ]

    is_pronoun = np.isin(words.terms[0], pronouns)
    matches = np.flatnonzero(max_weights)
    pronouns_before = sizes_to_offsets(is_pronoun)
    window_start = np.maximum(
        matches - NEARBY_WORDS, words.offsets[text_indices[matches]]
    )
    window_end = np.minimum(
        matches + NEARBY_WORDS + 1, words.offsets[text_indices[matches] + 1]
    )
    proximity_weights = np.zeros(len(text_indices))
    proximity_weights[matches] = max_weights[matches] * (
        pronouns_before[window_end] > pronouns_before[window_start]
    )

    is_repeat = np.append(data == np.roll(data, 1), False)
    is_repeat[offsets] = False
    is_elongated = (
        is_repeat[:-1]
        & is_repeat[1:]
        & build_byte_lookup((ascii_lowercase + ascii_uppercase).encode()).take(data)
    )
    return np.column_stack(
        [
            *columns,
            average_over_words(is_pronoun),
            average_over_words(proximity_weights),
            average_over_bytes(build_byte_lookup(ascii_uppercase.encode()).take(data)),
            average_over_bytes(build_byte_lookup(punctuation.encode()).take(data)),
            average_over_bytes((data == ord("!")) | (data == ord("?"))),
            average_over_words(words.is_disguised),
            average_over_words(max_weights * words.is_disguised),
            average_over_bytes(is_elongated),
            np.log1p(n_words),
        ]
    )
