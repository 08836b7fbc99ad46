"""Document quality scoring using ordinal regression on graded ratings (McCullagh, 1980).

A single weight vector over hashed text features gives each document a latent score (``merit``). Ordered
thresholds map that score to grades: the probability of a given grade or higher is ``sigmoid(score - threshold)``.
"""

import re
import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from lanecost.llm.classifiers.training import (
    TrainingBatch,
    SampleLimits,
    minimize_adam,
    fit_on_sample,
    hash_features,
    sigmoid,
)
from lanecost.llm.columns import pack, unpack, to_utf8_bytes
from lanecost.llm.execution import batch_udf, use_small_batches
from lanecost.llm.words import split_words

_NUM_FEATURES = 1 << 16
_SHRINKAGE = 0.01
_CHARACTER_CLASSES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)


class QualityModel(NamedTuple):
    """Ordinal regression parameters. ``thresholds[g - 1]`` is the latent score at which ``P(grade >= g)`` is 0.5."""

    weights: np.ndarray
    thresholds: np.ndarray


def train_quality(
    documents: DataFrame,
    ratings: DataFrame,
    grades: int,
    *,
    grade_column: str = "grade",
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train a quality model on document ``text`` and ``ratings`` from 0 to ``grades - 1``, joined on ``doc_id``.

    The training sample is capped by ``limits``. Null ids and null or out-of-range grades are dropped.
    If a document has multiple grades, the highest is used. With no ratings, the model assigns every
    document the middle grade.
    """
    if grades < 2:
        raise ValueError("There must be two grades or more.")
    labels_df = ratings.select("doc_id", col(grade_column).cast("int").alias("label"))
    labels_df = labels_df.filter(col("label").between(0, grades - 1))
    parameters = fit_on_sample(
        documents, labels_df, partial(fit_cumulative_link, grades=grades), limits
    )
    return QualityModel(parameters[:_NUM_FEATURES], parameters[_NUM_FEATURES:])


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

    Each row is scored independently on its full text, without a shuffle. Null text is treated as empty.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}.")
    use_small_batches(documents.sparkSession)
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)

    @batch_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(TextFeatures(texts).merits(broadcast_weights.value))
            for texts in batches
        )

    tail_probs = [
        1 / (1 + exp(float(threshold) - col("merit"))) for threshold in model.thresholds
    ]
    scored_df = pack(
        documents, score_batches(to_utf8_bytes(text_column)).alias("merit")
    )
    return unpack(
        scored_df,
        expected_grade=sum(tail_probs[1:], tail_probs[0]),
        tail_probability=tail_probs[min_grade - 1],
    )


class TextFeatures:
    """A sparse feature matrix for a batch of texts.

    Words and word shapes, such as ``Aa,`` or ``9%``, are weighted by the square root of their relative
    frequency. Shape features also encode whether a word repeats the previous one. Text length and
    lexical diversity each add one bucketed feature.
    """

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        self._count = len(texts)
        rows = words.rows
        lengths = np.diff(words.first_words)
        decoded_words = [word.decode(errors="replace") for word in words.vocabulary]
        is_repeat = np.append(
            False, (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])
        )[: len(rows)]

        def encode_frequencies(
            indices: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            cells, counts = np.unique(
                rows * _NUM_FEATURES + indices, return_counts=True
            )
            return (
                cells // _NUM_FEATURES,
                cells % _NUM_FEATURES,
                np.sqrt(counts / lengths[cells // _NUM_FEATURES]),
            )

        def bucketize(
            name: str, values: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            indices = hash_features(
                (f"{name} {bucket}" for bucket in values.astype(int).tolist()),
                _NUM_FEATURES,
            )
            return np.arange(self._count), indices, np.ones(self._count)

        word_features = encode_frequencies(
            hash_features(map(str.casefold, decoded_words), _NUM_FEATURES)[words.codes]
        )
        shape_features = encode_frequencies(
            (_shape_slots(words.vocabulary)[words.codes] + is_repeat) % _NUM_FEATURES
        )
        diversity = np.bincount(word_features[0], minlength=self._count) / np.maximum(
            lengths, 1
        )
        groups = (
            word_features,
            shape_features,
            bucketize("length", 2 * np.log2(lengths + 1)),
            bucketize("variety", 10 * diversity),
        )
        self._rows, self._slots, self._values = (
            np.concatenate(column, dtype=dtype, casting="unsafe")
            for column, dtype in zip(zip(*groups), (np.int32, np.int32, np.float32))
        )

    def merits(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's latent score by multiplying the feature matrix by ``weights``."""
        return np.bincount(self._rows, weights[self._slots] * self._values, self._count)

    def by_weight(self, score_grad: np.ndarray) -> np.ndarray:
        """Return the weight gradient by multiplying the transposed feature matrix by the per-text score gradient."""
        return np.bincount(
            self._slots, score_grad[self._rows] * self._values, _NUM_FEATURES
        )


def fit_cumulative_link(examples: list[TrainingBatch], grades: int) -> np.ndarray:
    """Fit a cumulative link model by L2-regularized maximum likelihood; return the weights followed by the thresholds.

    Thresholds are parameterized as the first threshold plus positive increments, which keeps them ordered.
    """
    batches = [(TextFeatures(texts), labels) for texts, labels in examples]

    def compute_gradient(parameters: np.ndarray, step: int) -> np.ndarray:
        features, labels = batches[step % len(batches)]
        thresholds = np.concatenate(
            [[-np.inf], parameters[_NUM_FEATURES:].cumsum(), [np.inf]]
        )
        scores = features.merits(parameters[:_NUM_FEATURES])
        prob_below = sigmoid(thresholds[labels] - scores)
        prob_above = sigmoid(scores - thresholds[labels + 1])
        gap_term = 1 / np.expm1(np.diff(thresholds))[labels]
        threshold_grad = np.bincount(labels, prob_below + gap_term, grades + 1)
        threshold_grad -= np.bincount(labels + 1, prob_above + gap_term, grades + 1)
        weight_grad = (
            features.by_weight(prob_above - prob_below)
            + _SHRINKAGE / len(batches) * parameters[:_NUM_FEATURES]
        )
        return np.concatenate([weight_grad, threshold_grad[-2:0:-1].cumsum()[::-1]])

    model_params = np.concatenate(
        [np.zeros(_NUM_FEATURES), [1 - grades / 2], np.ones(grades - 2)]
    )
    if batches:
        lower_bounds = np.concatenate(
            [np.full(_NUM_FEATURES + 1, -np.inf), np.full(grades - 2, 1e-3)]
        )
        model_params = minimize_adam(compute_gradient, model_params, lower_bounds)
    return np.concatenate(
        [model_params[:_NUM_FEATURES], model_params[_NUM_FEATURES:].cumsum()]
    )


def _shape_slots(vocabulary: np.ndarray) -> np.ndarray:
    """Return the feature index of each word's shape.

    Uppercase letters map to ``A``, digits to ``9``, and lowercase letters and non-ASCII bytes to ``a``.
    Runs of the same class collapse to one character.
    """
    patterns = pa.array(
        [word.translate(_CHARACTER_CLASSES) for word in vocabulary], pa.binary()
    ).dictionary_encode()
    shapes = (
        re.sub(r"([Aa9])\1+", r"\1", pattern.decode())
        for pattern in patterns.dictionary.to_pylist()
    )
    return hash_features((f"shape {shape}" for shape in shapes), _NUM_FEATURES)[
        patterns.indices.to_numpy()
    ]
