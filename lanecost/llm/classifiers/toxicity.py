"""Toxicity classification using multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence, and the document score is their noisy-OR: one minus the
probability that all are non-toxic (Viola, Platt and Zhang, 2005). The model learns to identify toxic
sentences from document-level labels alone. Weights are non-negative, so padding a toxic sentence
with benign words cannot mask it.

Small probabilities would accumulate over thousands of non-toxic sentences and flag any long document.
To prevent this, the prior odds of ``_USUAL_SENTENCES`` sentences are spread over all sentences of a longer text.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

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
from lanecost.llm.words import WHITE_SPACE, is_any_of, split_words

_NUM_FEATURES = 1 << 20
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_SENTENCE_ENDS = b".!?\n"
_OTHER_PUNCTUATION = "«»‹›“”„‘’‚¿¡…–—。、"
_STEM_LENGTHS = (4, 5, 7)
_INITIAL_BIAS = -7.0
_SPARSITY = 1.0
_USUAL_SENTENCES = 256


class ToxicityModel(NamedTuple):
    """Logistic model parameters. A sentence's log odds are the bias plus the weights of its words and stems."""

    weights: np.ndarray
    bias: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train a toxicity model on document ``text`` and 0/1 ``labels``, joined on ``doc_id``.

    The training sample is capped by ``limits``. Null ids and labels are dropped, and a document with
    conflicting labels is treated as toxic. With no toxic examples, the model classifies nothing as toxic.
    """
    binary_labels_df = labels.select(
        "doc_id", (col(label_column).cast("int") > 0).cast("int").alias("label")
    )
    parameters = fit_on_sample(documents, binary_labels_df, fit_noisy_or, limits)
    return ToxicityModel(parameters[:-1].astype(np.float32), float(parameters[-1]))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace ``score``, ``predicted`` (1 if ``score >= threshold``) and ``offending``, without a shuffle.

    ``offending`` lists the sentences that meet the threshold, or the highest-scoring sentence if only
    the document score meets it. Each entry has ``start`` and ``end`` UTF-8 byte offsets and a ``score``.
    Each row is scored independently on its full text. Text that is null or has no words scores 0.
    """
    scored_df = _with_assessment(documents, model, text_column, threshold)
    score = col("assessment.score")
    offending = col("assessment.offending")
    return unpack(
        scored_df,
        score=score,
        predicted=(score >= threshold).cast("int"),
        offending=offending,
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return unpack(
        _with_assessment(documents, model, text_column, threshold).filter(
            col("assessment.score") < threshold
        )
    )


class _Sentences:
    """A batch of texts split into sentences. ``features`` has one row per distinct word, indexed by ``codes``."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, _SEPARATORS)
        is_boundary = np.zeros(len(words.codes) + 1, bool)
        is_boundary[words.first_words] = True
        is_boundary[
            np.searchsorted(
                words.starts, np.flatnonzero(is_any_of(words.data, _SENTENCE_ENDS))
            )
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        self.codes = words.codes
        self.first_words = boundaries[:-1]
        self.lengths = np.diff(boundaries)
        self.rows = words.rows[self.first_words]
        self.text_count = len(texts)
        self.starts = words.starts[self.first_words] - words.text_starts[self.rows]
        self.ends = words.ends[boundaries[1:] - 1] - words.text_starts[self.rows]
        self.dilution = np.log(
            np.maximum(1, np.bincount(self.rows) / _USUAL_SENTENCES)
        )[self.rows]

        normalized = [
            word.decode(errors="replace").strip(_OTHER_PUNCTUATION).casefold()
            for word in words.vocabulary
        ]
        stems = (
            [f"{length} {word[:length]}" for word in normalized]
            for length in _STEM_LENGTHS
        )
        self.features = np.column_stack(
            [hash_features(names, _NUM_FEATURES) for names in (normalized, *stems)]
        )

    def log_odds(self, weights: np.ndarray, bias: float) -> np.ndarray:
        word_weights = weights[self.features].sum(axis=1, dtype=float)[self.codes]
        return bias - self.dilution + np.add.reduceat(word_weights, self.first_words)

    def hazards(self, log_odds: np.ndarray) -> np.ndarray:
        """Return, for each text, the negative log probability that all its sentences are non-toxic."""
        return np.bincount(
            self.rows, np.logaddexp(0, log_odds), self.text_count
        ).astype(float)


def fit_noisy_or(examples: list[TrainingBatch]) -> np.ndarray:
    """Fit a noisy-OR model by L1-regularized maximum likelihood; return the weights followed by the bias.

    One toxic term is enough to explain a document's label, so co-occurring terms would get no weight.
    Each weight is therefore initialized from its feature's association with the label, and a stronger
    association lowers its penalty.
    """
    batches = [(_Sentences(texts), labels) for texts, labels in examples]
    nontoxic_counts, toxic_counts = _document_counts(batches)
    is_candidate = toxic_counts > 0
    if not is_candidate.any():
        return np.append(np.zeros(_NUM_FEATURES), -np.inf)
    # Reindex the candidate features from 1. All other features share index 0, whose weight stays zero.
    index_map = (is_candidate.cumsum() * is_candidate).astype(np.int32)
    num_weights = int(is_candidate.sum()) + 1
    for sentences, _ in batches:
        sentences.features = index_map[sentences.features]
    association = _log_ratio_lower_bound(toxic_counts, nontoxic_counts)[is_candidate]
    penalty = _SPARSITY * np.exp(-2 * association)

    def compute_gradient(parameters: np.ndarray, step: int) -> np.ndarray:
        sentences, labels = batches[step % len(batches)]
        log_odds = sentences.log_odds(parameters[:-1], parameters[-1])
        hazard_grad = np.where(
            labels > 0, -1 / np.expm1(sentences.hazards(log_odds).clip(1e-12, 50)), 1
        )
        sentence_grad = hazard_grad[sentences.rows] * sigmoid(log_odds)
        word_grad = np.bincount(
            sentences.codes,
            sentence_grad.repeat(sentences.lengths),
            len(sentences.features),
        )
        weight_grad = np.bincount(
            sentences.features.ravel(),
            word_grad.repeat(sentences.features.shape[1]),
            num_weights,
        )
        return np.concatenate([[0], weight_grad[1:] + penalty, [sentence_grad.sum()]])

    initial_params = np.concatenate([[0], association, [_INITIAL_BIAS]])
    model_params = minimize_adam(
        compute_gradient,
        initial_params,
        lowest=np.append(np.zeros(num_weights), -np.inf),
    )
    return np.append(model_params[index_map], model_params[-1])


def _document_counts(batches: list[tuple[_Sentences, np.ndarray]]) -> np.ndarray:
    """Return the document frequency of each feature, by label."""
    counts = np.zeros((2, _NUM_FEATURES), np.int32)
    for sentences, labels in batches:
        rows = sentences.rows.repeat(sentences.lengths)
        for features in sentences.features.T:
            cells = np.sort(rows * _NUM_FEATURES + features[sentences.codes])
            row_indices, feature_indices = np.divmod(
                cells[np.diff(cells, prepend=-1) > 0], _NUM_FEATURES
            )
            np.add.at(counts, (labels[row_indices], feature_indices), 1)
    return counts


def _log_ratio_lower_bound(
    toxic_counts: np.ndarray, nontoxic_counts: np.ndarray
) -> np.ndarray:
    """Return each feature's log ratio of toxic to non-toxic frequency, minus two standard errors, clipped at zero."""
    smoothed_toxic = toxic_counts + 0.5
    smoothed_nontoxic = nontoxic_counts + 0.5
    log_ratio = np.log(
        smoothed_toxic
        / smoothed_nontoxic
        * (nontoxic_counts.sum() + 1)
        / (toxic_counts.sum() + 1)
    )
    return np.maximum(
        0, log_ratio - 2 * np.sqrt(1 / smoothed_toxic + 1 / smoothed_nontoxic)
    )


def score_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    """Return the ``score`` and ``offending`` sentences for each text in a batch."""
    sentences = _Sentences(texts)
    log_odds = sentences.log_odds(*model)
    doc_scores = -np.expm1(-sentences.hazards(log_odds))
    sentence_scores = sigmoid(log_odds)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, sentences.rows, sentence_scores)
    flagged = (doc_scores >= threshold)[sentences.rows] & (
        sentence_scores >= np.minimum(max_scores, threshold)[sentences.rows]
    )
    spans = [
        *(
            bound[flagged].astype(np.int32)
            for bound in (sentences.starts, sentences.ends)
        ),
        sentence_scores[flagged],
    ]
    offsets = np.searchsorted(
        sentences.rows[flagged], np.arange(len(texts) + 1)
    ).astype(np.int32)
    offending = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(spans, ["start", "end", "score"])
    )
    return pa.StructArray.from_arrays([doc_scores, offending], ["score", "offending"])


def _with_assessment(
    documents: DataFrame, model: ToxicityModel, text_column: str, threshold: float
) -> DataFrame:
    use_small_batches(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @batch_udf(
        "score double, offending array<struct<start: int, end: int, score: double>>"
    )
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            score_texts(texts, ToxicityModel(*broadcast_model.value), threshold)
            for texts in batches
        )

    return pack(
        documents, score_batches(to_utf8_bytes(text_column)).alias("assessment")
    )
