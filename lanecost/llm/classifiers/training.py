"""Shared classifier training utilities: bounded sampling, feature hashing and the optimizer."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from lanecost.llm.columns import to_utf8_bytes
from lanecost.llm.execution import map_batches, use_small_batches
from lanecost.llm.words import hash_all

_DOCUMENTS_PER_STEP = 500
_STEPS = 400
_RATE = 0.3
_MOMENTUM = 0.9
_MEMORY = 0.99
# Adam's epsilon. Damps gradients smaller than that of one fully misclassified document, limiting rare feature updates.
_DAMPING = 1.0


class SampleLimits(NamedTuple):
    """Size limits for the training sample.

    Labelled documents are read in full, in a deterministic pseudorandom order, until either limit is reached.
    """

    documents: int = 10_000
    text_bytes: int = 48 << 20


class TrainingBatch(NamedTuple):
    """The texts and labels for one gradient step."""

    texts: pa.Array
    labels: np.ndarray


def is_held_out(id_column: str, num_folds: int = 5) -> Column:
    """Return whether a document is in the held-out test fold, or false if its id is null."""
    return coalesce(
        crc32(col(id_column).cast("string").cast("binary")) % num_folds == 0, lit(False)
    )


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    fit: Callable[[list[TrainingBatch]], np.ndarray],
    limits: SampleLimits,
) -> np.ndarray:
    """Run ``fit`` on the training sample in a single task and collect the fitted parameters.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``. Null ids and
    labels are dropped. Each id is deduplicated to its maximum label and text, so duplicate ids
    cannot inflate the sample.
    """
    use_small_batches(documents.sparkSession)
    deduped_labels_df = (
        labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sort_keys = xxhash64("doc_id"), "doc_id"
    sampled_labels_df = (
        deduped_labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(limits.documents)
    )
    joined_df = documents.select("doc_id", to_utf8_bytes("text").alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = joined_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"parameter": fit(_build_training_batches(batches, limits))}
        )

    sorted_df = sample_df.repartition(1).sortWithinPartitions(*sort_keys, "text")
    parameters = (
        map_batches(sorted_df, fit_partition, "parameter double")
        .toArrow()["parameter"]
        .to_numpy()
    )
    return parameters if len(parameters) else fit([])


def hash_features(features: Iterable[str], num_features: int) -> np.ndarray:
    """Hash each feature to an index in a weight vector of length ``num_features``."""
    return (hash_all(map(str.encode, features)) % np.uint64(num_features)).astype(
        np.int32
    )


def minimize_adam(
    grad_fn: Callable[[np.ndarray, int], np.ndarray],
    initial_params: np.ndarray,
    lowest: np.ndarray,
) -> np.ndarray:
    """Minimize an objective with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly to zero, and parameters are clipped to the lower bounds in ``lowest``.
    """
    parameters = initial_params.copy()
    first_moment = np.zeros(len(initial_params))
    second_moment = np.zeros(len(initial_params))
    for step in range(_STEPS):
        grad = grad_fn(parameters, step)
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _MEMORY) * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _MEMORY ** (step + 1))) + _DAMPING
        step_size = _RATE * (1 - step / _STEPS) / (1 - _MOMENTUM ** (step + 1))
        parameters = np.maximum(parameters - step_size * first_moment / scale, lowest)
    return parameters


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _build_training_batches(
    batches: Iterator[pa.RecordBatch], limits: SampleLimits
) -> list[TrainingBatch]:
    """Deduplicate the sample by text and split it into mini-batches, subject to ``limits``.

    Deduplication prevents a frequently repeated text from biasing all its words toward its label.
    """
    labels, total_bytes = {}, 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        if (
            row["text"] not in labels
            and total_bytes < limits.text_bytes
            and len(labels) < limits.documents
        ):
            labels[row["text"]] = row["label"]
            total_bytes += len(row["text"])
    texts = list(labels)
    num_batches = -(-len(labels) // _DOCUMENTS_PER_STEP)
    chunks = (texts[batch_index::num_batches] for batch_index in range(num_batches))
    return [
        TrainingBatch(
            pa.array(chunk, pa.binary()), np.array([labels[text] for text in chunk])
        )
        for chunk in chunks
    ]
