"""Text quality scores from supervised subword embeddings.

A text is the average of learned vectors of its hashed words and character
n-grams; a softmax layer turns the average into class probabilities.  Both are
trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeingest.llm.arrow_text import bounded_slices
from lakeingest.llm.ngrams import hashed_features

ORDERS = (2, 3, 4)
BITS = 18
SLICE_BYTES = 1 << 20
# Added to a text's number of features when averaging, so that a few rare
# n-grams do not decide about a text of a few words.
SMOOTHING = 50


def _features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return hashed_features(texts, ORDERS, BITS, words=True, across_words=False)


@dataclass(frozen=True)
class QualityModel:
    """``vectors`` has a row per feature slot, ``output`` a column per class (0 and 1), ``bias`` a value per class."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scorer(self):
        """A column function giving each text's probability of class 1; null and empty texts have the bias alone."""
        # With two classes only the difference of the logits counts, and it is
        # linear in the average: each slot's vector folds into one number.
        weight = (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float32)
        bias = float(self.bias[1] - self.bias[0])

        def probabilities(texts: list[str]) -> np.ndarray:
            total, count = np.zeros(len(texts)), np.zeros(len(texts))
            for owner, slots in _features(texts):
                total += np.bincount(owner, weight[slots], len(texts))
                count += np.bincount(owner, minlength=len(texts))
            return 1 / (1 + np.exp(-np.clip(total / (count + SMOOTHING) + bias, -60, 60)))

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batch = pa.record_batch([texts], ["text"])
            parts = [
                probabilities([t or "" for t in part.column(0).to_pylist()])
                for part in bounded_slices([batch], "text", SLICE_BYTES)
            ]
            return pa.array(np.concatenate(parts) if parts else [], pa.float64())

        return score


def _counted_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in bounded_slices(batches, "text", SLICE_BYTES):
        texts = [t or "" for t in part.column(0).to_pylist()]
        pairs = [owner.astype(np.int64) << BITS | slots for owner, slots in _features(texts)]
        keys, counts = np.unique(np.concatenate(pairs or [np.zeros(0, np.int64)]), return_counts=True)
        cuts = np.searchsorted(keys, np.arange(len(texts) + 1) << BITS).astype(np.int32)
        yield pa.record_batch(
            [
                pa.ListArray.from_arrays(cuts, pa.array((keys & ((1 << BITS) - 1)).astype(np.int32))),
                pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int32))),
                part.column(1),
            ],
            ["slots", "counts", "label"],
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 4000,
    size: int = 8,
    epochs: int = 5,
    rate: float = 0.5,
) -> QualityModel:
    """Learn from the texts whose id has a 0 or 1 in ``labels``.

    At most ``max_rows`` labelled rows are used, chosen by the hash of their id,
    so what reaches the driver is bounded: that many rows of distinct features.
    Rows with a null id or label are left out.  Without any labelled text the
    model gives every text 0.5.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (
        texts.join(F.broadcast(chosen), "id")
        .select("text", "label")
        .mapInArrow(_counted_features, "slots array<int>, counts array<int>, label int")
        .toArrow()
    )
    slots, counts = (rows.column(c).combine_chunks() for c in ("slots", "counts"))
    ends = np.concatenate([[0], np.cumsum(slots.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
    return _descend(slots.flatten().to_numpy(), counts.flatten().to_numpy(), ends, rows.column("label").to_numpy(), size, epochs, rate)


def _descend(
    slots: np.ndarray, counts: np.ndarray, ends: np.ndarray, labels: np.ndarray, size: int, epochs: int, rate: float
) -> QualityModel:
    """Stochastic gradient descent on the cross-entropy, one text per step, with a linearly falling rate."""
    draw = np.random.default_rng(0)
    vectors = draw.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(labels), 0
    for _ in range(epochs):
        for i in draw.permutation(len(labels)):
            now = rate * (1 - done / steps)
            done += 1
            own, share = slots[ends[i] : ends[i + 1]], counts[ends[i] : ends[i + 1]].astype(np.float32)
            share /= share.sum() + SMOOTHING
            rows = vectors[own]
            average = share @ rows
            logits = average @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= now * np.outer(average, error)
            bias -= now * error
            # The slots of one text are distinct, so plain assignment adds every step.
            vectors[own] = rows - now * len(own) ** 0.5 * np.outer(share, back)
    return QualityModel(vectors, output, bias)


def quality_scores(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """The probability that each text of ``docs`` is of good quality, as a column."""
    return model.scorer()(docs[text_col])
