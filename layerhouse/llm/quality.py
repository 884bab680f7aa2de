"""Document quality by logistic regression on hashed word n-grams, trained with FTRL-proximal updates.

A document's features are its words, pairs of neighbouring words, and the
same for the words' forms (capitals, length and trailing marks, and whether a
word repeats the one before), all hashed into a fixed number of weights and
weighted by their share of the document. A score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.llm.samples import fitted_by_shard, held_out, training_sample
from layerhouse.llm.textbytes import SMALL_SLICE, U64, TextSlice, mixed, text_slices, words_of

WEIGHTS = 1 << 20
SCALE = 8.0
_SHIFT = U64(64 - 20)
_MARKS = np.array([b if b < 128 and not chr(b).isalnum() else 1 for b in range(256)], np.int64)
_CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))


def features_of(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature of every word, word pair, form and pair of forms, a row for each kind, and word bounds per text."""
    words = words_of(texts)
    n = len(words.hashes)
    if not n:
        return np.zeros((4, 0), np.int64), words.bounds
    last, length = words.ends - 1, words.ends - words.starts
    capitals = np.concatenate([[0], np.cumsum(_CAPITALS[texts.data])])
    shout = (capitals[words.ends] - capitals[words.starts]) * 2 > length
    repeat = np.zeros(n, bool)
    repeat[1:] = words.hashes[1:] == words.hashes[:-1]
    inner = np.where(length > 1, _MARKS[texts.data[np.maximum(last - 1, 0)]], 0)
    form = (((_MARKS[texts.data[last]] * 128 + inner) * 4 + shout * 2 + repeat) * 8 + np.minimum(length // 4, 7)).astype(U64)
    opens = np.zeros(n, bool)
    opens[words.bounds[:-1][words.bounds[:-1] < n]] = True
    before = np.where(opens, U64(0), np.concatenate([[U64(0)], words.hashes[:-1]]))
    form_before = np.where(opens, U64(1), np.concatenate([[U64(0)], form[:-1]]))
    kinds = [words.hashes, words.hashes + before * U64(3), form + U64(1 << 40), form * U64(1 << 20) + form_before + U64(1 << 41)]
    return np.stack([(mixed(k) >> _SHIFT).astype(np.int64) for k in kinds]), words.bounds


def scores_of(texts: TextSlice, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is of good quality; the last weight is the intercept."""
    features, bounds = features_of(texts)
    running = np.concatenate([[0.0], np.cumsum(weights[features].sum(axis=0, dtype=np.float64))])
    return 1 / (1 + np.exp(-weights[-1] - SCALE * np.diff(running[bounds]) / np.maximum(np.diff(bounds), 1)))


def _fit(passes: int, rate: float = 0.3, l1: float = 1e-4, l2: float = 1e-3):
    """FTRL-proximal over one shard of (text, label), whose weights are yielded as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for texts in text_slices(batch.column(0), SMALL_SLICE):
                features, bounds = features_of(texts)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    at, count = np.unique(features[:, a:b], return_counts=True)
                    rows.append((np.append(at, WEIGHTS), np.append(SCALE * count / max(b - a, 1), 1.0), labels[texts.first + i]))
        z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

        def weights(at):
            pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
            return -pull / ((1 + np.sqrt(n[at])) / rate + l2)

        order = np.random.Generator(np.random.PCG64(0))
        for _ in range(passes):
            for k in order.permutation(len(rows)):
                at, value, label = rows[k]
                w = weights(at)
                slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
                z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate * w
                n[at] += slope**2
        yield pa.RecordBatch.from_arrays([pa.array([weights(np.arange(WEIGHTS + 1)).astype(np.float32).tobytes()], pa.binary())], names=["weights"])
    return run


def fit_quality(sample: DataFrame, shards: int = 4, passes: int = 3) -> np.ndarray:
    """Weights fitted on a bounded sample of (text, label, draw): the mean of ``shards`` independent fits.

    Only the weights, whose number is fixed, reach the driver. Without
    labelled rows all weights are 0 and every score is one half.
    """
    fitted = fitted_by_shard(sample, shards, _fit(passes), "weights")
    return np.mean([np.frombuffer(weights, np.float32) for weights in fitted] or [np.zeros(WEIGHTS + 1, np.float32)], axis=0)


def quality_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score every whole text: the columns of ``docs`` and ``score``, the probability of good quality.

    NULL, empty and blank texts have no features and score by the intercept.
    A column ``score`` that ``docs`` already has is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(at), SMALL_SLICE):
                scores = scores_of(texts, model.value)
                yield pa.RecordBatch.from_arrays([*batch.slice(texts.first, len(scores)).columns, pa.array(scores)], names=[*batch.schema.names, "score"])
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def classify_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> DataFrame:
    """Fit on labelled documents and score all: doc_id, held_out, score, predicted (1 from a score of 0.5).

    At most ``sample_rows`` labelled documents that are not held out are
    learned from. One row is returned per input row, also without a doc_id.
    """
    weights = fit_quality(training_sample(docs, labels, "quality", sample_rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return quality_scores(texts, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
