"""Toxic passages as maximum-scoring segments of token log-odds.

A word's log-odds compare how often it stands in toxic and in clean
documents, under a Dirichlet prior centred on its stem (its first bytes),
whose own share has a prior centred on the whole sample. Unseen inflections
thus score as their stem does, and seen words as the mean of both. One linear scan finds all maximal segments of
a document; extreme-value statistics fitted on clean documents tell how
often chance gives a clean text of that length a segment as good, and the
evidence of the significant ones adds up to the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.samples import fitted_by_shard, held_out, training_sample
from layerhouse.llm.textbytes import U64, WORD_CODES, TextSlice, mixed, powers, running_sums, text_slices, words_of

WORDS, STEMS = 1 << 20, 1 << 18
STEM_BYTES = 5
PRIOR = 4.0
#: Taken off every word's log-odds, so that segments of ordinary words lose.
DRIFT = 1.5
SIGNIFICANT = 3.0


class ToxicityModel(NamedTuple):
    word_scores: np.ndarray
    stem_scores: np.ndarray
    seen: np.ndarray
    decay: float
    log_k: float
    slope: float
    intercept: float


def hashed_words(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every word and of its stem, word bounds per text, and byte positions of the words."""
    words = words_of(texts)
    sums = running_sums(texts.data, WORD_CODES)
    stem_ends = np.minimum(words.starts + STEM_BYTES, words.ends)
    stems = mixed((sums[stem_ends] - sums[words.starts]) * powers(len(sums))[1][words.starts])
    return (words.hashes >> U64(44)).astype(np.int64), (stems >> U64(46)).astype(np.int64), words.bounds, words.starts, words.ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents holding each word and each stem, clean and toxic apart, for one shard of (text, label)."""
    counts = np.zeros((2, WORDS + STEMS), np.int32)
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for texts in text_slices(batch.column(0)):
            words, stems, bounds, _, _ = hashed_words(texts)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                counts[labels[texts.first + i], np.unique(words[a:b])] += 1
                counts[labels[texts.first + i], WORDS + np.unique(stems[a:b])] += 1
    yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], names=["counts"])


def segments_of(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, start, end) of a row of scores, in one pass over its positive entries."""
    before = np.cumsum(scores) - scores
    found: list[list] = []  # sum before, sum after, start, end, nearest earlier segment with a smaller sum before
    for i in np.flatnonzero(scores > 0).tolist():
        low, high, start = float(before[i]), float(before[i] + scores[i]), i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                found.append([low, high, start, i + 1, j])
                break
            low, start = found[j][0], found[j][2]
            del found[j:]
    return [(high - low, start, end) for low, high, start, end, _ in found]


def _word_scores(model: ToxicityModel, texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words, stems, bounds, starts, ends = hashed_words(texts)
    by_stem = model.stem_scores[stems]
    return np.where(model.seen[words], (model.word_scores[words] + by_stem) / 2, by_stem) - DRIFT, bounds, starts, ends


def _evidence(model: ToxicityModel, texts: TextSlice) -> Iterator[tuple[float, list[dict]]]:
    """Each text's summed evidence and its significant passages, positions in code points."""
    scores, bounds, starts, ends = _word_scores(model, texts)
    for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        passages, total, chance = [], 0.0, model.log_k + np.log(max(b - a, 1))
        for score, start, end in segments_of(scores[a:b]) if b > a else []:
            evidence = model.decay * score - chance
            if evidence >= SIGNIFICANT:
                first = texts.bounds[k]
                at = [int(np.count_nonzero((texts.data[first:p] & 0xC0) != 0x80)) for p in (starts[a + start], ends[a + end - 1])]
                passages.append({"start": at[0], "end": at[1], "evidence": float(evidence)})
                total += evidence
        yield total, passages


def fit_toxicity(sample: DataFrame, shards: int = 4) -> ToxicityModel:
    """Fit on a bounded sample of (text, label, draw): half of it counts words, the other half calibrates.

    Tables of a fixed size and two numbers a row of the sample reach the driver.
    """
    shares = fitted_by_shard(sample.where(F.col("draw") % 2 == 0), shards, _count, "counts")
    counts = np.sum([np.zeros(2 * (WORDS + STEMS), np.int32), *(np.frombuffer(s, np.int32) for s in shares)], axis=0, dtype=np.float64)
    (clean_words, toxic_words), (clean_stems, toxic_stems) = counts.reshape(2, -1)[:, :WORDS], counts.reshape(2, -1)[:, WORDS:]
    share = (toxic_stems.sum() + 1) / (toxic_stems.sum() + clean_stems.sum() + 2)

    def odds(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        posterior = (toxic + PRIOR * share) / (toxic + clean + PRIOR)
        return (np.log(posterior / (1 - posterior)) - np.log(share / (1 - share))).astype(np.float32)

    model = ToxicityModel(odds(clean_words, toxic_words), odds(clean_stems, toxic_stems), toxic_words + clean_words >= PRIOR, 1.0, 0.0, 1.0, 0.0)
    best = best_segments(sample.where(F.col("draw") % 2 != 0).select("text", "label"), model).toPandas()
    return calibrated(model, best.label.to_numpy(), best.words.to_numpy(), best.score.to_numpy())


def best_segments(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    """(label, words, score) of every row of (text, label): its length and the score of its best segment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                scores, bounds, _, _ = _word_scores(model, texts)
                best = [max((s for s, _, _ in segments_of(scores[a:b])), default=0.0) if b > a else 0.0 for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(texts.first, len(best)), pa.array(np.diff(bounds)), pa.array(best, pa.float64())], names=["label", "words", "score"])
    return sample.mapInArrow(run, "label int, words long, score double")


def calibrated(model: ToxicityModel, label: np.ndarray, words: np.ndarray, score: np.ndarray) -> ToxicityModel:
    """The model with extreme-value parameters from clean texts' best segments, and a logistic curve over the evidence."""
    clean = score[label == 0]
    if not len(clean):
        return model
    decay = np.pi / np.sqrt(6) / max(clean.std(), 0.25)
    log_k = decay * clean.mean() - np.euler_gamma - np.log(np.maximum(words[label == 0], 1)).mean()
    evidence = np.maximum(decay * score - log_k - np.log(np.maximum(words, 1)), 0)
    evidence[evidence < SIGNIFICANT] = 0
    x, curve = np.stack([evidence, np.ones(len(evidence))], axis=1), np.zeros(2)
    for _ in range(50):  # Newton steps, slightly damped towards 0
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (label - p) - 0.1 * curve)
    return model._replace(decay=decay, log_k=log_k, slope=curve[0], intercept=curve[1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, the document's score from 0 to 1, and its significant toxic passages (start, end, evidence).

    Positions count code points; evidence is the negative logarithm of how
    many such segments chance gives a clean text of that length. NULL, empty
    and blank texts have no passages and the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                total, passages = zip(*_evidence(shared.value, texts))
                scores = 1 / (1 + np.exp(-shared.value.intercept - shared.value.slope * np.array(total)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(scores)), pa.array(scores), pa.array(passages, passage)], names=["doc_id", "score", "passages"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double, passages array<struct<start: long, end: long, evidence: double>>")


def classify_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> DataFrame:
    """Fit on labelled documents and score all: doc_id, held_out, score, predicted (1 from a score of 0.7), passages.

    At most ``sample_rows`` labelled documents that are not held out are
    learned from. One row is returned per input row, also without a doc_id.
    """
    model = fit_toxicity(training_sample(docs, labels, "toxic", sample_rows))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")
