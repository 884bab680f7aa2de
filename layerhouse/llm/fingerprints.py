"""Compact document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The top bits of the hash choose one of
``BINS`` bins, which keeps its smallest hash. A bin that no shingle fell into
copies the first filled bin in a random order of its own (optimal
densification), so short texts compare without bias. Only the low ``BITS``
bits of each bin are stored; two unrelated bins agree by chance once in
2**BITS, which :func:`likeness` corrects for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.textbytes import U64, mixed, shingles_of, text_slices, words_of

BINS = 512
BITS = 4
_EMPTY = U64(2**64 - 1)


@lru_cache(maxsize=1)
def _fill_orders() -> np.ndarray:
    """For every bin, the order in which it looks for a filled one."""
    return np.argsort(np.random.Generator(np.random.PCG64(5)).random((BINS, BINS)), axis=1)


def bins_of(column: pa.Array, words: int = 5) -> np.ndarray:
    """Low-order bits of every bin, a row per text; texts without words have only ``2**BITS``."""
    rows = [np.zeros((0, BINS), np.uint8)]
    for texts in text_slices(column):
        hashes, bounds = shingles_of(words_of(texts), words)
        n = len(bounds) - 1
        least = np.full(n * BINS, _EMPTY, U64)
        row = np.repeat(np.arange(n), np.diff(bounds))
        np.minimum.at(least, row * BINS + (hashes >> U64(55)).astype(np.int64), hashes)
        least = least.reshape(n, BINS)
        filled = least != _EMPTY
        row, at = np.nonzero(~filled & filled.any(axis=1)[:, None])
        for look in _fill_orders().T:
            if not len(row):
                break
            take = look[at]
            hit = filled[row, take]
            least[row[hit], at[hit]] = least[row[hit], take[hit]]
            row, at = row[~hit], at[~hit]
        # Mixed with the bin's number, so that one hash in many bins agrees with another by chance in each bin anew.
        low = (mixed(least + np.arange(1, BINS + 1, dtype=U64)) & U64(2**BITS - 1)).astype(np.uint8)
        low[~filled.any(axis=1)] = 2**BITS
        rows.append(low)
    return np.concatenate(rows)


def packed(bins: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, two bins a byte; empty for texts without words."""
    pairs = (bins[:, 0::2] << BITS) | (bins[:, 1::2] & (2**BITS - 1))
    return [p.tobytes().hex() if b[0] < 2**BITS else "" for p, b in zip(pairs, bins)]


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingle sets of paired rows, chance agreement taken out."""
    by_chance = 2.0**-BITS
    return np.clip(((one == other).mean(axis=1) - by_chance) / (1 - by_chance), 0, 1)


def _with_edits(words: int):
    """Rows arrive in order within their range; the row after a document is the next document."""

    def results(rows: pa.Table) -> pa.RecordBatch:
        ranges, carried = rows["range"].to_numpy(), rows["carried"].to_numpy(zero_copy_only=False)
        texts = rows["text"].fill_null("").to_pylist()
        kept = np.flatnonzero(~carried[:-1] | (ranges[:-1] < 0))
        follower = np.where(ranges[kept] < 0, kept, kept + 1)
        edited = []
        for i, j in zip(kept, follower):
            quarter = len(texts[i]) // 4
            edited.append(texts[i][:len(texts[i]) - quarter] + texts[j][:quarter])
        bins = bins_of(pa.concat_arrays(rows["text"].chunks), words)
        edited_bins = bins_of(pa.array(edited, pa.string()), words)
        return pa.RecordBatch.from_arrays([
            pa.array(rows["doc_id"].take(pa.array(kept)).to_pylist(), pa.int64()),
            pa.array([len(texts[i]) for i in kept], pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
            pa.array(packed(bins[kept]), pa.string()),
            pa.array(packed(edited_bins), pa.string()),
            pa.array(likeness(bins[kept], edited_bins)),
            pa.array(likeness(bins[kept], bins[follower])),
        ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = pa.Table.from_batches([batch.slice(first, 500)])
                rows = rows if last is None else pa.concat_tables([last, rows])
                last = rows.slice(rows.num_rows - 1)
                if rows.num_rows > 1:
                    yield results(rows)
        if last is not None and last["range"][0].as_py() < 0:
            yield results(pa.concat_tables([last, last]))
    return run


def fingerprints_with_edits(docs: DataFrame, words: int = 5) -> DataFrame:
    """Fingerprint every document and an edited copy whose last quarter comes from the next document.

    The edited copy replaces the last floor(n_chars / 4) code points by the
    first as many (all, if fewer) of the document with the next larger
    doc_id; the last document is followed by the first. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint and the
    fingerprint's likeness to the edited copy's (near_edited) and to the next
    document's (near_next).

    NULL and empty texts have an empty fingerprint, which is wholly like
    another empty one and unlike any other. A document that is alone, or has
    no doc_id, is its own next document. Rows that repeat a doc_id follow
    each other in the order of their texts' hashes. Other columns are
    ignored.

    Documents are dealt out by ranges of doc_id, with the first document of
    every range repeated at the end of the range before, so texts are
    shuffled once and no task sees more than its range.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = 4 * parts
    cuts = sorted(set(known.select("doc_id").approxQuantile("doc_id", [i / pieces for i in range(1, pieces)], 0.2 / pieces)))
    ranges = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="place", outputCol="range") if cuts else None

    def placed(df: DataFrame) -> DataFrame:
        df = df.withColumn("place", F.col("doc_id").cast("double"))
        return (ranges.transform(df) if ranges else df.withColumn("range", F.lit(0.0))).drop("place").withColumn("range", F.col("range").cast("int"))

    order = F.struct("doc_id", F.xxhash64("text").alias("mark"))
    starts = sorted(placed(known).groupBy("range").agg(F.min("doc_id").alias("start")).collect())
    before = {start: starts[i - 1]["range"] for i, (_, start) in enumerate(starts)}
    carried = placed(known.where(F.col("doc_id").isin(list(before)))).groupBy("range").agg(
        F.min(F.struct("doc_id", F.xxhash64("text").alias("mark"), "text")).alias("r")
    ).select("r.doc_id", "r.text").withColumn(
        "range", F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("doc_id")] if before else F.lit(0)
    ).withColumn("carried", F.lit(True))
    alone = docs.where("doc_id is null").withColumn("range", -1 - F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int")).withColumn("carried", F.lit(False))
    rows = placed(known).withColumn("carried", F.lit(False)).unionByName(carried).unionByName(alone)
    return rows.repartition(parts, "range").sortWithinPartitions("range", "carried", order).mapInArrow(
        _with_edits(words),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
