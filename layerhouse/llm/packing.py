"""Best-fit packing of documents into sequences of several permitted lengths.

Longest pieces go first, each into the open sequence that it fills best. If
none has room, a new one is opened. Every permitted length is tried on the
pieces that are still left, and the one that costs least per token it would
hold is taken. At the end every sequence shrinks to the shortest permitted
length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.token_counts import counter_of
from layerhouse.llm.textbytes import SMALL_SLICE, text_slices

PERMITTED = (2048, 4096, 8192)
#: What starting a sequence costs, in tokens.
START_COST = 64
SHARD_DOCUMENTS = 50_000


def filled(sizes: list[int], at: int, capacity: int) -> int:
    """Tokens in a sequence that takes piece ``at`` and then, of those after it, always the longest that fits.

    ``sizes`` are the negated lengths, in ascending order.
    """
    room = capacity
    while at < len(sizes):
        room += sizes[at]
        at = bisect_left(sizes, -room, at + 1)
    return capacity - room


def best_fit(lengths: list[int], permitted: tuple[int, ...]) -> tuple[list[int], list[int]]:
    """Pack lengths in descending order: the sequence of each, and the length of every sequence."""
    sizes, open_, used, placed = [-n for n in lengths], [], [], []
    for at, length in enumerate(lengths):
        fit = bisect_left(open_, (length, -1))
        if fit < len(open_):
            space, sequence = open_.pop(fit)
        else:
            space = min((c for c in permitted if c >= length), key=lambda c: (c + START_COST) / filled(sizes, at, c))
            sequence = len(used)
            used.append(0)
        used[sequence] += length
        placed.append(sequence)
        if space > length:
            insort(open_, (space - length, sequence))
    return placed, [min(c for c in permitted if c >= u) for u in used]


def _pack(permitted: tuple[int, ...]):
    longest = max(permitted)

    def run(shard: pa.Table) -> pa.Table:
        pieces = [
            (min(longest, n - start), doc_id, start)
            for doc_id, n, copies in zip(*(shard[c].to_pylist() for c in ("doc_id", "n_tokens", "copies")))
            for _ in range(copies) for start in range(0, n, longest)]
        pieces.sort(key=lambda p: (-p[0], p[1] is None, p[1] or 0, p[2]))
        placed, capacity = best_fit([p[0] for p in pieces], permitted)
        ends, first = [0] * len(capacity), shard["shard"][0].as_py() << 32
        rows = []
        for (length, doc_id, start), sequence in zip(pieces, placed):
            rows.append((first + sequence, capacity[sequence], ends[sequence], doc_id, start, length))
            ends[sequence] += length
        names = ("sequence_id", "capacity", "position", "doc_id", "first_token", "n_tokens")
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, list(zip(*rows)) or [[]] * 6)})
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, permitted: tuple[int, ...] = PERMITTED) -> DataFrame:
    """Pack whole texts, measured in tokens, into sequences of permitted lengths.

    Returns one row per piece: sequence_id, capacity, position (the piece's
    first place in the sequence), doc_id, first_token and n_tokens. A document
    longer than the longest permitted length is cut into pieces of that length
    and a rest. NULL and empty texts have no tokens and no pieces. Rows that
    repeat a doc_id, or have none, are packed like any other; other columns
    are ignored. Documents are packed in shards of about
    ``SHARD_DOCUMENTS``, dealt by hash; copies of a row are dealt evenly over
    all shards, so no task sees more.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    shards = docs.count() // SHARD_DOCUMENTS + 1

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counter = counter_of(definition.value)
            tokens = np.concatenate([counter.counts(texts) for texts in text_slices(batch.column(1), SMALL_SLICE)] or [np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens)], names=["doc_id", "n_tokens"])

    lengths = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        measured, "doc_id long, n_tokens long").where("n_tokens > 0")
    copies = lengths.groupBy("doc_id", "n_tokens").agg(F.count(F.lit(1)).alias("n"))
    dealt = copies.withColumn("share", F.explode(F.sequence(F.lit(0), F.least("n", F.lit(shards)) - 1))).select(
        F.pmod(F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(shards)) + F.col("share"), F.lit(shards)).cast("long").alias("shard"), "doc_id", "n_tokens",
        F.floor((F.col("n") - F.col("share") + (shards - 1)) / shards).alias("copies"))
    return dealt.groupBy("shard").applyInArrow(
        _pack(tuple(sorted(permitted))), "sequence_id long, capacity long, position long, doc_id long, first_token long, n_tokens long")
