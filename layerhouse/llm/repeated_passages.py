"""Removal of passages that already stand elsewhere, with a logarithmic family of suffix arrays.

Suffixes are indexed at anchors: the position of the smallest hash of
``GRAM`` bytes in any window of ``length`` bytes. Equal windows have equal
anchors, so one entry stands for all windows around it. Entries are dealt out
by ranges of their hash. Within a range every batch of documents arrives as a
sorted array and is merge-scanned against the levels that are there; two
levels of one size merge into the next, so an entry takes part in few merges.

Where a merge finds two entries with the same surroundings, the later
passage is a repeat. Where surroundings differ, some of their windows may
still agree: these windows are hashed one by one and go through the same
index. Within each batch repeats are settled before anything is shuffled, so
however often a passage is copied, a batch sends it once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.textbytes import U64, TextSlice, mixed, powers, running_sums, text_slices
from layerhouse.operators.staging import computed_once

GRAM = 24
_ENTRY = np.dtype([("key", "u8"), ("around", "u8"), ("doc", "i8"), ("mark", "i8"), ("at", "i4"), ("more", "i4"), ("asked", "?")])
_PLACE = U64((1 << 24) - 1)
_PACKED = "range int, " + ", ".join(f"{name} binary" for name in _ENTRY.names)
_FOUND = "doc long, mark long, at int, more int, key long, repeat boolean"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours, from running minima within blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored(texts: TextSlice, docs: np.ndarray, marks: np.ndarray, length: int) -> np.ndarray:
    """An entry for every anchor of a slice: the windows from ``at`` to ``at + more`` share it."""
    data, bounds = texts.data, texts.bounds
    n = len(data)
    if n < length:
        return np.zeros(0, _ENTRY)
    sums, inverse = running_sums(data), powers(n + 1)[1]
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:n - GRAM + 1])
    least = _sliding_minimum((grams & ~_PLACE) | (np.arange(len(grams), dtype=U64) & _PLACE), length - GRAM + 1)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    starts = np.flatnonzero(np.arange(length, n + 1) <= bounds[1:][row[:n - length + 1]])
    if not len(starts):
        return np.zeros(0, _ENTRY)
    anchors = starts + ((least[starts] - starts.astype(U64)) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    at, last, anchors = starts[first], starts[np.append(first[1:], len(starts)) - 1], anchors[first]
    out = np.zeros(len(at), _ENTRY)
    out["key"], out["more"] = grams[anchors], last - at
    out["around"] = mixed((sums[last + length] - sums[at]) * inverse[at] + mixed((anchors - at).astype(U64) + U64(1)))
    row = row[at]
    out["doc"], out["mark"], out["at"] = docs[row], marks[row], at - bounds[row]
    return out


def merged(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries into one array: (entries that stay, repeats of earlier ones, entries to look at window by window).

    An entry that comes again from the same place of the same document, as rows repeated whole send it, counts once.
    """
    if not len(entries):
        return entries, entries, entries
    entries = entries[np.argsort(entries["key"])]
    same = entries["key"][1:] == entries["key"][:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    where = np.flatnonzero(shared)
    group = entries[where]
    group = group[np.lexsort([group[c] for c in ("at", "mark", "doc", "around", "key")])]
    again = np.all([group[c][1:] == group[c][:-1] for c in ("key", "around", "doc", "mark", "at")], axis=0)
    group = group[np.concatenate([[True], ~again])] if len(group) else group
    same_key = group["key"][1:] == group["key"][:-1]
    repeat = np.concatenate([[False], same_key & (group["around"][1:] == group["around"][:-1])]) if len(group) else np.zeros(0, bool)
    repeats, group = group[repeat], group[~repeat]
    same_key = group["key"][1:] == group["key"][:-1]
    differ = (np.concatenate([same_key, [False]]) | np.concatenate([[False], same_key])) if len(group) else np.zeros(0, bool)
    asked = group[differ & ~group["asked"]]
    group["asked"] |= differ
    return np.concatenate([entries[~shared], group]), repeats, asked


def _packed(entries: np.ndarray, ranges: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.argsort(ranges, kind="stable")
    entries, ranges = entries[order], ranges[order]
    cuts = np.flatnonzero(np.diff(ranges)) + 1
    parts = [p for p in np.split(entries, cuts) if len(p)]
    if parts:
        yield pa.RecordBatch.from_arrays(
            [pa.array(ranges[np.concatenate([[0], cuts])], pa.int32()), *(pa.array([p[c].tobytes() for p in parts], pa.binary()) for c in _ENTRY.names)],
            names=["range", *_ENTRY.names])


def _settled(entries: np.ndarray, places: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """Merge a batch on its own; repeats travel along as entries without a key."""
    stay, repeats, _ = merged(entries)
    repeats = _joined_up(repeats)
    repeats["key"] = 0
    stay["asked"] = False
    if places is None:
        places = stay["key"]
    both = np.concatenate([stay, repeats])
    yield from _packed(both, (mixed(np.concatenate([places, repeats["doc"].astype(U64)])) % U64(ranges)).astype(np.int32))


def _joined_up(repeats: np.ndarray) -> np.ndarray:
    """Neighbouring repeated windows of a document as one entry."""
    if not len(repeats):
        return repeats
    repeats = repeats[np.lexsort([repeats[c] for c in ("at", "mark", "doc")])]
    apart = (repeats["doc"][1:] != repeats["doc"][:-1]) | (repeats["mark"][1:] != repeats["mark"][:-1]) | (
        repeats["at"][1:] != repeats["at"][:-1] + repeats["more"][:-1] + 1)
    first = np.flatnonzero(np.concatenate([[True], apart]))
    last = np.append(first[1:], len(repeats)) - 1
    out = repeats[first]
    out["more"] = repeats["at"][last] + repeats["more"][last] - out["at"]
    return out


def _found(entries: np.ndarray, repeat: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(entries[c]) for c in ("doc", "mark", "at", "more")] + [pa.array(entries["key"].view(np.int64) if len(entries) else [], pa.int64()), pa.array(np.full(len(entries), repeat))],
        names=["doc", "mark", "at", "more", "key", "repeat"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Levels of each hash range, fed batch by batch; rows arrive sorted by range."""
    current, levels = None, []

    def push(entries: np.ndarray, closing: bool = False) -> Iterator[pa.RecordBatch]:
        size = len(entries).bit_length()
        if closing and not levels:  # a single array: its entries have met no others yet
            levels.append((0, entries[:0]))
        while levels and (closing or levels[-1][0] <= size):
            stay, repeats, asked = merged(np.concatenate([levels.pop()[1], entries]))
            yield _found(_joined_up(repeats), True)
            yield _found(asked, False)
            entries, size = stay, len(stay).bit_length()
        if not closing:
            levels.append((size, entries))

    for batch in batches:
        for row in batch.to_pylist():
            if row["range"] != current:
                if levels:
                    yield from push(levels.pop()[1], closing=True)
                current, levels = row["range"], []
            entries = np.empty(len(row["asked"]), _ENTRY)
            for c in _ENTRY.names:
                entries[c] = np.frombuffer(row[c], _ENTRY[c])
            travelling = entries["key"] == 0
            yield _found(entries[travelling], True)
            yield from push(entries[~travelling])
    if levels:
        yield from push(levels.pop()[1], closing=True)


def repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one; passages may overlap, never cross documents, and are judged on the
    texts as given. Texts are UTF-8 bytes. Returns doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_sha256 and removed, the runs as
    (start, stop) in bytes.

    NULL and empty texts have no bytes. Documents without a doc_id come last.
    Rows that repeat a doc_id are ordered by their texts' hashes, and rows
    that repeat both are one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * parts
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64("text").alias("mark"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for part in text_slices(batch.column(2)):
                rows = slice(part.first, part.first + len(part.bounds) - 1)
                yield from _settled(anchored(part, ids[rows], marks[rows], length), None, ranges)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, asked = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3).to_pylist()
            for part in text_slices(batch.column(2)):
                wanted = [(i, a["at"], a["more"], a["key"]) for i in range(len(part.bounds) - 1) for a in asked[part.first + i]]
                row, at, more, key = (np.array(c, np.int64) for c in zip(*wanted))
                count = more + 1
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                row, at, key = (np.repeat(c, count) for c in (row, at, key))
                at, sums = at + step, running_sums(part.data)
                start = part.bounds[row] + at
                out = np.zeros(len(at), _ENTRY)
                out["key"] = mixed((sums[start + length] - sums[start]) * powers(len(sums))[1][start])
                out["doc"], out["mark"], out["at"] = ids[part.first + row], marks[part.first + row], at
                stay, place = out, key.view(U64)
                yield from _packed(stay, (mixed(place) % U64(ranges)).astype(np.int32))

    def indexed(entries: DataFrame) -> DataFrame:
        return computed_once(entries.repartition(parts, "range").sortWithinPartitions("range").mapInArrow(_index, _FOUND), purpose="repeats")

    by_anchor = indexed(texts.select("doc", "mark", "text").mapInArrow(anchors, _PACKED))
    asked = by_anchor.where("not repeat").groupBy("doc", "mark").agg(F.collect_set(F.struct("at", "more", "key")).alias("asked"))
    by_window = indexed(texts.select("doc", "mark", "text").join(asked, ["doc", "mark"]).dropDuplicates(["doc", "mark"]).mapInArrow(windows, _PACKED))
    repeats = by_anchor.where("repeat").union(by_window).groupBy("doc", "mark").agg(F.collect_set(F.struct("at", "more")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data, runs = text.encode(), []
                for start, stop in sorted((f["at"], f["at"] + f["more"] + length) for f in found or []):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], stop)
                    else:
                        runs.append([start, stop])
                kept, end = hashlib.sha256(), 0
                for start, stop in runs:
                    kept.update(data[end:start])
                    end = stop
                kept.update(data[end:])
                rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": sum(b - a for a, b in runs), "n_spans": len(runs),
                             "kept_sha256": kept.hexdigest(), "removed": [{"start": a, "stop": b} for a, b in runs]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()),
                ("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]))
    return texts.join(repeats, ["doc", "mark"], "left").select("doc_id", "text", "repeats").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start: long, stop: long>>")
