"""Stretches of text that repeat the same words over and over, and texts with those stretches collapsed.

Every word looks back to an earlier occurrence; the distance is its lag. While
the next words keep the same lag, the match on that diagonal grows, and when
it breaks, the diagonal ends and gives a run if it was long enough.

Looking at all earlier occurrences would be quadratic in a text that repeats
one word. One is enough if whole phrases look back instead of single words: in
a run of period q, a phrase of q words or more has its nearest earlier
occurrence exactly q words before. So phrases of 1, 2, 4, ... words each serve
the lags up to their length that no shorter phrase serves. A phrase is named
by the names of its halves, and halves that stand only once in their text are
left out, so few are left after the first rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.textbytes import BYTE_CODES, TextSlice, Words, text_slices, words_of

LEAST_WORDS = 6
LEAST_REPEATS = 4


class Runs(NamedTuple):
    """Runs by start, then period; words are counted from the first word of the slice."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(words: Words, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> Runs:
    """All longest stretches whose words recur with a smallest period, at least ``least_repeats`` (3 or more) periods long."""
    n = len(words.hashes)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    longest = int(np.diff(words.bounds).max(initial=0))
    at, keys, names = np.arange(n), words.hashes, np.full(n, -1)
    found, size = [], 1
    while len(at):
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], at[order]
        again = (keys[1:] == keys[:-1]) & (row[places[1:]] == row[places[:-1]])
        lag = np.zeros(n, np.int64)
        lag[places[1:][again]] = (places[1:] - places[:-1])[again]
        on = np.flatnonzero((lag > size // 2) & (lag <= size))
        if len(on):
            breaks = np.flatnonzero((np.diff(on) != 1) | (np.diff(lag[on]) != 0))
            first, last = on[np.append(0, breaks + 1)], on[np.append(breaks, len(on) - 1)]
            found.append((first - lag[first], last - first + lag[first] + size, lag[first]))
        if least_repeats * (size + 1) > longest:
            break
        # Phrases that recur in their text get a name; the others cannot be half of one that does.
        named = np.append(again, False) | np.append(False, again)
        names[:] = -1
        names[places[named]] = np.cumsum(np.append(True, ~again))[named]
        at = np.flatnonzero(names[:n - size] >= 0) if n > size else at[:0]
        at = at[(names[at + size] >= 0) & (row[at + size] == row[at])]
        keys = names[at] * (n + 1) + names[at + size]
        size *= 2
    start, length, period = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    whole = length >= np.maximum(least_words, least_repeats * period)
    start, length, period = start[whole], length[whole], period[whole]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def collapsed(texts: TextSlice, words: Words, runs: Runs) -> pa.Array:
    """The texts with single spaces between words and only the first period of every run."""
    n = len(words.hashes)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.start + runs.length, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    starts, ends = words.starts[kept], words.ends[kept]
    bounds = np.searchsorted(kept, words.bounds)
    spaced = np.ones(len(kept), np.int64)  # one byte after each word, but for the last of its text
    spaced[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = 0
    data = np.append(texts.data, np.uint8(0))
    data[ends[spaced == 1]] = 0x20
    edges = np.zeros(len(data) + 1, np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends + spaced, -1)
    sizes = np.concatenate([[0], np.cumsum(ends + spaced - starts)])
    out = data[np.cumsum(edges[:-1]) == 1]
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(sizes[bounds].astype(np.int32)), pa.py_buffer(out)])


def _searched(least_words: int, least_repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = words_of(texts, BYTE_CODES)
                runs = find_runs(words, least_words, least_repeats)
                row = np.searchsorted(words.bounds, runs.start, side="right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(runs.start - words.bounds[row]), pa.array(runs.length), pa.array(runs.period)], ["start", "length", "period"])
                offsets = np.searchsorted(row, np.arange(len(words.bounds))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, len(offsets) - 1), pa.array(np.diff(words.bounds)),
                    pa.ListArray.from_arrays(pa.array(offsets), spans), collapsed(texts, words, runs),
                ], names=["doc_id", "n_words", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Find every run of repeating words, and collapse it to its first period.

    Returns doc_id, n_words, runs (array of start, length and period in words,
    by start, then period) and collapsed (the remaining words, joined by single
    spaces). A run is a longest stretch of words in which words one period
    apart are identical; it holds ``least_words`` words and ``least_repeats``
    (3 or more) smallest periods at least. Words are separated by spaces and
    the ASCII controls from tab to carriage return, and compared as they are.

    NULL and empty texts have no words, no runs and an empty ``collapsed``.
    One row is returned per input row, repeated and NULL doc_ids included;
    other columns are ignored. Each text is searched by itself, so nothing is
    shuffled, and memory grows with the longest text only.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _searched(least_words, least_repeats),
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
