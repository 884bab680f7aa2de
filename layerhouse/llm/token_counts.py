"""Token counts of whole texts under a byte-level BPE tokenizer, mostly without running its merges.

The tokenizer's split pattern never joins text across the start of a word,
so a text falls into segments (a word with the space before it, or white
space of its own) that encode alone as they do in place. Once per worker,
every vocabulary string is encoded alone; those that come back as one token
form a table, and segments found in it count as one without merging. Only
the remaining segments go through the tokenizer, each distinct one once
while it stays in a bounded cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from layerhouse.llm.textbytes import BLANK, U64, TextSlice, powers, running_sums, text_slices

#: Unicode white space beyond ASCII, in UTF-8; it may join with white space around it.
WIDE_BLANKS = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
CACHED_SEGMENTS = 1_000_000


def segments_of(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all segments of a slice, and their hashes."""
    data, n = texts.data, len(texts.data)
    opens = np.zeros(n + 1, bool)
    opens[texts.bounds] = True
    blank = BLANK[data]
    starts = opens[:-1].copy()
    starts[1:] |= blank[1:] & ~blank[:-1]
    starts[:-1] |= blank[:-1] & ~blank[1:] & ~opens[1:-1]
    starts[1:] |= blank[:-1] & ~blank[1:] & (data[:-1] != 0x20)
    starts = np.flatnonzero(starts)
    sums = running_sums(data)
    return starts, (np.append(sums[starts[1:]], sums[n:])[:len(starts)] - sums[starts]) * powers(n + 1)[1][starts]


class TokenCounter:
    """Counts tokens as the tokenizer's library gives them, without begin, end or other added tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.normalizer is not None or not isinstance(self.tokenizer.pre_tokenizer, ByteLevel) or self.tokenizer.pre_tokenizer.add_prefix_space:
            raise ValueError("a byte-level BPE tokenizer without a normalizer or prefix space is needed")
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._whole = re.compile(b"|".join([WIDE_BLANKS, *added]))
        self._single = self._single_tokens()
        self._cache = dict(self._single)

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _single_tokens(self) -> dict[int, int]:
        """Hashes of the vocabulary strings that encode alone as one token."""
        letters = {c: i for i, c in byte_letters().items()}
        strings = []
        for token in self.tokenizer.get_vocab(with_added_tokens=False):
            try:
                strings.append(bytes(letters[c] for c in token).decode())
            except (KeyError, UnicodeDecodeError):
                continue
        single = [s.encode() for s, n in zip(strings, self._encoded(strings)) if n == 1]
        ends = np.cumsum([0, *map(len, single)])
        data = np.frombuffer(b"".join(single), np.uint8)
        sums = running_sums(data)
        hashes = (sums[ends[1:]] - sums[ends[:-1]]) * powers(len(data) + 1)[1][ends[:-1]]
        return dict.fromkeys(hashes.tolist(), 1)

    def counts(self, texts: TextSlice) -> np.ndarray:
        """Tokens of every text of a slice."""
        n, bounds = len(texts.bounds) - 1, texts.bounds
        if not len(texts.data):
            return np.zeros(n, np.int64)
        starts, hashes = segments_of(texts)
        distinct, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        known = [self._cache.get(h, 0) for h in distinct.tolist()]
        missing = [i for i, k in enumerate(known) if not k]
        if missing:
            stops = np.append(starts[1:], len(texts.data))
            raw = texts.data.tobytes()
            if len(self._cache) + len(missing) > CACHED_SEGMENTS:
                self._cache = dict(self._single)
            where = first[missing]
            strings = [raw[a:b].decode() for a, b in zip(starts[where].tolist(), stops[where].tolist())]
            for i, h, k in zip(missing, distinct[missing].tolist(), self._encoded(strings)):
                known[i] = self._cache[h] = k
        running = np.concatenate([[0], np.cumsum(np.array(known, np.int64)[at])])
        counts = np.diff(running[np.searchsorted(starts, bounds)])
        found = {int(np.searchsorted(bounds, m.start(), side="right")) - 1 for m in self._whole.finditer(texts.data.tobytes())}
        for i in found:
            counts[i] = self._encoded([texts.data[bounds[i]:bounds[i + 1]].tobytes().decode()])[0]
        return counts


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def counter_of(definition: str) -> TokenCounter:
    """One counter, with one thread, for all tasks of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(definition)


def _counted(definition, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counter = counter_of(definition.value)
            for texts in text_slices(batch.column(1)):
                tokens = counter.counts(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, len(tokens)), pa.array(np.diff(texts.bounds)), pa.array(tokens), pa.array(tokens > limit),
                ], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return run


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Count the bytes and tokens of every text: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``tokenizer_file`` is a byte-level BPE definition in the tokenizers
    library's JSON format, read on the driver and sent to the workers. Texts
    are counted whole; NULL and empty texts have no bytes and no tokens. One
    row is returned per input row, repeated and NULL doc_ids included; other
    columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _counted(definition, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
