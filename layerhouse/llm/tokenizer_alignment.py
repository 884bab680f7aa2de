"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Equal texts are brought together first and each distinct text is tokenised
and aligned once. Byte positions at which tokens of both tokenizers end cut a
text into groups; within a group, every token of the one is linked to every
token of the other. Corpus-wide, a pair of token ids counts once for every
document that links it, so a distinct text adds the number of its copies.

Neither tokenizer joins text across certain places (before a word, or before
a run of spaces), so texts fall into segments that encode alone as they do in
place. Each distinct segment is encoded once while it stays in a bounded table
of its worker, most of them with others end to end.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from layerhouse.llm.textbytes import BLANK, TextSlice, powers, running_sums, text_slices
from layerhouse.llm.token_counts import WIDE_BLANKS, byte_letters, segments_of
from layerhouse.operators.joins import left_lookup
from layerhouse.operators.staging import computed_once

KNOWN_SEGMENTS = 1_000_000
#: How much text is aligned at a time; a longer text is aligned by itself.
SLICE_BYTES = 1 << 20
#: How many segments are encoded end to end.
JOINED_SEGMENTS = 256
#: Groups with more links than this are counted by distinct tokens instead of link by link.
LARGE_GROUP = 4096
#: Pairs with more than one in this many of all links are sent to every executor, so these are never more than this.
BROADCAST_PAIRS = 500_000
BLANK_PIECE = "▁"


class Tokens(NamedTuple):
    """Token ids of a slice; text i has tokens ``bounds[i]`` to ``bounds[i + 1]``. ``spelled``: its tokens spell the text."""

    ids: np.ndarray
    bounds: np.ndarray
    spelled: np.ndarray

    def of(self, chosen: np.ndarray) -> Tokens:
        """The same texts, without the tokens of those not chosen."""
        counts = np.diff(self.bounds)
        return Tokens(self.ids[np.repeat(chosen, counts)], np.concatenate([[0], np.cumsum(counts * chosen)]), self.spelled)


def _inside(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of some spans that do not overlap."""
    change = np.zeros(size + 1, np.int8)
    change[starts] += 1
    change[stops] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) == 1


class SegmentEncoder:
    """Encodes texts segment by segment; ``spelling`` holds the bytes of every token id."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], spelling: list[bytes]):
        self.encode, self.spelling = encode, spelling
        self.sizes = np.array([len(s) for s in spelling])
        self._forget()

    def _forget(self) -> None:
        # Known segments by ascending hash: where their ids begin in _ids, and how many they are (-1: not spelled).
        self._known, self._begin, self._count, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _encoded(self, texts: list[bytes], lengths: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Token ids of texts made of segments of some lengths, and how many tokens each segment has."""
        out = []
        for text, parts, ids in zip(texts, lengths, self.encode(texts)):
            if b"".join(map(self.spelling.__getitem__, ids)) == text:
                ids = np.array(ids, np.int32)
                out.append((ids, np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(parts), side="right"), prepend=0)))
            elif len(parts) == 1:
                out.append((np.zeros(0, np.int32), np.array([-1])))
            else:  # one of the segments is not spelled: take them one by one
                ends = np.cumsum(parts).tolist()
                out += self._encoded([text[i:j] for i, j in zip([0, *ends], ends)], [parts[i:i + 1] for i in range(len(parts))])
        return out

    def _learn(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, plain: np.ndarray, hashes: np.ndarray) -> None:
        order = np.lexsort((starts, ~plain))
        starts, stops, hashes, n = starts[order], stops[order], hashes[order], np.count_nonzero(plain)
        sizes = stops - starts
        cuts = [*range(0, n, JOINED_SEGMENTS), *range(n, len(starts) + 1)]
        lengths = [sizes[i:j] for i, j in zip(cuts, cuts[1:])]
        joined = data[_inside(starts[:n], stops[:n], len(data))].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes[:n])])[[c for c in cuts if c <= n]].tolist()
        texts = [joined[i:j] for i, j in zip(ends, ends[1:])]
        texts += [data[i:j].tobytes() for i, j in zip(starts[n:].tolist(), stops[n:].tolist())]
        ids, counts = (np.concatenate(c) for c in zip(*self._encoded(texts, lengths)))
        begin = len(self._ids) + np.cumsum(np.maximum(counts, 0)) - np.maximum(counts, 0)
        order = np.argsort(hashes)
        at = np.searchsorted(self._known, hashes[order])
        self._known, self._begin, self._count = (
            np.insert(old, at, new[order]) for old, new in ((self._known, hashes), (self._begin, begin), (self._count, counts)))
        self._ids = np.concatenate([self._ids, ids])

    def tokens(self, texts: TextSlice, starts: np.ndarray, plain: np.ndarray) -> Tokens:
        """Tokens of texts cut at ``starts``; ``plain`` segments encode the same after any other plain one."""
        data, stops = texts.data, np.append(starts[1:], len(texts.data))
        sums = running_sums(data)
        distinct, first, at = np.unique((sums[stops] - sums[starts]) * powers(len(sums))[1][starts], return_index=True, return_inverse=True)
        near = np.searchsorted(self._known, distinct)
        new = np.append(self._known, np.uint64(0))[near] != distinct
        new |= near == len(self._known)
        if len(self._known) + np.count_nonzero(new) > KNOWN_SEGMENTS:
            self._forget()
            new[:] = True
        if new.any():
            self._learn(data, starts[first[new]], stops[first[new]], plain[first[new]], distinct[new])
        place = np.searchsorted(self._known, distinct)[at]
        counts = np.maximum(self._count[place], 0)
        ends = np.cumsum(counts)
        ids = self._ids[np.arange(counts.sum()) + np.repeat(self._begin[place] - (ends - counts), counts)]
        edges = np.searchsorted(starts, texts.bounds)
        wrong = np.concatenate([[0], np.cumsum(self._count[place] < 0)])[edges]
        return Tokens(ids, np.concatenate([[0], ends])[edges], np.diff(wrong) == 0)


class Aligner:
    """Aligns a byte-level BPE tokenizer (a) with a sentencepiece model (b) on texts that start with an added space."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        letters = {c: i for i, c in byte_letters().items()}
        special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        self.a = SegmentEncoder(
            lambda texts: [e.ids for e in tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)],
            [special[i] if i in special else bytes(letters[c] for c in t) for i, t in enumerate(names)])
        pieces = SentencePieceProcessor(model_proto=model)
        names = [pieces.id_to_piece(i) for i in range(pieces.vocab_size())]
        if any(BLANK_PIECE in p.lstrip(BLANK_PIECE) for p in names):
            raise ValueError("a model whose pieces hold spaces only at their start is needed")
        blank = [names.index(BLANK_PIECE)]

        def encoded(texts: list[bytes]) -> list[list[int]]:
            # The model adds a space before each text, so the segment's own first space is left out.
            found = pieces.encode([t[1:].decode() for t in texts], num_threads=1)
            return [blank if t == b" " else ids for t, ids in zip(texts, found)]

        self.b = SegmentEncoder(encoded, [
            bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace(BLANK_PIECE, " ").encode() for i, p in enumerate(names)])
        count_a, count_b = len(self.a.spelling), len(names)
        self._written = [f"{i}{end}" for count, ends in ((count_a, ",|"), (count_b, ",;")) for end in ends for i in range(count)]

    def tokens(self, texts: TextSlice) -> tuple[Tokens, Tokens]:
        data, starts = texts.data, segments_of(texts)[0]
        wide = {int(np.searchsorted(texts.bounds, m.start(), side="right")) - 1 for m in re.finditer(WIDE_BLANKS, data.tobytes())}
        whole = np.isin(np.searchsorted(texts.bounds, starts, side="right") - 1, list(wide))
        if wide:  # white space beyond ASCII may join with what stands beside it: such texts are encoded whole
            kept = ~whole | np.isin(starts, texts.bounds)
            starts, whole = starts[kept], whole[kept]
        space, blanks = data == 0x20, np.concatenate([[0], np.cumsum(BLANK[data])])
        words = ~whole & space[starts] & (np.diff(blanks[np.append(starts, len(data))]) == 1) & (np.diff(starts, append=len(data)) > 1)
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[texts.bounds[:-1]] = True
        opens = np.flatnonzero(opens)
        return self.a.tokens(texts, starts, words), self.b.tokens(texts, opens, ~np.append(space, True)[opens + 1])

    def align(self, texts: TextSlice) -> list[pa.Array]:
        """n_a, n_b, n_groups, n_links, groups and links of every text; nothing for texts that tokens do not spell."""
        a, b = self.tokens(texts)
        good = a.spelled & b.spelled
        a, b = a.of(good), b.of(good)
        end_a, end_b = np.cumsum(self.a.sizes[a.ids]), np.cumsum(self.b.sizes[b.ids])
        ends = np.zeros((2, int(end_a[-1]) + 1 if len(end_a) else 1), bool)
        ends[0][end_a], ends[1][end_b] = True, True
        last_a, last_b = ends[1][end_a], ends[0][end_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        stop_a, stop_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        size_a, size_b = np.diff(stop_a, prepend=0), np.diff(stop_b, prepend=0)
        first_a, first_b = stop_a - size_a, stop_b - size_b
        edges = np.concatenate([[0], np.cumsum(last_a)])[a.bounds]
        n_links = np.diff(np.concatenate([[0], np.cumsum(size_a * size_b)])[edges])

        count_a, count_b = len(self.a.spelling), len(self.b.spelling)
        written = np.empty(len(a.ids) + len(b.ids), np.int32)
        written[np.arange(len(a.ids)) + first_b[group_a]] = a.ids + count_a * last_a
        written[np.arange(len(b.ids)) + stop_a[group_b]] = b.ids + 2 * count_a + count_b * last_b
        cuts = (a.bounds + b.bounds).tolist()
        groups = ["".join(map(self._written.__getitem__, written[i:j].tolist()))[:-1] for i, j in zip(cuts, cuts[1:])]

        large = size_a * size_b > LARGE_GROUP
        row = np.repeat(np.arange(len(good)), np.diff(a.bounds))
        times = np.where(large, 0, size_b)[group_a]
        other = np.arange(times.sum()) + np.repeat(first_b[group_a] - (np.cumsum(times) - times), times)
        keys, counts = np.unique((np.repeat(row * count_a + a.ids, times)) * count_b + b.ids[other], return_counts=True)
        for g in np.flatnonzero(large):
            ids_a, n_a = np.unique(a.ids[first_a[g]:stop_a[g]], return_counts=True)
            ids_b, n_b = np.unique(b.ids[first_b[g]:stop_b[g]], return_counts=True)
            more = ((row[first_a[g]] * count_a + ids_a)[:, None] * count_b + ids_b).ravel()
            keys, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
            total = np.zeros(len(keys), np.int64)
            np.add.at(total, at, np.concatenate([counts, np.outer(n_a, n_b).ravel()]))
            counts = total
        links = pa.StructArray.from_arrays(
            [pa.array((keys // count_b % count_a).astype(np.int32)), pa.array((keys % count_b).astype(np.int32)), pa.array(counts)], ["a", "b", "n"])
        offsets = np.searchsorted(keys, np.arange(len(good) + 1) * count_a * count_b).astype(np.int32)
        return [pa.array(np.diff(a.bounds)), pa.array(np.diff(b.bounds)), pa.array(np.diff(edges)), pa.array(n_links),
                pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(offsets), links)]


@lru_cache(maxsize=1)
def aligner_of(definition: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a worker process."""
    return Aligner(definition, model)


def _aligned(definition, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aligner = aligner_of(definition.value, model.value)
            for texts in text_slices(batch.column(2), SLICE_BYTES):
                found = aligner.align(texts)
                rows = batch.slice(texts.first, len(found[0]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), *found], names=["text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
    return run


def _key(text: str):
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))


def aligned_texts(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Tokenise and align every distinct text once.

    ``tokenizer_file`` (a) is a byte-level BPE definition of the tokenizers
    library, ``model_file`` (b) a sentencepiece model that puts a space before
    each text; (a) is given the same space. Special tokens are not added, and
    their strings inside texts are plain text. Both files are read on the driver.

    Returns text_key (SHA-256), copies (documents with this text), n_a and n_b
    (tokens), n_groups, n_links, groups (token ids as ``a1,a2|b1;a3|b2``) and
    links (array of a, b and n: how often the pair is linked in the text).
    NULL and empty texts are left out. Texts that one of the tokenizers does
    not spell out byte by byte have counts of 0, no links and no groups.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = context.broadcast(f.read())
    with open(model_file, "rb") as f:
        model = context.broadcast(f.read())
    distinct = docs.select(F.col("text").cast("string").alias("text")).where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    return distinct.select(_key("text").alias("text_key"), "copies", F.concat(F.lit(" "), "text").alias("text")).mapInArrow(
        _aligned(definition, model),
        "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, n: long>>")


def corpus_links(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Weigh the links of every document by how many documents of the corpus share them.

    ``texts`` comes from :func:`aligned_texts` over the same ``docs``; columns
    other than ``links`` and ``copies`` are passed on, so large ones should be
    dropped or digested before. Returns doc_id, those columns, n_best (links
    whose pair is the most shared one of its ``a``, ties included) and
    count_sum (how many documents share the pair, over all links).

    One row is returned per document, repeated and NULL doc_ids included.
    Documents without tokens have 0 in number columns and '' in text columns.
    """
    texts = computed_once(texts, purpose="aligned")
    measures = [c for c in texts.columns if c not in ("text_key", "copies", "links")]
    links = texts.select("text_key", "copies", F.inline("links"))
    shared = computed_once(links.groupBy("a", "b").agg(F.sum("copies").alias("shared")), purpose="pairs")
    highest = shared.groupBy("a").agg(F.max("shared").alias("highest"))
    pairs, total = computed_once(
        shared.join(highest, "a").select("a", "b", "shared", (F.col("shared") == F.col("highest")).alias("best")),
        [F.sum("shared").alias("links")], purpose="pairs")
    # Frequent pairs hold nearly all links and are looked up in place; only links of the others are shuffled.
    is_frequent = F.col("shared") * BROADCAST_PAIRS > F.lit(total["links"] or 0)
    frequent = F.broadcast(pairs.where(is_frequent))
    links = links.select("text_key", "a", "b", "n")
    weighed = links.join(frequent, ["a", "b"]).unionByName(
        links.join(frequent.select("a", "b"), ["a", "b"], "left_anti").join(pairs.where(~is_frequent), ["a", "b"]))
    sums = weighed.groupBy("text_key").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("shared")).alias("count_sum"))
    summed = texts.select("text_key", *measures).join(sums, "text_key")
    columns = [*measures, "n_best", "count_sum"]
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(F.col("text") != "", _key("text")).alias("text_key"))
    found = left_lookup(keyed, summed.withColumnRenamed("text_key", "key"), "text_key", "key", columns)
    return found.select("doc_id", *columns).fillna(0, columns).fillna("", columns)
