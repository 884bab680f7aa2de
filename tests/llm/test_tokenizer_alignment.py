"""Alignments against the two libraries run on whole texts, link by link."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from layerhouse.llm import tokenizer_alignment
from layerhouse.llm.token_counts import byte_letters
from layerhouse.llm.tokenizer_alignment import aligned_texts, corpus_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
DRAW = random.Random(8)
PARTS = [" ", "  ", "    ", "\n", "\t", "the", "tokenizer", "étude", "日本", "　", "\xa0", "🙂", "x", "1234", "'s", "!", "<s>", "<|endoftext|>", "<0x41>", "aaaaaaaaaaaaaaaa", "\x1c"]
TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  ", "a ▁b", "\x00", "▁", *("".join(DRAW.choices(PARTS, k=DRAW.randint(1, 25))) for _ in range(150))]


def by_hand(texts):
    tokenizer, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    letters = {c: i for i, c in byte_letters().items()}
    found, shared = [], Counter()
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spelled_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(p[3:5], 16)]) if p[:3] == "<0x" and len(p) == 6 else p.replace("▁", " ").encode() for p in map(pieces.id_to_piece, b)]
        groups = []
        if text and b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            i = j = at_a = at_b = 0
            first = (0, 0)
            while i < len(a):
                if at_a <= at_b:
                    at_a += len(spelled_a[i])
                    i += 1
                while at_b < at_a:
                    at_b += len(spelled_b[j])
                    j += 1
                if at_a == at_b:
                    groups.append((a[first[0]:i], b[first[1]:j]))
                    first = (i, j)
        links = Counter((x, y) for g, h in groups for x in g for y in h)
        shared.update(links.keys())
        found.append((groups, links))
    highest = {}
    for (x, _), n in shared.items():
        highest[x] = max(n, highest.get(x, 0))
    return [(
        sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), links.total(),
        ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups),
        sum(n for (x, y), n in links.items() if shared[x, y] == highest[x]), sum(n * shared[p] for p, n in links.items()),
    ) for groups, links in found]


@pytest.mark.parametrize("large", [tokenizer_alignment.LARGE_GROUP, 1])
def test_links_match_the_libraries(spark, monkeypatch, large):
    monkeypatch.setattr(tokenizer_alignment, "LARGE_GROUP", large)
    texts = TEXTS + TEXTS[10:60] + TEXTS[20:30] * 5
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "a", None, None), (4, "a", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, copies int").repartition(3)
    aligned = aligned_texts(docs, *FILES)
    if large == 1:  # without workers, so that the changed limit holds
        aligner = tokenizer_alignment.Aligner(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
        import pyarrow as pa
        column = pa.array([" " + t for t in texts if t])
        parts = [aligner.align(s) for s in tokenizer_alignment.text_slices(column, 100)]
        assert [n for p in parts for n in p[3].to_pylist()] == [w[3] for w, t in zip(by_hand(texts), texts) if t]
        assert all(sum(x["n"] for x in r) == n for p in parts for r, n in zip(p[5].to_pylist(), p[3].to_pylist()))
        return
    monkeypatch.setattr(tokenizer_alignment, "BROADCAST_PAIRS", 100)
    found = corpus_links(docs, aligned).collect()
    want = by_hand([t for _, t, *_ in rows])
    assert sum(w[2] > 0 for w in want) > 100
    assert sorted((str(r.doc_id), r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found) == sorted((str(i), *w) for (i, *_), w in zip(rows, want))


def test_long_texts_and_empty_tables(spark):
    text = "some words of a long text " * 120_000
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    found = corpus_links(docs, aligned_texts(docs, *FILES).drop("groups")).collect()
    assert [(r.n_a, r.n_links, r.count_sum) for r in found] == [(r.n_a, r.n_links, 2 * r.n_links) for r in found]
    assert found[0].n_a > 700_000
    empty = docs.limit(0)
    assert corpus_links(empty, aligned_texts(empty, *FILES)).collect() == []
