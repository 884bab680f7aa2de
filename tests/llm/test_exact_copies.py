"""Copies against plain comparison of all texts, with blocks and hashes small enough to need many rounds."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from layerhouse.llm.exact_copies import block_hashes, exact_copies

DRAW = random.Random(3)


def rows_of_copies():
    bases = ["".join(DRAW.choices("ab é\n", k=DRAW.choice([1, 3, 8, 9, 40, 200]))) for _ in range(60)] + ["", None, " \t", "x" * 64, "x" * 65, "𝒳y" * 20]
    texts = [b if b is None else b.replace("a", DRAW.choice(["a", "a ", "\ta"])) for b in bases * 3]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return [*rows, (None, "x" * 64, None, None), (None, "nobody else", None, None), (5, texts[5], "x", "y")]


@pytest.mark.parametrize("hashes", [block_hashes, lambda block: [F.char_length(block)]])
def test_groups_match_plain_comparison(spark, hashes):
    rows = rows_of_copies()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0))
    want = []
    for i, text, *_ in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        _, missing, keep = min(groups[bare])
        want.append((str(i), str(None if missing else keep), len(groups[bare]), hashlib.sha256(bare.encode()).hexdigest()))
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string, level string").repartition(4)
    found = exact_copies(docs, 4, hashes).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == sorted(want)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_long_texts_that_differ_at_the_end(spark):
    text = "long text " * 300_000
    docs = spark.createDataFrame([(1, text), (2, text + "!"), (3, text + " ")], "doc_id long, text string")
    assert {r.doc_id: (r.keep_id, r.kept) for r in exact_copies(docs).collect()} == {1: (3, False), 2: (2, True), 3: (3, True)}


def test_an_empty_table_gives_no_rows(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
