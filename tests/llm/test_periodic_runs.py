"""Runs of repeating words against a check of every period at every place."""

import random
import re

import numpy as np

from layerhouse.llm.periodic_runs import find_runs, periodic_runs
from layerhouse.llm.textbytes import Words

DRAW = random.Random(11)


def every_run(words, least_words=6, least_repeats=4):
    """All runs, found by trying every period; a stretch counts once, under its smallest period."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        i = period
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            length = i - first + period
            if i > first and length >= max(least_words, least_repeats * period):
                found.setdefault((first - period, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(n, letters):
    words = []
    while len(words) < n:
        phrase = DRAW.choices(letters, k=DRAW.randint(1, 9))
        words += (phrase * DRAW.randint(1, 7))[:DRAW.randint(1, 60)]
    return words[:n]


def test_all_runs_of_random_rows_are_found():
    rows = [repetitive(DRAW.randint(0, 120), letters) for letters in ("a", "ab", "abc", "abcdefgh") for _ in range(150)]
    codes = {c: i for i, c in enumerate("abcdefgh")}
    bounds = np.cumsum([0, *map(len, rows)])
    flat = np.array([codes[w] for r in rows for w in r], np.uint64)
    for least_words, least_repeats in ((6, 4), (1, 3), (9, 5)):
        runs = find_runs(Words(flat, bounds, flat, flat), least_words, least_repeats)
        row = np.searchsorted(bounds, runs.start, side="right") - 1
        found = [[] for _ in rows]
        for r, *run in zip(row.tolist(), (runs.start - bounds[row]).tolist(), runs.length.tolist(), runs.period.tolist()):
            found[r].append(tuple(run))
        assert found == [every_run(r, least_words, least_repeats) for r in rows]


def test_runs_and_collapsed_texts(spark):
    texts = [None, "", " \n ", "one", "no no no no no", "no no no no no no", "So  so\tso so so so so it goes", "a b a b a b a b a\x0bc ü ü ü ü ü ü", "word " * 60_000,
             " ".join(repetitive(3000, ["ab", "é", "c"])), " ".join(f"w{i % 700}" for i in range(400_000))]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "ha " * 9, None, None), (4, texts[5], None, None)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(3)).collect()
    want = []
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 400_000, 700)] if i == 10 else [(0, 60_000, 1)] if i == 8 else every_run(words)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        want.append((str(i), len(words), runs, " ".join(w for j, w in enumerate(words) if j not in gone)))
    assert sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(want)


def test_an_empty_table_gives_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
