"""Every corpus operator takes empty tables, NULLs, repeated rows, odd texts and columns with clashing names."""

import os

import pytest

from layerhouse.llm.fingerprints import fingerprints_with_edits
from layerhouse.llm.mixing import mixed_sources
from layerhouse.llm.near_duplicates import near_duplicate_groups
from layerhouse.llm.packing import pack_documents
from layerhouse.llm.quality import classify_quality
from layerhouse.llm.repeated_passages import repeated_passages
from layerhouse.llm.secret_scan import mask_secrets, scan_secrets
from layerhouse.llm.token_counts import token_counts
from layerhouse.llm.toxicity import classify_toxicity
from layerhouse.llm.vector_search import nearest_by_inner_product

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Names that the operators use for results or on the way to them.
CLASHING = ("id", "key", "score", "n_tokens", "component_id", "kept", "range", "topic", "live", "candidates", "text_key")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
TEXTS = [None, "", " \t\n", "one", "one two  three four", "ünï¢ode  spaces ", "word " * 60_000, "the same text twice in full", "the same text twice in full"]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, None, *["x"] * len(CLASHING)) for i, t, lang, source in rows], SCHEMA)


def odd_rows():
    rows = [(i, t, "en", "a") for i, t in enumerate(TEXTS)]
    return [*rows, rows[-1], (None, "no id here", None, None), (None, None, None, None), (3, "another text of a known id", None, "b")]


def labels(spark, rows):
    return spark.createDataFrame([(i, i % 2, i % 2) for i, *_ in rows if i is not None] + ([(None, None, None)] if rows else []), "doc_id long, quality int, toxic int")


OPERATORS = {
    "near duplicates": lambda s, d, r: near_duplicate_groups(d),
    "quality": lambda s, d, r: classify_quality(d, labels(s, r)),
    "toxicity": lambda s, d, r: classify_toxicity(d, labels(s, r)),
    "secrets": lambda s, d, r: scan_secrets(d),
    "masking": lambda s, d, r: mask_secrets(d),
    "passages": lambda s, d, r: repeated_passages(d),
    "tokens": lambda s, d, r: token_counts(d, VOCABULARY),
    "fingerprints": lambda s, d, r: fingerprints_with_edits(d),
    "mixing": lambda s, d, r: mixed_sources(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_every_document(spark, name):
    rows = odd_rows()
    found = OPERATORS[name](spark, documents(spark, rows), rows).select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark, documents(spark, []), []).collect() == []


def test_packing_leaves_out_only_texts_without_tokens(spark):
    rows = odd_rows()
    found = pack_documents(documents(spark, rows), VOCABULARY).collect()
    tokens = token_counts(documents(spark, rows), VOCABULARY).collect()
    assert sum(r.n_tokens for r in found) == sum(r.n_tokens for r in tokens)
    assert pack_documents(documents(spark, []), VOCABULARY).collect() == []


def test_vectors_that_cannot_be_compared_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (None, [1.0, 1.0]), (5, [1.0]), (6, [])]
    found = nearest_by_inner_product(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 5, 65536), (0, 2, 6, 0)]
    assert nearest_by_inner_product(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
