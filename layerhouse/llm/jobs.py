"""Corpus jobs over a folder of tables: each reads ``<folder>/<table>.parquet`` and runs one operator over all of it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.exact_copies import exact_copies
from layerhouse.llm.fingerprints import fingerprints_with_edits
from layerhouse.llm.mixing import mixed_sources
from layerhouse.llm.near_duplicates import near_duplicate_groups
from layerhouse.llm.packing import pack_documents
from layerhouse.llm.quality import classify_quality
from layerhouse.llm.repeated_passages import repeated_passages
from layerhouse.llm.secret_scan import scan_secrets
from layerhouse.llm.token_counts import token_counts
from layerhouse.llm.tokenizer_alignment import aligned_texts, corpus_links
from layerhouse.llm.toxicity import classify_toxicity
from layerhouse.llm.vector_search import nearest_by_inner_product
from layerhouse.sources.tables import read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group stays."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document under the 50k byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints_with_edits(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the ``labels`` table."""
    return classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic passages of every document, learned from the ``labels`` table."""
    return classify_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, and which of them look live."""
    return scan_secrets(read_table(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 100 bytes or more that stand earlier in the corpus, removed from every document."""
    return repeated_passages(read_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding."""
    return nearest_by_inner_product(read_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of 2,048, 4,096 or 8,192 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's topic, its weight in the balanced mixture, and how many copies were drawn."""
    return mixed_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_words", "weight", "copies", "probability", "kept")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each group stays."""
    return exact_copies(read_table(spark, folder, "documents"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level BPE and the sentencepiece tokens of every document correspond, with a digest of the groups."""
    docs, tokenizers = read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"]
    texts = aligned_texts(docs, os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return corpus_links(docs, texts.withColumn("groups_sha256", digest).drop("groups"))
