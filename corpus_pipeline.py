"""From raw documents to packed training sequences, in stages that each write their result.

``STAGES`` lists the stages in order. Each takes the documents that the stage
before kept and returns those it keeps, with the columns of the documents
table; the last returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.mixing import mixed_sources
from layerhouse.llm.near_duplicates import near_duplicate_groups
from layerhouse.llm.packing import pack_documents
from layerhouse.llm.quality import fit_quality, quality_scores
from layerhouse.llm.samples import training_sample
from layerhouse.llm.secret_scan import mask_secrets
from layerhouse.operators.staging import staging_folder
from layerhouse.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the ``labels`` table, gives a score of 0.5 or more."""
    weights = fit_quality(training_sample(docs, read_table(spark, sf_dir, "labels"), "quality", 12_000))
    return quality_scores(docs, weights).where("score >= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group with a similarity of 0.8 or more; rows without a doc_id stay, repeated rows once."""
    dropped = near_duplicate_groups(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking secrets masked and ``n_chars`` brought up to date."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def draw_balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their target shares; scarce ones may come more than once."""
    drawn = mixed_sources(docs).where("kept")
    return drawn.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: one row per document piece with its sequence and position."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_live_secrets),
    ("mixing", draw_balanced_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``; each result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), staging_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
