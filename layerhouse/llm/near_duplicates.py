"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Every document is a set of word shingles with a MinHash signature. Each
coordinate-value pair is a posting key. Two documents above the similarity
threshold agree on most coordinates, so they must meet under one of each
other's rarest keys: only that prefix is posted, and keys held by a single
document are skipped altogether. Pairs that meet are kept if enough of their
coordinates collide, then confirmed on the full shingle sets.

Keys that many documents share are never expanded into pairs. Their
documents are posted again under the rarest of their own shingles, which
separates those that merely share a passage or a template. What is still
crowded is compared with its most typical member, the leader. If two similar
documents differ from the leader in nothing alike, each of them is so close
to the leader that it is linked with it. So only a document that is not
linked with the leader still has to meet others, namely those that share
enough differences (extra shingles, or missing ones) with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.llm.components import linked_components
from layerhouse.llm.textbytes import SMALL_SLICE, U64, list_array, mixed, odd_constants, row_minima, shingles_of, text_slices, words_of
from layerhouse.operators.staging import computed_once, staging_folder

COORDINATES = 32
_COORDINATE_CODES = odd_constants(3, COORDINATES)


def least_matches(percent: int) -> int:
    """Coordinates that a pair of this similarity agrees on, but for one pair in a million (16 of 32 at 85 percent)."""
    alike, fewer = percent / 100, 0.0
    for n in range(COORDINATES):
        fewer += math.comb(COORDINATES, n) * alike**n * (1 - alike) ** (COORDINATES - n)
        if fewer > 1e-6:
            return max(1, n)
    return COORDINATES


def _distinct_per_row(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1), SMALL_SLICE):
                hashes, bounds = shingles_of(words_of(texts), words)
                signature = np.empty((len(bounds) - 1, COORDINATES), np.int32)
                for k, code in enumerate(_COORDINATE_CODES):
                    signature[:, k] = row_minima(((hashes * code) >> U64(33)).astype(np.int32), bounds, 0)
                sets = _distinct_per_row(hashes, bounds)
                flat = pa.array(signature.ravel(), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=U64) for s in sets], U64).view(np.int64)),
                    pa.array(np.array([mixed(s ^ _COORDINATE_CODES[0]).sum(dtype=U64) for s in sets], U64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, COORDINATES, dtype=np.int32)), flat),
                ], names=["doc_id", "n_shingles", "set_sum", "set_mix", "signature"])
    return run


def _shingle_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1), SMALL_SLICE):
                sets = _distinct_per_row(*shingles_of(words_of(texts), words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(sets)), list_array([s.view(np.int64) for s in sets], pa.int64())],
                    names=["id", "shingles"])
    return run


def _pairs_within(groups: DataFrame) -> DataFrame:
    """All pairs (x, y) of the members of each group; groups are small."""
    return groups.select("members", F.posexplode("members").alias("at", "x")).select(
        "x", F.explode(F.slice("members", F.col("at") + 2, F.size("members"))).alias("y"))


def _rarest(postings: DataFrame, key: str, length: Column) -> DataFrame:
    """Each document's rarest ``length`` keys that other documents hold too, and how many keys only it holds.

    ``length`` may use ``n_keys``, the document's number of keys.
    """
    held = postings.groupBy(key).agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    return postings.join(held, key).groupBy("id").agg(
        F.first("n_keys").alias("n_keys"), F.sort_array(F.collect_list(F.struct("holders", key))).alias("shared")
    ).withColumn("alone", F.col("n_keys") - F.size("shared")).select(
        "id", "n_keys", "alone", F.explode(F.slice("shared", F.lit(1), F.greatest(F.lit(0), length - F.col("alone")).cast("int"))).alias("s")
    ).select("id", "n_keys", "alone", f"s.{key}")


def similar_links(texts: DataFrame, percent: int = 85, words: int = 5, crowd: int = 16) -> tuple[DataFrame, DataFrame]:
    """Signatures of ``texts`` (doc_id, text) and the links between different shingle sets.

    Returns ``(documents, links)``. ``documents`` has doc_id, n_shingles and
    ``id``, the smallest doc_id with the same shingle set (NULL without
    shingles). ``links`` (a, b) connect such ids; two sets with
    100 * intersection >= ``percent`` * union are connected, directly or
    through others. Keys held by more than ``crowd`` documents are resolved
    through leaders instead of pairs.
    """
    spark = texts.sparkSession
    least = least_matches(percent)
    folder = staging_folder(spark, "near-duplicates")
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = computed_once(texts.mapInArrow(
        _signatures(words), "doc_id long, n_shingles long, set_sum long, set_mix long, signature array<int>"), purpose="signatures")
    same = ["n_shingles", "set_sum", "set_mix"]
    sets = computed_once(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
            F.min("doc_id").alias("id"), F.first("signature").alias("signature")), purpose="sets")

    # Meet under the rarest signature coordinates.
    coordinates = sets.select("id", F.lit(COORDINATES).alias("n_keys"), F.posexplode("signature").alias("k", "v")).select(
        "id", "n_keys", (F.shiftleft(F.col("k").cast("long"), 32) + F.col("v")).alias("key"))
    met = computed_once(
        _rarest(coordinates, "key", F.lit(COORDINATES - least + 1)).select("id", "key").join(sets.select("id", "signature"), "id"),
        purpose="postings")
    holders = met.groupBy("key").agg(F.count(F.lit(1)).alias("holders"))
    few = met.join(holders.where(F.col("holders").between(2, crowd)), "key")
    pairs = _pairs_within(few.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("id", "signature"))).alias("members")))
    matches = F.size(F.filter(F.arrays_zip(F.col("x.signature").alias("p"), F.col("y.signature").alias("q")), lambda c: c.p == c.q))
    pairs.where(matches >= least).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct().write.parquet(f"{folder}/pairs/0")
    pairs = spark.read.schema("a long, b long").parquet(f"{folder}/pairs/0")
    crowded = met.join(holders.where(F.col("holders") > crowd), "key").select("id").distinct().withColumn("crowded", F.lit(True))

    # Full shingle sets of the documents still in question.
    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(crowded, "id", "full").select(
        "id", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    full = computed_once(
        texts.join(asked, F.col("doc_id") == F.col("id"), "left_semi").mapInArrow(_shingle_sets(words), "id long, shingles array<long>")
        .dropDuplicates(["id"]).join(asked, "id"), purpose="shingles")

    def compared(pairs: DataFrame) -> DataFrame:
        """Pairs with both full sets and whether they are similar."""
        both = pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("p")), "a").join(
            full.select(F.col("id").alias("b"), F.col("shingles").alias("q")), "b")
        shared = F.size(F.array_intersect("p", "q"))
        return both.withColumn("similar", 100 * shared >= percent * (F.size("p") + F.size("q") - shared))

    # Crowded documents meet under their rarest shingles: similar sets share one of so many.
    size = F.col("n_keys")
    postings = _rarest(
        full.where("crowded").select("id", F.size("shingles").alias("n_keys"), F.explode("shingles").alias("key")),
        "key", size - F.ceil(size * percent / 100) + 1)
    # Similar sizes fall into one class or neighbouring ones.
    size_class = F.floor(F.log(F.col("n_keys").cast("double")) / math.log(100 / percent))
    postings = postings.select("id", "alone", F.explode(F.array(size_class, size_class + 1)).alias("class"), "key").select(
        "id", "alone", F.xxhash64("class", "key").alias("key"))
    postings = computed_once(postings, purpose="postings")
    groups = postings.groupBy("key").agg(F.count(F.lit(1)).alias("holders"), F.min(F.struct("alone", "id")).alias("leader")).where("holders > 1")
    few = postings.join(groups.where(F.col("holders") <= crowd), "key").groupBy("key").agg(F.sort_array(F.collect_set("id")).alias("members"))
    _pairs_within(few).select(F.col("x").alias("a"), F.col("y").alias("b")).distinct().write.parquet(f"{folder}/pairs/1")

    # Crowds: link with the leader, then meet under shared differences from it.
    stars = compared(postings.join(groups.where(F.col("holders") > crowd), "key").where("id != leader.id").select(
        F.col("leader.id").alias("a"), F.col("id").alias("b")).distinct())
    extra, lacking = F.array_except("q", "p"), F.array_except("p", "q")
    followers = computed_once(stars.select(
        F.col("a").alias("leader"), F.col("b").alias("id"), "similar", F.size("q").alias("size"), extra.alias("extra"), lacking.alias("lacking")
    ).withColumn("common", F.col("size") - F.size("extra")).withColumn("close", 100 * F.col("common") >= percent * F.col("size")), purpose="followers")
    followers.where("similar").select(F.col("leader").alias("a"), F.col("id").alias("b")).write.parquet(f"{folder}/links/0")
    missing = F.when(F.col("close"), F.col("lacking")).otherwise(F.array().cast("array<bigint>"))
    sides = ["id", "size", "common", "close", (F.size("extra") + F.size("lacking")).alias("apart"), F.size(missing).alias("missing")]
    differences = followers.select("leader", "similar", F.struct(*sides).alias("x"), F.explode(F.concat(
        F.transform("extra", lambda k: F.struct(k.alias("key"), F.lit(True).alias("extra"))),
        F.transform(missing, lambda k: F.struct(k.alias("key"), F.lit(False).alias("extra"))))).alias("d")).select("leader", "d.*", "x", "similar")
    sizes = F.col("x.size") + F.col("y.size")
    least_common = F.when(
        F.col("x.close") & F.col("y.close"), (F.col("x.apart") + F.col("y.apart") - sizes * ((100 - percent) / (100 + percent))) / 2
    ).otherwise(sizes * (percent / (100 + percent)) - F.least("x.common", "y.common")) - 1e-6
    # Missing shingles count only for pairs that could do without a common extra one.
    most_missing = F.least("x.missing", "y.missing")
    may_lack = least_common <= most_missing
    met = differences.where("not similar").drop("similar").join(
        differences.withColumnsRenamed({"x": "y", "similar": "y_similar"}), ["leader", "key", "extra"]
    ).where((F.col("y_similar") | (F.col("x.id") < F.col("y.id"))) & (F.col("extra") | may_lack))
    shared = F.count_if("extra") + F.when(may_lack, F.count_if(~F.col("extra"))).otherwise(most_missing)
    met.groupBy("leader", "x", "y").agg(shared.alias("shared")).where(F.col("shared") >= least_common).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct().write.parquet(f"{folder}/pairs/2")

    pairs = spark.read.schema("a long, b long").parquet(*[f"{folder}/pairs/{i}" for i in range(3)])
    compared(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()).where("similar").select("a", "b").write.parquet(f"{folder}/links/1")
    links = spark.read.schema("a long, b long").parquet(f"{folder}/links/0", f"{folder}/links/1")
    return signed.join(sets.drop("signature"), same, "left").select("doc_id", "n_shingles", "id"), links


def near_duplicate_groups(docs: DataFrame, percent: int = 85, words: int = 5) -> DataFrame:
    """Group documents whose shingle sets are alike: doc_id, n_shingles, component_id, kept.

    Words are runs of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return, with A-Z lower-cased; a document is the set of its distinct
    ``words``-word shingles, or one shingle of all its words if it has fewer.
    Documents are linked if 100 * intersection >= ``percent`` * union;
    ``component_id`` is the smallest doc_id reachable over links and ``kept``
    marks that document.

    One row is returned per input row. NULL, empty and blank texts are linked
    with nothing and kept. Rows without a doc_id are linked with nothing, and
    have no component_id and kept = true. Rows that repeat a doc_id are taken
    as one document; ``texts`` of a repeated doc_id that differ share its
    component. Other columns are ignored.
    """
    documents, links = similar_links(docs, percent, words)
    labels = linked_components(links).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id", "doc_id")
    return documents.join(labels, "id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
