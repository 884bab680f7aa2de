"""Equal texts found by naming: every text gets one integer that no other text has.

Texts are cut into blocks of a fixed size. All different blocks of the corpus
are sorted and numbered, and each number names its block. Then the names of
adjacent blocks are paired, the different pairs are sorted and numbered in
turn, and so on until one name is left of each text. Two texts have the same
last name, after as many rounds, exactly if they are equal.

Only different blocks are sorted, so a text with many copies weighs no more
than any other. A block finds its name by 128 bits of hashes instead of by its
characters, which would have to be shuffled once more; should two different
blocks of the corpus ever share these bits, blocks are looked up by their
characters as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.operators.joins import left_lookup
from layerhouse.operators.staging import RoundTables

BLOCK_CHARACTERS = 8192
BLANKS = r"[\x20\x09-\x0D]+"


def block_hashes(block: Column) -> list[Column]:
    """128 bits that stand for a block in lookups."""
    return [F.xxhash64(block), F.xxhash64(F.lit("second"), block)]


def _named(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """Different keys, sorted, with an integer name each; a repeated task gives the same names."""
    return distinct.sortWithinPartitions(*keys).select(*keys, F.monotonically_increasing_id().alias("name"))


def text_names(
    texts: DataFrame, tables: RoundTables, block_characters: int = BLOCK_CHARACTERS,
    hashes: Callable[[Column], list[Column]] = block_hashes,
) -> tuple[DataFrame, DataFrame]:
    """Name texts by their contents.

    ``texts`` has a column ``text`` without NULLs; its other columns are kept.
    Returns them with ``row`` (unique), and the names: row, level, name, where
    equal texts have equal (level, name).
    """
    parts = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_characters}}}"), F.lit(0)))
    probes = [f"h{i}" for i in range(len(hashes(F.lit(""))))]

    def probed(block: Column) -> list[Column]:
        return [h.alias(n) for n, h in zip(probes, hashes(block))]

    distinct = texts.select(F.explode(parts).alias("block")).select(*probed(F.col("block")), "block").distinct()
    names = tables.write(_named(distinct, [*probes, "block"]).drop("block"))
    keys = list(probes)
    if not names.groupBy(*probes).count().where("count > 1").isEmpty():
        keys.append("block")
        names = tables.write(_named(distinct, keys))
    blocks = F.transform(parts, lambda b: F.struct(*probed(b), *([b.alias("block")] if "block" in keys else [])))
    others = [c for c in texts.columns if c != "text"]
    rows = tables.write(texts.select(F.monotonically_increasing_id().alias("row"), *others, blocks.alias("blocks")))

    left = rows.select("row", F.size("blocks").alias("size"), F.posexplode("blocks").alias("at", "b")).select(
        "row", "size", "at", *[F.col(f"b.{k}").alias(k) for k in keys])
    done, level = [], 0
    while True:
        current = tables.write(left_lookup(left, names, keys, keys, ["name"]).select("row", "size", "at", "name"))
        done.append(current.where("size = 1").select("row", F.lit(level).alias("level"), "name"))
        pairs = current.where("size > 1").groupBy("row", F.ceil(F.col("size") / 2).cast("int").alias("size"), F.shiftright("at", 1).alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"))
        left, keys, level = tables.write(pairs), ["first", "second"], level + 1
        if left.isEmpty():
            break
        names = tables.write(_named(left.select(*keys).distinct(), keys))
    finished = done[0]
    for more in done[1:]:
        finished = finished.unionByName(more)
    return rows.drop("blocks"), finished


def exact_copies(
    docs: DataFrame, block_characters: int = BLOCK_CHARACTERS, hashes: Callable[[Column], list[Column]] = block_hashes,
) -> DataFrame:
    """Group documents whose texts are equal apart from white space, and choose the one of each group that stays.

    White space is the space and the ASCII controls from tab to carriage
    return. The row with the most characters stays; of equally long ones the
    smallest doc_id, and of rows that repeat a doc_id any one. Returns doc_id,
    keep_id (doc_id of the row that stays), group_size, kept and text_sha256
    (of the text without white space).

    NULL counts as empty, and empty texts are equal to each other. One row is
    returned per input row; a missing doc_id comes after all others, and
    keep_id is NULL if the whole group has none. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.regexp_replace(text, BLANKS, "")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.char_length(text).cast("long").alias("n_chars"),
        F.sha2(bare.cast("binary"), 256).alias("text_sha256"), bare.alias("text"))
    rows, names = text_names(texts, RoundTables(docs.sparkSession, "names"), block_characters, hashes)
    named = rows.join(names, "row")
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    groups = named.groupBy("level", "name").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(order).alias("best"))
    groups = groups.select(
        "level", "name", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))
    found = left_lookup(named, groups, ["level", "name"], ["level", "name"], ["group_size", "keep_id", "keep_row"])
    return found.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
