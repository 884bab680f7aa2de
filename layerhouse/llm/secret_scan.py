"""Secrets in texts, told apart from widely copied examples by who holds them.

Candidate values are found by pattern. Over the whole corpus, each value's
hash is counted by distinct repositories and by distinct owners. A value that
many owners hold is an example everybody copied; one that stays with few
owners and mixes letters with digits looks live. All of it is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.operators.staging import computed_once

#: Pattern, group that holds the value, least length of the value, in the order in which kinds are listed.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
MASK = "[secret]"
#: Matches that are folded at a time; a text full of matches is taken in blocks.
BLOCK_MATCHES = 500
_SPANS = "array<struct<start: int, place: int, stop: int, kind: string, opens: int, digest: string>>"
_LIVE = "array<struct<start: int, stop: int>>"


def _spans(text: Column, place: int, kind: str, matches: Column, values: Column) -> Column:
    """Matches with their positions, summed up from the texts between them."""
    pattern, _, least = KINDS[kind]
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"), values.alias("value"))

    def add(found: Column, part: Column) -> Column:
        start = found.at + F.char_length(part.gap)
        stop = start + F.char_length(part.match)
        mixed = part.value.rlike("[0-9]") & part.value.rlike("[A-Za-z]")
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), stop.alias("stop"), F.lit(kind).alias("kind"),
            (stop - F.char_length(part.value)).alias("opens"), F.when(mixed, F.sha2(part.value, 256)).alias("digest"))
        return F.struct(stop.alias("at"), F.when(F.char_length(part.value) >= least, F.array_append(found.spans, span)).otherwise(found.spans).alias("spans"))

    def add_block(blocks: Column, first: Column) -> Column:
        none = F.struct(F.element_at(blocks, -1).at.alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.array_append(blocks, F.aggregate(F.slice(parts, first, BLOCK_MATCHES), none, add))

    begin = F.array(F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")))
    blocks = F.aggregate(F.sequence(F.lit(1), F.size(matches), F.lit(BLOCK_MATCHES)), begin, add_block)
    return F.when(F.size(matches) > 0, F.flatten(F.transform(blocks, lambda b: b.spans))).otherwise(F.array().cast(_SPANS))


def secret_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``candidates``: every match of the patterns by start and kind (start, place, stop, kind, opens, digest).

    The value lies from ``opens`` to ``stop``; of the value itself only a
    digest is kept, and none of a plain number or word. Matches of one kind do
    not overlap; those of different kinds may. NULL texts have none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.withColumns({f"__{k}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, (p, _, _) in KINDS.items()})
    found = found.withColumn("__values", F.when(F.size("__assign") > 0, F.regexp_extract_all(text, F.lit(KINDS["assign"][0]), F.lit(2))).otherwise(F.col("__assign")))
    spans = [_spans(text, i, k, F.col(f"__{k}"), F.col("__values" if k == "assign" else f"__{k}")) for i, k in enumerate(KINDS)]
    return found.withColumn("candidates", F.array_sort(F.concat(*spans))).drop("__values", *(f"__{k}" for k in KINDS))


def live_spans(found: DataFrame, owner: str, repository: str, example_owners: int) -> DataFrame:
    """Where each text (``text_key``) holds values of few owners (``live``: start, stop), from candidates over the whole corpus.

    A value held by ``example_owners`` distinct owners or more is a copied
    example. So is one of fewer owners that ten times as many repositories
    hold, not counting those of the owner with most: however often one owner
    repeats a value, it stays that owner's. A value without letters or without
    digits is a plain number or word.
    """
    values = found.where(F.size("candidates") > 0).select(
        "text_key", F.col(owner).alias("owner"), F.col(repository).alias("repository"), F.explode("candidates").alias("c")
    ).where("c.digest is not null").select("text_key", "owner", "repository", "c.digest", F.struct(F.col("c.opens").alias("start"), "c.stop").alias("span"))
    held = values.groupBy("digest", "owner", "repository").agg(F.lit(1).alias("n")).groupBy("digest", "owner").agg(F.sum("n").alias("repositories"))
    held = held.groupBy("digest").agg(F.count(F.lit(1)).alias("owners"), (F.sum("repositories") - F.max("repositories")).alias("elsewhere"))
    live = held.where((F.col("owners") < example_owners) & (F.col("elsewhere") < 10 * example_owners))
    return values.select("text_key", "digest", "span").distinct().join(live.select("digest"), "digest").groupBy("text_key").agg(
        F.sort_array(F.collect_set("span")).alias("live"))


def _masked(text: Column, live: Column) -> Column:
    """``text`` with ``MASK`` for every stretch of overlapping live spans, and for their values wherever else they stand."""
    def cut(start: Column, stop: Column) -> Column:
        return F.substring(text, start + 1, stop - start)

    def add(done: Column, span: Column) -> Column:
        apart = F.concat(done.text, cut(done.at, span.start), F.lit(MASK))
        return F.struct(F.greatest(done.at, span.stop).alias("at"), F.when(span.start >= done.at, apart).otherwise(done.text).alias("text"))

    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(live, none, add, lambda done: F.concat(done.text, cut(done.at, F.char_length(text))))
    values = F.array_distinct(F.transform(live, lambda s: F.struct((s.start - s.stop).alias("length"), cut(s.start, s.stop).alias("value"))))
    return F.aggregate(F.array_sort(values), masked, lambda t, v: F.replace(t, v.value, F.lit(MASK)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = 5) -> DataFrame:
    """Find secrets in every text: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live.

    The counts are matches of each pattern, and base_sha256 is the hash of
    their ``kind:start:end`` list. ``spans`` lists the same and adds a span of
    kind ``live`` over each value that looks like a live credential of few
    owners; positions count code points and ends are exclusive. NULL and empty
    texts have none. One row is returned per input row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(owner).alias("__owner"), F.col(repository).alias("__repository"))
    found = computed_once(secret_candidates(texts).withColumn("text_key", F.md5("text")).drop("text"), purpose="secrets")
    marked = found.join(live_spans(found, "__owner", "__repository", example_owners), "text_key", "left")
    base, live = F.col("candidates"), F.coalesce("live", F.array().cast(_LIVE))
    added = F.transform(live, lambda s: F.struct(
        s.start.alias("start"), F.lit(len(KINDS)).alias("place"), s.stop.alias("stop"), F.lit("live").alias("kind"),
        s.start.alias("opens"), F.lit(None).cast("string").alias("digest")))
    return marked.select(
        "doc_id", *(_count(base, kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.array_sort(F.concat(base, added))).alias("spans"), F.size(live).cast("long").alias("n_live"))


def mask_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = 5) -> DataFrame:
    """``docs`` with every live-looking secret in ``text`` replaced by ``[secret]``; copied examples and all else stay.

    Secrets that overlap are replaced as one. NULL and empty texts stay as
    they are, and so do all other columns.
    """
    texts = docs.select(F.col(owner).alias("__owner"), F.col(repository).alias("__repository"), "text")
    found = computed_once(
        secret_candidates(texts).withColumn("text_key", F.md5("text")).where(F.size("candidates") > 0).drop("text"), purpose="secrets")
    live = live_spans(found, "__owner", "__repository", example_owners).withColumnsRenamed({"text_key": "__key", "live": "__live"})
    return docs.join(live, F.md5("text") == F.col("__key"), "left").withColumn(
        "text", F.when(F.col("__live").isNotNull(), _masked(F.col("text"), F.col("__live"))).otherwise(F.col("text"))).drop("__key", "__live")
