"""Mix sources to target weights by raking, then sample documents.

Words are summed by source, language and topic. Iterative proportional
fitting scales these cells until the totals of every source, language and
topic meet their targets at once. A cell's factor says how often each of its
documents is wanted. Topics are clusters of word use, fitted on all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerhouse.llm.textbytes import SMALL_SLICE, U64, TextSlice, text_slices, words_of
from layerhouse.operators.staging import RoundTables, computed_once

TOPICS = 8
FEATURES = 256
#: Word use is kept in whole parts of its largest value, so sums don't depend on their order.
PARTS = 65_535
#: Rows of word use that are compared with the centres at a time.
POINTS = 1_000
COLUMNS = ("source", "lang", "topic")
#: More cells than this are raked as tables.
CELLS_IN_MEMORY = 50_000
#: How often a document of a scarce class may be repeated.
MOST_COPIES = 4.0
#: Stands for all values that given targets leave out.
REST = "(other)"


def word_use(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Share of each hashed word in every text, by square root, and the number of words."""
    words = words_of(texts)
    counts = np.diff(words.bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    use = np.bincount(row * FEATURES + (words.hashes >> U64(56)).astype(np.int64), minlength=len(counts) * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(use / np.maximum(counts, 1)[:, None]), counts


def fit_topics(docs: DataFrame, rounds: int = 20) -> np.ndarray:
    """Centres of the word use of all ``docs``, by k-means over angles; equal word use counts once.

    Word use is stored once, and every round sums it by nearest centre where
    it lies. First centres are drawn in proportion to their distance from the
    centres before, by a hash of the word use.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0), SMALL_SLICE):
                use, counts = word_use(texts)
                parts = np.rint(use[counts > 0] * PARTS).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([pa.array([u.tobytes() for u in parts], pa.binary())], names=["use"])

    def points_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for first in range(0, batch.num_rows, POINTS):
                part = batch.slice(first, POINTS)
                yield part, np.frombuffer(b"".join(part.column(0).to_pylist()), np.uint16).reshape(-1, FEATURES).astype(np.float64)

    points = computed_once(docs.select(F.col("text").cast("string")).mapInArrow(measure, "use binary").distinct(), purpose="word-use")
    centres = np.zeros((0, FEATURES))

    def draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in points_of(batches):
            far = 1 - (found @ centres.T / PARTS).max(axis=1, initial=0)
            chance = (part.column(1).to_numpy().astype(np.float64) + 1) / (1 << 52)
            turn = np.where(far > 1e-6, -np.log(chance) / np.maximum(far, 1e-6), np.inf)
            first = int(np.argmin(turn))
            yield pa.RecordBatch.from_arrays([pa.array(turn[first:first + 1]), part.column(0).slice(first, 1)], names=["turn", "use"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centres), FEATURES))
        for _, found in points_of(batches):
            total += np.eye(len(centres))[np.argmax(found @ centres.T, axis=1)].T @ found
        topic, feature = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(topic), pa.array(feature), pa.array(total[topic, feature].astype(np.int64))], names=["topic", "feature", "total"])

    while len(centres) < TOPICS:
        drawn = points.select("use", F.pmod(F.xxhash64("use", F.lit(len(centres))), F.lit((1 << 52) - 1)).alias("draw"))
        best = drawn.mapInArrow(draws, "turn double, use binary").where(F.col("turn") < float("inf")).orderBy("turn", "use").first()
        if best is None:
            break
        centre = np.frombuffer(best.use, np.uint16).astype(np.float64)
        centres = np.vstack([centres, centre / np.linalg.norm(centre)])
    if not len(centres):
        return np.zeros((1, FEATURES))
    for _ in range(rounds):
        before, total = centres, np.zeros(centres.shape)
        for row in points.mapInArrow(sums, "topic long, feature long, total long").groupBy("topic", "feature").agg(F.sum("total").alias("total")).collect():
            total[row.topic, row.feature] = row.total
        norms = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(norms > 0, total / np.maximum(norms, 1), before)
        if np.abs(centres - before).max() < 1e-3:
            break
    return centres


def with_topics(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """``docs`` with ``topic``, the nearest centre of word use, and ``n_words``."""
    docs = docs.drop("topic", "n_words")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(at), SMALL_SLICE):
                use, counts = word_use(texts)
                topics = pa.array([str(t) for t in np.argmax(use @ centres.T, axis=1)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(texts.first, len(counts)).columns, topics, pa.array(counts)], names=[*batch.schema.names, "topic", "n_words"])
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("topic", T.StringType()), T.StructField("n_words", T.LongType())]))


def rake(cells: np.ndarray, classes: list[np.ndarray], targets: list[np.ndarray], most: float = np.inf, rounds: int = 500) -> np.ndarray:
    """Scale cell totals until the share of every class meets its target; ``classes`` number each cell's class by dimension.

    No cell grows to more than ``most`` times its share. Cells at this limit
    stay there while the others make up for them as far as they can.
    """
    share = cells / max(cells.sum(), 1e-300)
    fitted = share
    for _ in range(rounds):
        before = fitted
        for at, target in zip(classes, targets):
            have = np.bincount(at, fitted, len(target))
            fitted = np.minimum(fitted * np.divide(target, have, out=np.ones(len(target)), where=have > 0)[at], most * share)
        if np.abs(fitted - before).max(initial=0) < 1e-12:
            break
    return fitted


def raked_tables(cells: DataFrame, most: float = float("inf"), rounds: int = 500) -> DataFrame:
    """:func:`rake` for any number of cells: ``cells`` (a goal beside each column, and words) with ``fitted`` shares."""
    tables = RoundTables(cells.sparkSession, "raking")
    total = cells.agg(F.sum("words")).first()[0]
    fitted = tables.write(cells.withColumn("share", F.col("words") / total).withColumn("fitted", F.col("share")))
    for _ in range(rounds):
        fitted = fitted.withColumn("before", F.col("fitted"))
        for c in COLUMNS:
            have = F.sum("fitted")
            factors = fitted.groupBy(c).agg(F.when(have > 0, F.first(f"{c}_goal") / have).otherwise(1.0).alias("factor"))
            scaled = F.least(F.col("fitted") * F.col("factor"), F.col("share") * F.lit(most))
            fitted = tables.write(fitted.join(factors, c).withColumn("fitted", scaled).drop("factor"))
            tables.remove(tables.written[0])
        change = fitted.agg(F.max(F.abs(F.col("fitted") - F.col("before")))).first()[0]
        fitted = fitted.drop("before")
        if change < 1e-9:
            break
    return fitted


def with_goal(cells: DataFrame, column: str, given: dict[str, float] | None, exponent: float) -> DataFrame:
    """``cells`` with the target share of each one's value of ``column``, among values that have words."""
    have = cells.groupBy(column).agg(F.sum("words").alias("have"))
    if given is None:
        goal = F.pow("have", F.lit(exponent))
    else:
        shares = {REST: max(0.0, 1 - sum(given.values()))} | given
        goal = F.coalesce(F.create_map(*(F.lit(x) for pair in shares.items() for x in (pair[0], float(pair[1]))))[F.col(column)], F.lit(0.0))
    goals = have.select(column, goal.alias("goal"))
    total = goals.agg(F.sum("goal")).first()[0] or 1.0
    return cells.join(goals.select(column, (F.col("goal") / total).alias(f"{column}_goal")), column)


def cell_weights(cells: DataFrame, most: float) -> DataFrame:
    """How often a document of each cell is wanted, at most ``most`` times: its fitted share over its present one."""
    if cells.count() > CELLS_IN_MEMORY:
        total = cells.agg(F.sum("words")).first()[0]
        return raked_tables(cells, most).select(*COLUMNS, (F.col("fitted") * total / F.col("words")).alias("weight"))
    rows = cells.collect()
    words, classes, goals = np.array([r.words for r in rows]), [], []
    for c in COLUMNS:
        goal = {r[c]: r[f"{c}_goal"] for r in rows}
        number = {name: i for i, name in enumerate(goal)}
        classes.append(np.array([number[r[c]] for r in rows], np.int64))
        goals.append(np.array(list(goal.values())))
    weights = rake(words, classes, goals, most) * words.sum() / words
    schema = T.StructType([*(T.StructField(c, T.StringType()) for c in COLUMNS), T.StructField("weight", T.DoubleType())])
    return F.broadcast(cells.sparkSession.createDataFrame([(*(r[c] for c in COLUMNS), float(w)) for r, w in zip(rows, weights)], schema))


def mixed_sources(
    docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, exponent: float = 0.5, share: float = 1.0, seed: int = 1,
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """``docs`` with topic, n_words, weight, copies, probability and kept, drawn so that word totals meet the targets.

    ``targets`` gives wanted shares by column (source, lang, topic) and value;
    values left out share what remains. A column without targets is tempered:
    shares are raised to ``exponent``. ``weight`` is how often a document is
    wanted: 1 throughout if the targets are met already, less where there is
    too much and more where there is too little. ``copies`` is its whole part
    and a draw for the fraction, so a scarce class counts more than once.
    ``probability`` is the chance of one copy or more, and ``kept`` says if
    there is one. No document is wanted more than ``most_copies`` times: classes
    too scarce for their target stay below it, and the others share what is
    left. ``share`` scales all weights: the copies have about that
    share of the words of ``docs``. If targets contradict each other, as when
    a source has one language only, the topics' are met.

    The draw depends on a row's doc_id and text and on ``seed``, not on
    partitions. NULL sources and languages are a value of their own. Texts
    without words weigh nothing and have weight ``share`` where their cell has
    no words at all. Columns of ``docs`` named like the added ones are replaced.
    """
    rows = with_topics(docs.drop("weight", "copies", "probability", "kept"), fit_topics(docs))
    classed = {}
    for c in COLUMNS:
        value, given = F.coalesce(F.col(c).cast("string"), F.lit("(none)")), (targets or {}).get(c)
        classed[c] = F.when(value.isin(list(given)), value).otherwise(F.lit(REST)) if given else value
    cells = computed_once(
        rows.groupBy(*(classed[c].alias(c) for c in COLUMNS)).agg(F.sum("n_words").cast("double").alias("words")).where("words > 0"), purpose="totals")
    for c in COLUMNS:
        cells = with_goal(cells, c, (targets or {}).get(c) or None, exponent)
    weights = cell_weights(computed_once(cells, purpose="goals"), most_copies).withColumnsRenamed({c: f"__{c}" for c in COLUMNS})

    keys = [f"__{c}" for c in COLUMNS]
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    whole = F.floor("weight")
    return rows.withColumns({f"__{c}": classed[c] for c in COLUMNS}).join(weights, keys, "left").drop(*keys).withColumn(
        "weight", F.coalesce("weight", F.lit(1.0)) * share
    ).withColumn("copies", (whole + (draw < F.col("weight") - whole).cast("int")).cast("int")).withColumns(
        {"probability": F.least("weight", F.lit(1.0)), "kept": F.col("copies") > 0})
