"""Connected components of a bipartite id-key graph by label propagation.

Every id starts labelled with itself. Each round, a key takes the smallest
label among its ids and an id takes the smallest label among its keys (and
its own); then all ids sharing a label take the smallest label any of them
reached (tree hooking), and every id jumps to its label's label (pointer
jumping). Every group of ids sharing a label thus merges with its smallest
neighbouring group each round, so a long chain of ids is resolved in a
number of rounds that grows with the logarithm of its length rather than
with its length. Rounds repeat until no label changes. Each round is three
map-side combined ``min`` aggregations and four skew-safe lookups, so a key
shared by a large share of ids, or a label shared by a whole large
component, costs one partial row per map task, not one task of all its
edges. Each round's labels are written as a table under
``spark.checkpoint.dir`` and read back, so lineage and plan statistics stay
the size of one round and retries never replay earlier rounds; a round's
table is removed once the next round no longer reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.operators.joins import left_lookup
from layerhouse.operators.staging import RoundTables


def min_label_components(
    edges: DataFrame,
    node: str,
    link: str,
    max_rounds: int | None = None,
) -> DataFrame:
    """Label every ``node`` with the smallest ``node`` of its connected component.

    ``edges`` holds (node, link) pairs; nodes are linked when they share a
    link value. Returns (node, component) for every node in ``edges``.
    With ``max_rounds`` set, raises if the labels still change after that
    many rounds; by default rounds continue until the labels are stable.
    """
    spark = edges.sparkSession
    rounds = RoundTables(spark, "components")
    e = rounds.write(
        edges.select(node, link).where(F.col(node).isNotNull() & F.col(link).isNotNull()).dropDuplicates()
    )
    labels = rounds.write(e.select(node).distinct().withColumn("label", F.col(node)))
    round_no = 0
    while max_rounds is None or round_no < max_rounds:
        round_no += 1
        with_label = left_lookup(e, labels.withColumnRenamed(node, "__n"), node, "__n", ["label"])
        link_label = with_label.groupBy(link).agg(F.min("label").alias("link_label"))
        proposed = left_lookup(e, link_label.withColumnRenamed(link, "__l"), link, "__l", ["link_label"])
        best = proposed.groupBy(node).agg(F.min("link_label").alias("proposed"))
        stepped = labels.join(best, node, "left").select(
            node, "label", F.least(F.col("label"), F.coalesce("proposed", "label")).alias("step")
        )
        # Tree hooking: every id sharing a label takes the smallest step any of them reached.
        tree = stepped.groupBy("label").agg(F.min("step").alias("__tree"))
        hooked = left_lookup(stepped, tree.withColumnRenamed("label", "__t"), "label", "__t", ["__tree"]).select(
            node, F.least(F.col("step"), F.col("__tree")).alias("label")
        )
        # Pointer jumping: take the label of the label (labels are nodes of the same component).
        parent = hooked.select(F.col(node).alias("__p"), F.col("label").alias("__pl"))
        jumped = left_lookup(hooked, parent, "label", "__p", ["__pl"])
        new = jumped.select(node, F.least(F.col("label"), F.coalesce("__pl", "label")).alias("label"))
        new = rounds.write(new)
        changed = new.alias("n").join(labels.alias("o"), node).where(F.col("n.label") != F.col("o.label"))
        done = changed.limit(1).count() == 0
        labels = new
        # Keep the edges (first table) and the newest labels; earlier rounds are no longer read.
        for path in rounds.written[1:-1]:
            rounds.remove(path)
        if done:
            rounds.remove(rounds.written[0])
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"labels still changing after {max_rounds} rounds")
