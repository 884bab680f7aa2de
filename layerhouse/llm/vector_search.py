"""Exact top-k inner products over an impact-ordered index of quantised vectors.

Every component of a block's vectors is a posting, kept in segments of one
dimension and one coarse value. For a query, a segment's impact is how far it
raises a score above the least that its dimension can give. Segments are
added up by descending impact. What is still to come bounds every score from
above, so the search stops once few vectors can still reach the best k, and
only these are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 16
BLOCK_QUERIES = 1_000
BLOCK_VECTORS = 25_000


class ImpactIndex:
    """Segments of a block of integer vectors, by dimension and coarse value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.least = vectors.min(axis=0)
        self.width = np.maximum((vectors.max(axis=0) - self.least) // LEVELS + 1, 1)
        coarse = (vectors - self.least) // self.width
        self.members, dims, lows = [], [], []
        for d in range(vectors.shape[1]):
            order = np.argsort(coarse[:, d], kind="stable")
            values, starts = np.unique(coarse[order, d], return_index=True)
            self.members += np.split(order, starts[1:])
            dims += [d] * len(values)
            lows += (self.least[d] + values * self.width[d]).tolist()
        self.dims, self.lows = np.array(dims), np.array(lows)

    def top(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The best k (score, id), ties to the smaller id; the query's own id takes no part."""
        edges = np.stack([self.lows * query[self.dims], (self.lows + self.width[self.dims] - 1) * query[self.dims]])
        low = edges.min(axis=0)
        base = np.full(len(query), np.iinfo(np.int64).max)
        np.minimum.at(base, self.dims, low)
        impact = low - base[self.dims]
        order = np.argsort(-impact, kind="stable")
        scores = np.full(len(self.ids), base.sum())
        slack = int(np.abs(query * (self.width - 1)).sum())
        possible = np.arange(len(self.ids))
        taken = k + np.count_nonzero(self.ids == own)  # the query's own rows may score best, but take no place
        step = max(1, len(order) // 12)
        for first in range(0, len(order), step):
            for s in order[first:first + step].tolist():
                if impact[s]:
                    scores[self.members[s]] += impact[s]
            rest = order[first + step:]
            to_come = np.zeros(len(query), np.int64)
            np.maximum.at(to_come, self.dims[rest], impact[rest])
            if len(scores) > taken:
                reached = np.partition(scores, len(scores) - taken)[len(scores) - taken]
                possible = np.flatnonzero(scores + (slack + to_come.sum()) >= reached)
            if len(possible) <= 20 * taken:
                break
        possible = possible[self.ids[possible] != own]
        exact = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -exact))[:k]
        return [(int(exact[i]), int(self.ids[possible[i]])) for i in best]


def nearest_by_inner_product(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of every query vector: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; each component x counts as
    floor(``scale`` * x). Queries are the rows whose vec_id is divisible by
    ``every``; all rows with another vec_id are candidates, and ties go to
    the smaller vec_id. Vectors that are NULL or hold a NULL or non-finite
    component take no part, nor do rows without a vec_id; shorter vectors
    are filled up with zeros. As candidates, rows that repeat a vec_id each
    count; as a query, a vec_id asks once, with the least of its vectors.
    Queries meet the candidates in blocks of bounded size.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(whole).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    n, queries = rows.agg(F.count(F.lit(1)), F.count_if(F.col("vec_id") % every == 0)).first()
    query_blocks, vector_blocks = -(-queries // BLOCK_QUERIES) or 1, -(-n // BLOCK_VECTORS) or 1
    place = F.xxhash64("vec_id", F.lit(7))

    def dealt(df: DataFrame, is_query: bool) -> DataFrame:
        own, other = ("query_block", "vector_block") if is_query else ("vector_block", "query_block")
        own_n, other_n = (query_blocks, vector_blocks) if is_query else (vector_blocks, query_blocks)
        return df.withColumn(own, F.pmod(place, F.lit(own_n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1)))).select(
            "vec_id", "vector", F.lit(is_query).alias("is_query"), F.col("query_block").cast("long"), F.col("vector_block").cast("long"))

    def search(block: pa.Table) -> pa.Table:
        lists = block["vector"].combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        flat, width = lists.flatten().to_numpy(), int(lengths.max(initial=0))
        matrix = np.zeros((len(lengths), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = flat
        asks, ids = block["is_query"].to_numpy(), block["vec_id"].to_numpy()
        found = []
        if (~asks).any() and width:
            index = ImpactIndex(ids[~asks], matrix[~asks])
            for own, query in zip(ids[asks].tolist(), matrix[asks]):
                found += [(own, i, s) for s, i in index.top(query, own, k)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns)})

    asking = rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    both = dealt(asking, True).union(dealt(rows, False))
    found = both.groupBy("query_block", "vector_block").applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
