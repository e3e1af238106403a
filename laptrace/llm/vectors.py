"""Exact top-k search by inner product with vector-approximation files.

Integer vectors are quantised into a few equal cells. A scan over the cells
bounds every inner product; exact vectors are read only for candidates whose
upper bound reaches the kth best, best bounds first, until no unread candidate
can enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.llm.text import as_batch, saved

CELLS = 32
QUERY_ROWS = 2048  # queries held by a task
SCAN_ROWS = 1024  # vectors bounded at a time
STRIPES = 16  # parts of the vectors, at least
STRIPE_ROWS = 1 << 18


class Approximation:
    """Cells of equal width between the least and greatest component."""

    def __init__(self, low: int, high: int, cells: int = CELLS):
        self.low = low
        self.width = -(-(high - low + 1) // cells)
        self.half = (self.width - 1) / 2

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.low) // self.width).astype(np.uint8)

    def centres(self, cells: np.ndarray) -> np.ndarray:
        return self.low + cells * float(self.width) + self.half


class Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.query, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        self.limit = np.full(len(ids), -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = np.r_[self.query, query], np.r_[self.score, score], np.r_[self.id, ids]
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        self.query, self.score, self.id = query[keep], score[keep], ids[keep]
        full = place == self.k - 1
        self.limit[query[full]] = np.maximum(self.limit[query[full]], score[full])

    def search(self, ids: np.ndarray, vectors: np.ndarray, cells: Approximation) -> None:
        """Meet a block of vectors."""
        weight = np.abs(self.queries).sum(axis=1, dtype=np.float64)
        slack = weight * cells.half * (1 + 1e-9) + 1e-6 * weight + 1e-6
        middle = self.queries.astype(np.float64) @ cells.centres(cells.cells(vectors)).T
        if len(ids) > self.k:  # one more than k, as the query itself may be among them
            known = np.partition(middle, len(ids) - self.k - 1, axis=1)[:, len(ids) - self.k - 1] - slack
            self.limit = np.maximum(self.limit, known)
        query, row = np.nonzero(middle + slack[:, None] >= self.limit[:, None])
        other = self.ids[query] != ids[row]
        query, row = query[other], row[other]
        upper = middle[query, row] + slack[query]
        order = np.lexsort((-upper, query))
        query, row, upper = query[order], row[order], upper[order]
        while len(query):
            now = np.arange(len(query)) - np.searchsorted(query, query) < self.k
            a, b = query[now], row[now]
            score = np.concatenate([np.einsum("ij,ij->i", self.queries[a[i:i + 65536]], vectors[b[i:i + 65536]]) for i in range(0, len(a), 65536)])
            self.add(a, score, ids[b])
            query, row, upper = query[~now], row[~now], upper[~now]
            open_ = upper >= self.limit[query]
            query, row, upper = query[open_], row[open_], upper[open_]


def integer_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and vector (floor(scale * x) of each component) of a table with vec_id and embedding.

    Vectors that are null or hold null or non-finite components are left out, and
    so are rows without vec_id. Of rows with the same vec_id the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.select(F.col("vec_id").cast("long"), vector.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_k(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score: each query's k greatest inner products with other vectors.

    vectors has distinct vec_id and integer vectors; shorter ones count as filled
    up with zeros. is_query is a condition on vec_id. Ties go to the smaller id.
    """
    vectors = saved(vectors, "vectors")
    low, high, width, count = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector")), F.count("*")).first()
    low, high = min(0, low or 0), max(0, high or 0)
    stripes = max(STRIPES, -(-count // STRIPE_ROWS))
    chosen = vectors.filter(is_query)
    query_blocks = max(1, -(-chosen.count() // QUERY_ROWS))

    # every vector meets every block of queries once; queries go to all stripes
    block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
    stripe = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(stripes)).cast("int")
    asked = chosen.select(block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"), F.lit(0).alias("role"), "vec_id", "vector")
    met = vectors.select(F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"), stripe.alias("stripe"), F.lit(1).alias("role"), "vec_id", "vector")

    def matrix(column: pa.Array) -> np.ndarray:
        sizes = column.value_lengths().to_numpy()
        out = np.zeros((len(column), width or 0), np.int64)
        out[np.arange(width or 0)[None, :] < sizes[:, None]] = column.flatten().to_numpy()
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, group, asked, best = Approximation(low, high), None, [], None

        def told(best: Best | None) -> Iterator[pa.RecordBatch]:
            if best is not None:
                yield as_batch(query_id=best.ids[best.query], vec_id=best.id, score=best.score)

        for batch in batches:
            for at in range(0, len(batch), SCAN_ROWS):
                rows = batch.slice(at, SCAN_ROWS)
                keys = np.stack([rows.column(c).to_numpy() for c in ("block", "stripe", "role")], axis=1)
                ids, own = rows.column("vec_id").to_numpy(), matrix(rows.column("vector"))
                cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
                for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(keys)]):
                    if group != tuple(keys[a, :2]):
                        yield from told(best)
                        group, asked, best = tuple(keys[a, :2]), [], None
                    if keys[a, 2] == 0:
                        asked.append((ids[a:b], own[a:b]))
                    elif asked:
                        best = best or Best(*(np.concatenate(x) for x in zip(*asked)), k)
                        best.search(ids[a:b], own[a:b], cells)
        yield from told(best)

    dealt = asked.union(met).repartition("block", "stripe").sortWithinPartitions("block", "stripe", "role")
    found = dealt.mapInArrow(scan, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
