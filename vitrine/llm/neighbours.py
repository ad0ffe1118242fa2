"""Nearest vectors by vantage-point trees.

The vectors are dealt into shards, and each shard gets a tree.  A node picks a vantage
point and splits its vectors at their median distance to it.  By the triangle inequality,
a query at distance ``d`` from the vantage point is at least ``|d - median|`` away from
everything on the other side of the split, so that side is skipped when this bound is
larger than the distance of the worst neighbour found so far.  Multiplying the bound by a
``factor`` above one skips more and may miss neighbours; a factor of one finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_ROWS = 256


class VantageTree:
    """A vantage-point tree over the rows of ``vectors``; ``ids`` break ties and name the rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.top = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        point = self.vectors[rows[0]]
        away = _distances(point[None], self.vectors[rows])[0]
        middle = float(np.median(away))
        inner = away <= middle
        if inner.all():  # many equal distances: no split is possible here
            return rows
        return point, middle, self._build(rows[inner]), self._build(rows[~inner])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest rows of each query and their distances, nearest first, leaving out the query's own id.

        Where there are fewer, the distance is infinite.
        """
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                for start in range(0, len(node), 1024):
                    look(node[start:start + 1024], active)
                return
            point, middle, inner, outer = node
            away = _distances(queries[active], point[None])[:, 0]
            near_inner = away <= middle
            visit(inner, active[near_inner])
            visit(outer, active[~near_inner])
            reach = factor * np.abs(away - middle) <= best[active, -1]
            visit(outer, active[near_inner & reach])
            visit(inner, active[~near_inner & reach])

        def look(rows: np.ndarray, active: np.ndarray) -> None:
            away = _distances(queries[active], self.vectors[rows])
            away[ids[active][:, None] == self.ids[rows][None]] = np.inf
            better = (away <= best[active, -1:]).any(axis=1)
            active, away = active[better], away[better]
            both = np.concatenate([best[active], away], axis=1)
            names = np.concatenate([found[active], np.broadcast_to(self.ids[rows], away.shape)], axis=1)
            order = np.lexsort((names, both), axis=-1)[:, :k]
            best[active] = np.take_along_axis(both, order, axis=1)
            found[active] = np.take_along_axis(names, order, axis=1)

        for start in range(0, len(queries), 512):
            visit(self.top, np.arange(start, min(start + 512, len(queries))))
        return found, best


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.empty((len(a), len(b)))
    for k, row in enumerate(a):
        gap = b - row
        out[k] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    return out


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, factor: float = 1.0,
                       id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``queries`` holds, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (the distance in double
    precision); equal distances go by the smaller id.  With fewer than ``k`` other vectors, all are
    returned.  ``queries`` is a condition on the columns of ``vectors``.

    Vectors that are NULL, all zero, or hold NULL or non-finite components take no part, nor do
    rows with a NULL id.  Of repeated ids, the smallest vector counts.  Vectors are compared with
    those of equal length only.  Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = vectors.filter(_usable(vector) & F.col(id_col).isNotNull())
    shards = usable.count() // shard_rows + 1
    rows = usable.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("length"))
    asked = (usable.filter(queries).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
             .groupBy("id").agg(F.min("vector").alias("vector")))
    dealt = rows.select("length", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    dealt = dealt.union(asked.select(F.size("vector"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))),
                                     F.lit(True), "id", "vector"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each shard's vectors come first and become a tree; its queries follow."""
        shard, held, tree = None, [], None
        for batch in batches:
            for key, part in batch.groupby(["length", "shard"], sort=False):
                if key != shard:
                    shard, held, tree = key, [], None
                own, asks = part[~part["asks"]], part[part["asks"]]
                if len(own):
                    held.append((own["id"].to_numpy(), np.stack(own["vector"].to_numpy())))
                if len(asks) and held:
                    tree = tree or _tree(held)
                    ids = asks["id"].to_numpy()
                    found, away = tree.search(ids, np.stack(asks["vector"].to_numpy()), k, factor)
                    flat = pd.DataFrame({"query_id": np.repeat(ids, k), "id": found.ravel(), "score": away.ravel()})
                    yield flat[np.isfinite(flat["score"])]

    found = (dealt.repartition("length", "shard").sortWithinPartitions("length", "shard", "asks", "id", "vector")
             .mapInPandas(run, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _tree(held: list[tuple[np.ndarray, np.ndarray]]) -> VantageTree:
    """A tree over a shard's vectors, which are sorted by id; of repeated ids the first counts."""
    ids, vectors = (np.concatenate(parts) for parts in zip(*held, strict=True))
    first = np.append(True, ids[1:] != ids[:-1])
    return VantageTree(ids[first], vectors[first])
