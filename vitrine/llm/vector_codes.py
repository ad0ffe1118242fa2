"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

Vectors become whole numbers and are cut into parts, and every part position has a codebook of
its own.  Codebooks are refined in rounds: all parts are assigned to their nearest entries, and
each entry moves to the mean of its parts.  Whole numbers make the result exact, however the
rows are spread over the cluster.

The nearest entry is found with a geometric near-neighbour access tree over the codebook.  A
node has a few split points, and each other entry belongs to the nearest of them.  For every
split point the node knows the least and greatest distance to the entries of each of its
branches, so a part's distance to one split point rules out all branches that can't hold an
entry as near as the best one found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize

#: Branches of a node, and the largest number of entries that aren't split any further.
BRANCHES, LEAF = 4, 2
#: More than double arithmetic can be wrong by, as a fraction.
_ROUNDING = 1e-12


class SplitPointTree:
    """Finds the entry nearest to each of many points; all are whole numbers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.compared = 0  # points and entries so far
        self.top = self._build(np.arange(len(entries)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        splits, away = [0], [self._squares(rows[0], rows)]
        while len(splits) < BRANCHES and (nearest := np.min(away, axis=0)).max() > 0:
            splits.append(int(nearest.argmax()))  # the entry farthest from the split points so far
            away.append(self._squares(rows[splits[-1]], rows))
        if len(splits) == 1:  # equal entries
            return rows
        away = np.array(away)
        branch = away.argmin(axis=0)
        branch[splits] = np.arange(len(splits))
        reach = np.sqrt(away)
        least = np.array([[own[branch == b].min() for b in range(len(splits))] for own in reach])
        greatest = np.array([[own[branch == b].max() for b in range(len(splits))] for own in reach])
        others = np.ones(len(rows), bool)
        others[splits] = False
        return rows[splits], least, greatest, [self._build(rows[others & (branch == b)]) for b in range(len(splits))]

    def _squares(self, entry: int, rows: np.ndarray) -> np.ndarray:
        return ((self.entries[rows] - self.entries[entry]) ** 2).sum(axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the first of equally near ones, and the squared distance to it."""
        found = np.full(len(points), len(self.entries))
        best = np.full(len(points), np.iinfo(np.int64).max)

        def look(entry: int, active: np.ndarray) -> np.ndarray:
            self.compared += len(active)
            square = ((points[active] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = (square < best[active]) | (square == best[active]) & (entry < found[active])
            best[active[nearer]], found[active[nearer]] = square[nearer], entry
            return np.sqrt(square)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                for entry in node:
                    look(entry, active)
                return
            splits, least, greatest, branches = node
            possible = np.ones((len(splits), len(active)), bool)
            for k, entry in enumerate(splits):
                asked = np.flatnonzero(possible[k])
                away = look(entry, active[asked])
                # what remains is farther than the best by more than rounding can explain: equally near entries stay
                limit = np.sqrt(best[active[asked]]) * (1 + _ROUNDING)
                for b in range(len(splits)):
                    if b != k:
                        gap = np.maximum(away * (1 - _ROUNDING) - greatest[k, b] * (1 + _ROUNDING),
                                         least[k, b] * (1 - _ROUNDING) - away * (1 + _ROUNDING))
                        possible[b, asked[gap > limit]] = False
            for b, branch in enumerate(branches):
                visit(branch, active[possible[b]])

        visit(self.top, np.arange(len(points)))
        return found, best


def _whole_numbers(vector: Column, scale: int, length: int) -> Column:
    """The vector's components times ``scale``, rounded down, within what keeps all squared distances in 64 bits."""
    limit = float(2 ** (int(62 - log2(length)) // 2 - 1) - 1)
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))).cast("int"))


def _cut(vectors: pd.Series, parts: int) -> list[np.ndarray]:
    return np.array_split(np.stack(vectors.to_numpy()).astype(np.int64), parts, axis=1)


def _refined(numbers: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry moved to the mean, rounded down, of the parts nearest to it; unused ones stay."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = [SplitPointTree(book) for book in codebooks]
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        sums = [np.zeros(book.shape, np.int64) for book in codebooks]
        for batch in batches:
            for k, part in enumerate(_cut(batch["numbers"], len(codebooks)) if len(batch) else ()):
                found, _ = trees[k].nearest(part)
                counts[k] += np.bincount(found, minlength=len(counts[k]))
                np.add.at(sums[k], found, part)
        for k, (count, total) in enumerate(zip(counts, sums, strict=True)):
            entry, place = np.indices(total.shape).reshape(2, -1)
            yield pd.DataFrame({"part": k, "entry": entry, "place": place, "n": count[entry], "total": total.ravel()})

    sums = (numbers.mapInPandas(run, "part int, entry int, place int, n long, total long").groupBy("part", "entry", "place")
            .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    moved = [book.copy() for book in codebooks]
    for r in sums.filter("n > 0").collect():  # as many rows as the codebooks have components, at most
        moved[r["part"]][r["entry"], r["place"]] = int(r["total"]) // r["n"]
    return moved


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                   id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """The vectors' codes, and the codebook of each part position.

    The rows come back with ``codes`` (an entry of each codebook, from 0) and ``code_error`` (the
    squared distance to these entries, in whole numbers) in place of the vector; columns of these
    names are replaced.  Components are multiplied by ``scale`` and rounded down.  Codebooks start
    from the vectors with the smallest ids, and equally near entries go by their order.

    Vectors that are NULL, empty, or hold NULL or non-finite components are left out, and so are
    those of another length than most.  Rows with equal ids are encoded each; NULL ids start a
    codebook only for want of others.  If the length isn't a multiple of ``parts``, parts differ
    by one.  Very large components (over 32,767 at 64 components and a scale of 4096) count as
    the largest possible.  An empty table gives no rows, and codebooks without entries.
    """
    vector, lost = F.col(vector_col), F.lit(None).cast("double")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(F.nanvl(x.cast("double"), lost)) < float("inf"), F.lit(False)))
    usable = vectors.filter((F.size(vector) > 0) & finite)
    length = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = length["length"] if length else parts
    kept = [c for c in vectors.columns if c not in (vector_col, "codes", "code_error")]
    rows = usable.filter(F.size(vector) == length).select(*kept, _whole_numbers(vector, scale, length).alias("_numbers"))
    rows = materialize(rows, "whole-vectors")
    numbers = rows.select(F.col("_numbers").alias("numbers"))
    start = rows.orderBy(F.col(id_col).asc_nulls_last(), "_numbers").limit(entries).collect()
    codebooks = np.array_split(np.array([r["_numbers"] for r in start], np.int64).reshape(-1, length), parts, axis=1)
    for _ in range(rounds if start else 0):
        codebooks = _refined(numbers, codebooks)

    @F.pandas_udf("struct<codes:array<int>,error:long>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = [SplitPointTree(book) for book in codebooks]
        for batch in batches:
            found = [tree.nearest(part) for tree, part in zip(trees, _cut(batch, parts), strict=True)] if len(batch) else []
            yield pd.DataFrame({"codes": list(np.stack([f for f, _ in found], axis=1)), "error": sum(e for _, e in found)}
                               if found else {"codes": [], "error": []})

    coded = rows.withColumn("_coded", encode("_numbers"))
    return coded.select(*kept, F.col("_coded.codes").alias("codes"), F.col("_coded.error").alias("code_error")), codebooks
