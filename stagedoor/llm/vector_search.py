"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors are dealt to shards of bounded size.  A shard's tree splits its vectors by
their distance to a chosen one, the vantage point, at the median, until few are left.
Inner products become distances by one more component: with M the largest norm, x gets
sqrt(M^2 - |x|^2) and a query 0, and then the smallest distance has the largest product.

A branch is skipped if the triangle inequality puts all of it farther from the query than
the k-th best vector so far.  ``relax`` times that k-th distance is used in the test:
1 gives exact search, less skips more branches and may lose neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_BLOCK = 8192
LEAF_ROWS = 256
#: Scores count as equal while searching if they differ by less than this share of the largest one possible.
GRAIN = 1e-10


class VantageTree:
    """Tree over lifted vectors; nodes are (vantage, median, inside, outside), leaves index arrays."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, bound: float, seed: int = 7) -> None:
        order = np.argsort(ids, kind="stable")
        self.vectors, self.ids = vectors[order], ids[order]
        lift = np.sqrt(np.maximum(0.0, bound * bound - np.einsum("ij,ij->i", vectors, vectors)))[order]
        self.lifted = np.column_stack([self.vectors, lift])
        self.bound, self.grain = bound, max(GRAIN * bound * bound, np.finfo(float).tiny)
        self.random = np.random.default_rng(seed)
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        vantage = self.lifted[self.random.choice(rows)]
        far = np.linalg.norm(self.lifted[rows] - vantage, axis=1)
        median = float(np.median(far))
        inside = far <= median
        if inside.all():  # as many repeated vectors as this can't be told apart
            return rows
        return vantage, median, self._grow(rows[inside]), self._grow(rows[~inside])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids (n, k), best first, ties to the smaller id; -inf where there are fewer."""
        self.queries, self.own, self.relax = queries, own, relax
        self.squares = np.einsum("ij,ij->i", queries, queries) + self.bound ** 2
        self.lifted_queries = np.column_stack([queries, np.zeros(len(queries))])
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.home = np.full(len(queries), -1)
        everyone = np.arange(len(queries))
        self._descend(self.root, everyone)
        self._sweep(self.root, everyone)
        return self._measured()

    def _measured(self) -> tuple[np.ndarray, np.ndarray]:
        """The found ones with their scores added up in one order, so that equal vectors score alike everywhere."""
        some = np.isfinite(self.scores)
        who, _ = np.nonzero(some)
        theirs = self.vectors[np.searchsorted(self.ids, self.found[some])]
        scores = np.full(self.scores.shape, -np.inf)
        scores[some] = sum((self.queries[who, j] * theirs[:, j] for j in range(theirs.shape[1])), np.zeros(len(who)))
        best = np.lexsort((self.found, -scores), axis=1)
        return np.take_along_axis(scores, best, axis=1), np.take_along_axis(self.found, best, axis=1)

    def _distance(self, who: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.lifted_queries[who] - vantage, axis=1)

    def _descend(self, node, who: np.ndarray) -> None:
        """Look into each query's own leaf first, for a good k-th distance."""
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            self.home[who] = node[0] if len(node) else -1
            self._look(node, who)
            return
        vantage, median, inside, outside = node
        near = self._distance(who, vantage) <= median
        self._descend(inside, who[near])
        self._descend(outside, who[~near])

    def _sweep(self, node, who: np.ndarray) -> None:
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            if len(node):
                self._look(node, who[self.home[who] != node[0]])
            return
        vantage, median, inside, outside = node
        far = self._distance(who, vantage)
        self._sweep(inside, who[far - self._reach(who) <= median])
        self._sweep(outside, who[far + self._reach(who) >= median])

    def _reach(self, who: np.ndarray) -> np.ndarray:
        kth = self.squares[who] - 2 * (self.scores[who, -1] - self.grain)  # infinite until k are found
        return self.relax * np.sqrt(np.maximum(kth, 0)) + 1e-9 * self.bound

    def _look(self, rows: np.ndarray, who: np.ndarray) -> None:
        k = self.scores.shape[1]
        for part in np.array_split(who, max(1, len(who) * len(rows) // 4_000_000)):
            # A matrix product rounds equal vectors differently from place to place.
            products = np.round(self.queries[part] @ self.vectors[rows].T / self.grain) * self.grain
            products[self.own[part][:, None] == self.ids[rows][None, :]] = -np.inf
            better = np.flatnonzero((products >= self.scores[part, -1:]).any(axis=1))
            if not len(better):
                continue
            at = part[better]
            scores = np.concatenate([self.scores[at], products[better]], axis=1)
            ids = np.concatenate([self.found[at], np.broadcast_to(self.ids[rows], (len(at), len(rows)))], axis=1)
            best = np.lexsort((ids, -scores), axis=1)[:, :k]
            self.scores[at] = np.take_along_axis(scores, best, axis=1)
            self.found[at] = np.take_along_axis(ids, best, axis=1)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    ids = table["id"].to_numpy()
    flat = pa.concat_arrays(table["vector"].chunks or [pa.array([], pa.list_(pa.float64()))]).flatten().to_numpy()
    return ids.astype(np.int64), flat.reshape(len(ids), -1) if len(ids) else np.zeros((0, 1))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the vectors that can be compared.

    Left out: null ids, vectors that are null, empty, all zero or hold a null or a
    non-finite component, and those of another length than most.
    """
    limit = float("inf")
    clean = (F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
             & F.exists(vector_col, lambda x: x != 0))
    held = vectors.where(F.col(id_col).isNotNull() & F.coalesce(clean, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usual = held.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return held.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest_by_product(vectors: DataFrame, every: int = 20, k: int = 20, relax: float = 1.0, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest of each vector whose id is divisible by ``every``, among all others.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller id, and fewer candidates than ``k`` give fewer
    rows.  Repeated rows of one id count once.  See ``usable`` for vectors that take no part.
    An empty table gives an empty result.
    """
    held = usable(vectors, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    size = held.agg(F.count("*").alias("n"), F.sum((F.col("id") % every == 0).cast("long")).alias("q"), F.max(norm).alias("m")).first()
    shards = max(1, math.ceil(size["n"] / shard_rows))
    query_blocks = max(1, math.ceil((size["q"] or 0) / QUERY_BLOCK))
    bound = float(size["m"] or 1.0) * (1 + 1e-12)
    all_blocks, all_shards = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (query_blocks, shards))
    mixed = F.xxhash64("id")
    sides = held.select(F.pmod(mixed, F.lit(shards)).cast("int").alias("shard"), all_blocks.alias("block"), "id", "vector")
    asked = (held.where(F.col("id") % every == 0)
             .select(F.pmod(F.floor(mixed / shards), F.lit(query_blocks)).cast("int").alias("block"), "id", "vector")
             .select(all_shards.alias("shard"), "block", "id", "vector"))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        ids, matrix = _matrix(candidates)
        own, wanted = _matrix(queries)
        if not len(ids) or not len(own):
            scores, found = np.zeros((0, k)), np.zeros((0, k), np.int64)
        else:
            scores, found = VantageTree(matrix, ids, bound).search(wanted, own, k, relax)
        real = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(own[: len(scores)], real.sum(axis=1)), "vec_id": found[real], "score": scores[real]})

    per_shard = sides.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return per_shard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
