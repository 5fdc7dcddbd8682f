"""Nearest neighbours by largest inner product, with one vantage-point tree per shard."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priorsight.llm.vectors import usable
from priorsight.session import materialize

#: Vectors in one tree, and queries searched in it together.
SHARD_VECTORS, BLOCK_QUERIES = 25_000, 4_000

LEAF_VECTORS = 128


class VantageTree:
    """Searches vectors by inner product through distances.

    With one more component, ``sqrt(longest**2 - |x|**2)``, all vectors are
    equally long, and the largest inner product is the smallest distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(float)
        norms = (self.vectors**2).sum(axis=1)
        self.longest = float(norms.max())
        self.extra = np.sqrt(np.maximum(0, self.longest - norms))
        self.root = self._grow(np.arange(len(ids)))

    def _distances(self, squares: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, squares + self.longest - 2 * products))

    def _grow(self, members: np.ndarray):
        """A leaf's members, or (vantage point, radius, inner part, outer part)."""
        if len(members) <= LEAF_VECTORS:
            return members
        vantage = members[len(members) // 2]
        products = self.vectors[members] @ self.vectors[vantage] + self.extra[members] * self.extra[vantage]
        away = self._distances(np.array(self.longest), products)
        radius = float(np.median(away))
        inner = away < radius
        if inner.all() or not inner.any():
            return members
        return vantage, radius, self._grow(members[inner]), self._grow(members[~inner])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of each query's ``k`` best vectors other than its own; -inf where there are fewer.

        A part is skipped if the triangle inequality puts it ``1 / factor``
        times as far as the worst neighbour so far; 1 gives exact results.
        """
        queries = queries.astype(float)
        squares = (queries**2).sum(axis=1)
        best = np.full((len(ids), k), -np.inf)
        names = np.full((len(ids), k), np.iinfo(np.int64).max)

        def visit(node, asking: np.ndarray) -> None:
            if not len(asking):
                return
            if isinstance(node, np.ndarray):
                # einsum adds in the same order for every pair, so equal vectors get equal scores.
                scores = np.einsum("qd,nd->qn", queries[asking], self.vectors[node])
                scores[ids[asking][:, None] == self.ids[node][None, :]] = -np.inf
                all_scores = np.hstack([best[asking], scores])
                all_names = np.hstack([names[asking], np.broadcast_to(self.ids[node], scores.shape)])
                order = np.lexsort((all_names, -all_scores))[:, :k]
                best[asking] = np.take_along_axis(all_scores, order, 1)
                names[asking] = np.take_along_axis(all_names, order, 1)
                return
            vantage, radius, inner, outer = node
            away = self._distances(squares[asking], queries[asking] @ self.vectors[vantage])
            inside = away < radius
            visit(inner, asking[inside])
            visit(outer, asking[~inside])
            worst = best[asking, -1]
            known = np.isfinite(worst)
            limit = np.where(known, self._distances(squares[asking], np.where(known, worst, 0)), np.inf)
            near = np.abs(away - radius) * factor <= limit + 1e-7
            visit(outer, asking[inside & near])
            visit(inner, asking[~inside & near])

        visit(self.root, np.arange(len(ids)))
        return names, best


def nearest(embeddings: DataFrame, is_query: Column, *, k: int = 20, factor: float = 1.0) -> DataFrame:
    """Each query's ``k`` vectors of largest inner product among all rows but its own.

    Reads ``vec_id`` and ``embedding``; ``is_query`` marks the rows that ask.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first, equal scores by smaller vec_id.  A ``factor`` above 1 prunes trees
    more eagerly and may miss neighbours.

    Null or zero vectors and vectors with null or non-finite components take
    no part; a query meets vectors of its own length only and gets fewer rows
    if there are fewer.  Rows that share the query's vec_id are not neighbours,
    and one of them asks for all; other repeated rows are neighbours one by one.
    """
    rows = embeddings.filter(usable("embedding")).select(
        F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("size"), is_query.alias("asks")
    )
    counts = {r["size"]: r for r in rows.groupBy("size").agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).collect()}
    pieces = lambda field, most: F.coalesce(
        *[F.when(F.col("size") == s, -(-r[field] // most)) for s, r in counts.items()], F.lit(1)
    )
    shards, blocks = pieces("n", SHARD_VECTORS), pieces("q", BLOCK_QUERIES)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree(group.vec_id.to_numpy(), np.array(group.embedding.tolist()))
        return pd.DataFrame({"size": group["size"].iloc[:1], "shard": group["shard"].iloc[:1], "tree": [pickle.dumps(tree)]})

    trees = materialize(
        rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), shards).cast("int"))
        .groupBy("size", "shard")
        .applyInPandas(build, "size int, shard int, tree binary")
    )

    def search(key: tuple, asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids, found = asking.vec_id.to_numpy(), []
        for tree in held.tree if len(ids) else []:
            names, scores = pickle.loads(tree).search(ids, np.array(asking.embedding.tolist()), k, factor)
            row, column = np.nonzero(np.isfinite(scores))
            found.append(pd.DataFrame({"query_id": ids[row], "vec_id": names[row, column], "score": scores[row, column]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    # Every block of queries goes to every tree, and every tree to every block.
    asking = rows.filter("asks").groupBy("size", "vec_id").agg(F.min("embedding").alias("embedding")).select(
        "size", "vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), (shards - 1).cast("int"))).alias("shard"),
    )
    held = trees.select("*", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))).alias("block"))
    keys = ["size", "shard", "block"]
    found = asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
