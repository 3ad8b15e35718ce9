"""Exact search for the largest inner products, by cover trees over queries and data.

Vectors are grouped around pivots, and each group is cut into blocks with a
cover tree of their own; queries are indexed the same way. A search walks a
query tree and a data tree together. For a pair of nodes, the product of their
centres and their covering radii bound every product between them, so a pair is
dropped once the bound is below the worst k-th score in the query node.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayout.llm.tables import stored

#: Vectors read to choose the pivots, and the most pivots. Every vector is indexed.
SAMPLE_ROWS = 4_096
MOST_PIVOTS = 512
#: Vectors in a block of the index, and data blocks that one search task walks.
BLOCK_ROWS = 2_048
BLOCKS_PER_TASK = 32
LEAF_ROWS = 64


class Node(NamedTuple):
    """Rows ``start`` to ``stop`` of a tree, all within ``radius`` of ``center``."""

    center: np.ndarray
    radius: float
    start: int
    stop: int
    children: list[Node]


def net(points: np.ndarray, most: int, radius: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pick points farthest-first until all lie within ``radius`` of one, or ``most`` are picked.

    Returns the picks, and each point's nearest pick and distance to it.
    """
    picks, owner = [0], np.zeros(len(points), np.int64)
    distance = np.linalg.norm(points - points[0], axis=1)
    while distance.max() > radius and len(picks) < most:
        picks.append(int(distance.argmax()))
        to_new = np.linalg.norm(points - points[picks[-1]], axis=1)
        nearer = to_new < distance
        owner[nearer], distance[nearer] = len(picks) - 1, to_new[nearer]
    return np.array(picks), owner, distance


def cover_tree(points: np.ndarray) -> tuple[Node, np.ndarray]:
    """A cover tree whose levels halve the covering radius, and the order of its rows.

    Where points are too far apart to share smaller balls, a node stays a leaf.
    """
    order = np.arange(len(points))

    def grow(start: int, stop: int) -> Node:
        inside = points[order[start:stop]]
        distance = np.linalg.norm(inside - inside[0], axis=1)
        node = Node(inside[0], float(distance.max()), start, stop, [])
        if stop - start > LEAF_ROWS and node.radius > 0:
            most = (stop - start) // 8
            picks, owner, left = net(inside, most, node.radius / 2)
            if left.max() <= node.radius / 2:
                by_owner = np.argsort(owner, kind="stable")
                # Each pick comes first in its group, as the centre of the child.
                by_owner = by_owner[np.lexsort((~np.isin(by_owner, picks), owner[by_owner]))]
                order[start:stop] = order[start:stop][by_owner]
                ends = start + np.cumsum(np.bincount(owner, minlength=len(picks)))
                node.children.extend(grow(a, b) for a, b in zip([start, *ends[:-1]], ends, strict=True))
        return node

    return grow(0, len(points)), order


class Search:
    """The best products of a block of queries, found over any number of data blocks."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.tree, order = cover_tree(vectors.astype(np.float64))
        self.ids, self.vectors, self.k = ids[order], vectors[order], k
        self.worst = np.full(len(ids), -np.inf)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search one more block of data."""
        tree, order = cover_tree(vectors.astype(np.float64))
        ids, vectors = ids[order], vectors[order]
        largest = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        # Floating-point products of whole numbers are exact up to the mantissa.
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        self._walk(self.tree, tree, self.vectors.astype(kind), vectors.astype(kind), ids)

    def _bound(self, a: Node, b: Node) -> float:
        norms = np.linalg.norm(a.center), np.linalg.norm(b.center)
        bound = a.center @ b.center + a.radius * norms[1] + b.radius * norms[0] + a.radius * b.radius
        return bound + 1e-9 * (1 + abs(bound))

    def _walk(self, a: Node, b: Node, queries: np.ndarray, data: np.ndarray, ids: np.ndarray) -> None:
        if self._bound(a, b) < self.worst[a.start : a.stop].min():
            return
        if a.children or b.children:
            pairs = [(x, y) for x in a.children or [a] for y in b.children or [b]]
            for x, y in sorted(pairs, key=lambda pair: -self._bound(*pair)):
                self._walk(x, y, queries, data, ids)
            return
        scores = queries[a.start : a.stop] @ data[b.start : b.stop].T
        worst = self.worst[a.start : a.stop]
        if scores.shape[1] > self.k:  # one more than k, since a query may find itself
            worst = np.maximum(worst, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
            self.worst[a.start : a.stop] = worst
        query, item = np.nonzero(scores >= worst[:, None])
        self.found.append((query + a.start, ids[item + b.start], scores[query, item].astype(np.int64)))

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, item ids and scores: the k best of each query, itself left out."""
        if not self.found:
            return tuple(np.zeros((3, 0), np.int64))
        query, item, score = map(np.concatenate, zip(*self.found, strict=True))
        other = self.ids[query] != item
        query, item, score = query[other], item[other], score[other]
        order = np.lexsort((item, -score, query))
        query, item, score = query[order], item[order], score[order]
        first = np.searchsorted(query, query)
        top = np.arange(len(query)) - first < self.k
        return self.ids[query[top]], item[top], score[top]


def largest_products(items: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For every query, the ``k`` other items with the largest inner product.

    ``items`` holds (item long, vector array<long>); ``is_query`` picks the
    queries among them. Ties go to the smaller item. Null items, null vectors
    and vectors with nulls take no part; a shorter vector is padded with zeros.
    A repeated item counts once, with its least vector. Returns (query, rank
    from 1, item, score).

    Of equal vectors, only the k + 1 least items can be among a query's best,
    so a vector that a third of all items share is compared k + 1 times.
    """
    whole = items.where(F.col("item").isNotNull() & ~F.coalesce(F.exists("vector", F.isnull), F.lit(True)))
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    points = (
        whole.groupBy("item")
        .agg(F.min("vector").alias("vector"))
        .select("item", F.concat("vector", padding).alias("vector"), is_query.alias("is_query"))
    )
    points = stored(points, "vectors")
    alike = Window.partitionBy("vector").orderBy("item")
    data = points.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1)

    sample = [row.vector for row in points.select("vector").limit(SAMPLE_ROWS).collect()]
    sample = np.array(sample or [[0] * width], np.float64)
    pivots = sample[net(sample, MOST_PIVOTS)[0]]
    data_blocks = _blocks(data, pivots, width)
    query_blocks = _blocks(points.where("is_query"), pivots, width)

    # Every query block meets every slice of the data blocks; a task holds one of each.
    slices = F.lit(max(-(-data_blocks.count() // BLOCKS_PER_TASK), 1))
    every_slice = F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice")
    query_blocks = query_blocks.select("*", every_slice)
    targets = query_blocks.select(F.col("block").alias("query_block"), "slice")
    needed = data_blocks.withColumn("slice", F.pmod(F.xxhash64("block"), slices)).join(targets, "slice")

    def search(queries: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        def unpacked(block):
            ids = np.frombuffer(block.ids, np.int64)
            return ids, np.frombuffer(block.vectors, np.int64).reshape(len(ids), width)

        found = []
        for block in queries.itertuples():
            searched = Search(*unpacked(block), k)
            near = pivots[blocks["pivot"]] @ searched.tree.center
            for nth in np.argsort(-near):
                searched.add(*unpacked(blocks.iloc[nth]))
            found.append(pd.DataFrame(dict(zip(("query", "item", "score"), searched.best(), strict=True))))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "item": [], "score": []}, dtype="int64")

    found = (
        query_blocks.groupBy("block", "slice")
        .cogroup(needed.groupBy("query_block", "slice"))
        .applyInPandas(search, "query long, item long, score long")
    )
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "item")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query", "rank", "item", "score")


def _blocks(points: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    """Pack vectors near the same pivot into blocks of some ``BLOCK_ROWS``.

    Pivots were picked farthest-first, so the first few of them cover the data
    as well as so few can: a small table uses fewer and still fills its blocks.
    """
    used = pivots[: max(points.count() // BLOCK_ROWS, 1)]

    @F.arrow_udf("int")
    def nearest_pivot(column: pa.Array) -> pa.Array:
        vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)
        return pa.array(((used**2).sum(axis=1) - 2 * vectors @ used.T).argmin(axis=1), pa.int32())

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["vector"].to_numpy()).astype(np.int64)
        ids = group["item"].to_numpy(np.int64)
        return pd.DataFrame({
            "pivot": group["pivot"].iloc[:1].to_numpy(), "ids": [ids.tobytes()], "vectors": [vectors.tobytes()],
        })

    placed = points.select("item", "vector", nearest_pivot("vector").alias("pivot"))
    sizes = placed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    blocks = (
        placed.join(F.broadcast(sizes), "pivot")  # one row per pivot
        .withColumn("part", F.pmod(F.xxhash64("item"), "parts"))
        .groupBy("pivot", "part")
        .applyInPandas(packed, "pivot int, ids binary, vectors binary")
    )
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")
