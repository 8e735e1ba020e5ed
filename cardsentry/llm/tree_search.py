"""Approximate nearest neighbours by a hierarchical k-means tree, searched best bin first.

The tree is fitted on a bounded sample of vectors and sent to the tasks; its size depends on the
sample alone.  Every vector is indexed under its leaf.  A query opens the tree's nodes from a
priority queue, most promising first, and visits as many leaves as a trial on the sample needed to
reach the wanted recall, and more while these hold too few vectors.  Leaves and their queries meet in
tiles of bounded size, so that a leaf which holds a third of all vectors is worked on by many tasks.
Vectors of different lengths have no inner product, so each length has a tree of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import in_one_task, read_table, staged
from cardsentry.llm.vectors import HITS_SCHEMA, best_of_tile, best_per_query, finite_vectors, matrix

FIT_ROWS = 20_000
TRIAL_QUERIES = 400
BRANCHES = 12
LEAF_ROWS = 100
RECALL = 0.97
TILE_VECTORS = 8192
TILE_QUERIES = 2048


@dataclass
class Tree:
    """Nodes by number: centre, children (none: a leaf)."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def grow(self, points: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(points.mean(axis=0))
        self.children.append([])
        if len(points) > LEAF_ROWS:
            nearest = cluster(points, min(BRANCHES, -(-len(points) // LEAF_ROWS) + 1), rng)
            parts = [points[nearest == i] for i in np.unique(nearest)]
            if len(parts) > 1:
                self.children[node] = [self.grow(part, rng) for part in parts]
        return node

    def leaves_of(self, points: np.ndarray, node: int = 0) -> np.ndarray:
        """The leaf that each point comes to by the nearest centre at each level."""
        if not self.children[node]:
            return np.full(len(points), node)
        branch = nearest_centre(points, np.stack([self.centres[c] for c in self.children[node]]))
        out = np.empty(len(points), dtype=np.int64)
        for i in np.unique(branch):
            out[branch == i] = self.leaves_of(points[branch == i], self.children[node][i])
        return out

    def best_bins(self, query: np.ndarray, visits: int, held: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The leaves that a search by largest inner product opens: ``visits``, and more until they hold ``least``."""
        queue, found, reached = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or reached < least):
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not below:
                found.append(node)
                reached += held.get(node, 0) if held else 0
                continue
            for promise, child in zip(np.stack([self.centres[c] for c in below]) @ query, below):
                heapq.heappush(queue, (-float(promise), child))
        return found


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def cluster(points: np.ndarray, k: int, rng: np.random.Generator, turns: int = 12) -> np.ndarray:
    """k-means; returns each point's centre number.  Centres that lose all points go."""
    centres = np.unique(points[rng.choice(len(points), k, replace=False)], axis=0)
    for _ in range(turns):
        nearest = nearest_centre(points, centres)
        centres = np.stack([points[nearest == i].mean(axis=0) for i in np.unique(nearest)])
    return nearest_centre(points, centres)


def visits_needed(tree: Tree, points: np.ndarray, k: int, recall: float) -> int:
    """Leaf visits that find ``recall`` of the true k best within the sample, on average."""
    leaf = tree.leaves_of(points)
    asked = np.arange(0, len(points), max(1, len(points) // TRIAL_QUERIES))
    leaves = sum(not c for c in tree.children)
    needed = np.zeros(leaves + 1)
    total = 0
    for i in asked:
        scores = points @ points[i]
        scores[i] = -np.inf
        best = np.argsort(-scores, kind="stable")[: min(k, len(points) - 1)]
        order = {node: at for at, node in enumerate(tree.best_bins(points[i], leaves), 1)}
        np.add.at(needed, [order[leaf[b]] for b in best], 1)
        total += len(best)
    return max(1, int(np.searchsorted(needed.cumsum(), recall * total)))


def fit(points: np.ndarray, k: int, recall: float) -> tuple[Tree, int]:
    """The tree and the number of leaves to visit."""
    tree = Tree()
    tree.grow(points, np.random.default_rng(7))
    return tree, visits_needed(tree, points, k, recall)


def tree_neighbours(queries: DataFrame, vectors: DataFrame, k: int, recall: float = RECALL) -> DataFrame:
    """About ``recall`` of each query's k largest inner products: query_id, rank, vec_id, score.

    Inputs have vec_id and vector (array<double>); a query's neighbours are among the vectors of its
    length, and all of them are found if they are at most k.  Scores are exact.  Each fit takes at most
    FIT_ROWS vectors, chosen by a hash of their id; all vectors are indexed.  No vectors: no rows.
    """
    lengths = [row[0] for row in vectors.select(F.size("vector")).distinct().orderBy(F.size("vector")).collect()]
    of = lambda table, length: table.filter(F.size("vector") == length)
    found = [_neighbours(of(queries, length), of(vectors, length), k, recall) for length in lengths]
    if not found:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found)


def _neighbours(queries: DataFrame, vectors: DataFrame, k: int, recall: float) -> DataFrame:
    """``tree_neighbours`` among vectors of one length, at least one."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS)
    tree, visits = in_one_task(sample, lambda rows: fit(matrix(rows["vector"]), k, recall))
    shared = queries.sparkSession.sparkContext.broadcast(tree)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(leaf=shared.value.leaves_of(matrix(frame["vector"])))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bins = [shared.value.best_bins(q, visits, held, k + 1) for q in matrix(frame["vector"])]
            yield frame.assign(leaf=bins)

    indexed = staged(vectors.mapInPandas(index, "vec_id long, vector array<double>, leaf long"), "leaves")
    # One row a leaf; the fitted sample bounds their number.  Repeated ids are one candidate.
    held = {row.leaf: row.n for row in indexed.groupBy("leaf").agg(F.count_distinct("vec_id").alias("n")).collect()}
    asked = staged(
        queries.mapInPandas(search, "vec_id long, vector array<double>, leaf array<long>"), "searches"
    ).withColumn("leaf", F.explode("leaf"))

    def tiles(table: DataFrame, rows: int, name: str) -> DataFrame:
        return table.groupBy("leaf").agg(F.ceil(F.count("*") / rows).cast("long").alias(name))

    split = tiles(indexed, TILE_VECTORS, "shards").join(tiles(asked, TILE_QUERIES, "crowds"), "leaf")
    split = staged(split, "tiles")
    shard = F.pmod(F.xxhash64("vec_id"), F.col("shards")).alias("shard")
    crowd = F.pmod(F.xxhash64("vec_id"), F.col("crowds")).alias("crowd")
    left = indexed.join(split, "leaf").select("leaf", shard, F.expr("explode(sequence(0L, crowds - 1))").alias("crowd"), "vec_id", "vector")
    right = asked.join(split, "leaf").select("leaf", F.expr("explode(sequence(0L, shards - 1))").alias("shard"), crowd, "vec_id", "vector")

    def score(own: pd.DataFrame, searching: pd.DataFrame) -> pd.DataFrame:
        if own.empty or searching.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_of_tile(
            searching["vec_id"].to_numpy(), matrix(searching["vector"]), own["vec_id"].to_numpy(), matrix(own["vector"]), k
        )

    key = ["leaf", "shard", "crowd"]
    return best_per_query(left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(score, HITS_SCHEMA), k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest found for every 20th vector, by inner product."""
    table = finite_vectors(read_table(spark, folder, "embeddings"), drop_zero=True)
    return tree_neighbours(table.filter("vec_id % 20 = 0"), table, k=20)
