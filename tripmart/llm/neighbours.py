"""Nearest neighbours of vectors through a forest of random-projection trees.

The trees are fitted on a bounded sample and then sort every vector into a leaf
each. A query walks all trees through one priority queue, best margin first,
until the leaves it has reached hold enough vectors; those are compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.common import stored

RESULT = "query_id long, vec_id long, score double"


@dataclass
class Forest:
    """Complete binary trees: by tree and node, a direction and the threshold that halves the sample there."""

    directions: np.ndarray
    thresholds: np.ndarray
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector (row) in each tree (column)."""
        out = np.zeros((len(vectors), len(self.directions)), dtype=np.int64)
        for tree in range(len(self.directions)):
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                margin = np.einsum("ij,ij->i", vectors, self.directions[tree, node]) - self.thresholds[tree, node]
                node = 2 * node + 1 + (margin > 0)
            out[:, tree] = node
        return out

    def search(self, vector: np.ndarray, sizes: dict[tuple[int, int], int], enough: int) -> list[tuple[int, int]]:
        """(tree, leaf) places in order of their margin until they hold ``enough`` vectors."""
        inner = (1 << self.depth) - 1
        margins = self.directions @ vector - self.thresholds
        queue = [(0.0, tree, 0) for tree in range(len(self.directions))]
        found, held = [], 0
        while queue and held < enough:
            crossed, tree, node = heapq.heappop(queue)
            while node < inner:  # to the near side; the far one waits with the margin that it would cross
                margin = float(margins[tree, node])
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (max(crossed, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            if n := sizes.get((tree, node), 0):
                found.append((tree, node))
                held += n
        return found


def fit_forest(sample: np.ndarray, trees: int, depth: int, seed: int = 7) -> Forest:
    """Trees with random directions, whose thresholds halve the part of ``sample`` that reaches a node."""
    rng = np.random.default_rng(seed)
    inner = (1 << depth) - 1
    directions = rng.standard_normal((trees, max(inner, 1), sample.shape[1])).astype(np.float32)
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    thresholds = np.zeros((trees, max(inner, 1)))
    for tree in range(trees):
        parts = {0: np.arange(len(sample))}
        for node in range(inner):
            part = parts.pop(node)
            along = sample[part] @ directions[tree, node]
            thresholds[tree, node] = np.median(along) if len(part) else 0.0
            above = along > thresholds[tree, node]
            parts[2 * node + 1], parts[2 * node + 2] = part[~above], part[above]
    return Forest(directions, thresholds, depth)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, trees: int = 12, most_depth: int = 8, least: int = 6000,
    share: float = 0.75, most_sample: int = 20_000, most_group: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest found rows of ``vectors`` (vec_id, embedding) for each row where ``is_query`` holds.

    Nearness is Euclidean distance in double precision, ties go to the smaller
    vec_id, and a query is not its own neighbour. A query is compared with
    ``least`` vectors, or with ``share`` times the table's rows if that is more,
    counting a vector once for each of the ``trees`` in which it is met; in a table of up
    to ``least / trees`` rows it meets them all. The default
    share finds over nine in ten true neighbours even where the vectors have no
    structure; clustered vectors need far less. Trees are fitted on about
    ``most_sample`` rows. Rows without id take no part, nor do vectors that are null,
    zero, hold null or non-finite components, or are not as long as most. Repeated
    rows count once. Leaves of over ``most_group`` vectors are dealt to several
    tasks. Returns query_id, rank from 1, vec_id and score (the distance).
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.withColumn("query", F.coalesce(is_query, F.lit(False))).select("vec_id", "embedding", "query")
    rows = rows.where("vec_id IS NOT NULL").where(sound & F.exists("embedding", lambda x: x != 0)).distinct()
    lengths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, total = lengths[0]
    rows = rows.where(F.size("embedding") == width)
    # Of equal vectors, only the k+1 smallest ids can be among the nearest.
    alike = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = stored(rows.withColumn("n", alike).where(F.col("n") <= k + 1).select("vec_id", "embedding"), "vectors")
    enough = max(least, int(share * total))
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < most_sample / total * (1 << 20)
    sample = _matrix(candidates.where(chosen).toArrow().column("embedding"))
    depth = min(most_depth, int(np.log2(max(len(sample) / 8, 1))))
    shared = vectors.sparkSession.sparkContext.broadcast(fit_forest(sample.reshape(-1, width), trees, depth))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = shared.value.leaves(_matrix(batch.column("embedding")))
                row = np.repeat(np.arange(batch.num_rows), leaves.shape[1])
                tree = np.tile(np.arange(leaves.shape[1]), batch.num_rows)
                columns = [pa.array(tree), pa.array(leaves.reshape(-1)), batch.column("vec_id").take(pa.array(row)), batch.column("embedding").take(pa.array(row))]
                yield pa.RecordBatch.from_arrays(columns, ["tree", "leaf", "vec_id", "embedding"])

    kind = dict(rows.dtypes)["embedding"]
    placed = candidates.mapInArrow(place, f"tree long, leaf long, vec_id long, embedding {kind}")
    sizes = {(r.tree, r.leaf): r["count"] for r in placed.groupBy("tree", "leaf").count().collect()}  # bounded by the sample
    all_sizes = vectors.sparkSession.sparkContext.broadcast(sizes)

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = all_sizes.value
        for batch in batches:
            row, places = [], []
            for i, vector in enumerate(_matrix(batch.column("embedding"))):
                for tree, node in shared.value.search(vector, sizes, enough):
                    for part in range(-(-sizes[tree, node] // most_group)):
                        row.append(i)
                        places.append((tree, node, part))
            columns = [pa.array([p[i] for p in places], pa.int64()) for i in range(3)]
            at = pa.array(row, pa.int64())
            columns += [batch.column("vec_id").take(at), batch.column("embedding").take(at)]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "leaf", "part", "vec_id", "embedding"])

    queries = rows.where("query").select("vec_id", "embedding")
    walked = queries.mapInArrow(walk, f"tree long, leaf long, part long, vec_id long, embedding {kind}")
    large = [(*place, -(-n // most_group)) for place, n in sizes.items() if n > most_group]
    parts = vectors.sparkSession.createDataFrame(large, "tree long, leaf long, parts long")
    dealt = placed.join(F.broadcast(parts), ["tree", "leaf"], "left").withColumn(
        "part", F.when(F.col("parts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    )

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and there.num_rows:
            ids = there.column("vec_id").to_numpy()
            order = np.argsort(ids)
            ids, points = ids[order], _matrix(there.column("embedding"))[order].astype(np.float64)
            for query, vector in zip(asked.column("vec_id").to_pylist(), _matrix(asked.column("embedding")).astype(np.float64)):
                distance = np.sqrt(((points - vector) ** 2).sum(axis=1))
                distance[ids == query] = np.inf
                best = np.argsort(distance, kind="stable")[:k]
                out += [(query, int(ids[i]), float(distance[i])) for i in best if distance[i] < np.inf]
        columns = list(zip(*out)) or [(), (), ()]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"])

    keys = ["tree", "leaf", "part"]
    found = walked.groupBy(*keys).cogroup(dealt.select(*keys, "vec_id", "embedding").groupBy(*keys)).applyInArrow(compare, RESULT)
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
