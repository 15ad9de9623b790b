"""Approximate nearest neighbours through a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.sources.tables import materialize


@dataclass
class Node:
    """A split of space by ``vector @ normal < cut``, or a leaf if ``normal`` is None."""

    leaf: int = -1
    normal: np.ndarray | None = None
    cut: float = 0.0
    below: Node | None = None
    above: Node | None = None


def grow_tree(points: np.ndarray, leaves: int, rng: np.random.Generator, next_leaf: Iterator[int]) -> Node:
    """Halve ``points`` at the median of a random projection until there are ``leaves`` leaves.

    Each split takes the direction of the greatest spread among eight differences of random
    points. Points that no projection separates stay together.
    """
    if leaves > 1 and len(points) > 1:
        pairs = points[rng.integers(len(points), size=(2, 8))]
        normals = pairs[0] - pairs[1]
        lengths = np.linalg.norm(normals, axis=1)
        if lengths.any():
            normals = normals[lengths > 0] / lengths[lengths > 0, None]
            along = points @ normals.T
            best = int(along.var(axis=0).argmax())
            cut = float(np.median(along[:, best]))
            low = along[:, best] < cut
            if low.any():
                parts = [grow_tree(points[side], leaves // 2, rng, next_leaf) for side in (low, ~low)]
                return Node(normal=normals[best], cut=cut, below=parts[0], above=parts[1])
    return Node(leaf=next(next_leaf))


def leaves_of(tree: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector falls into."""
    if tree.normal is None:
        return np.full(len(vectors), tree.leaf)
    low = vectors @ tree.normal < tree.cut
    out = np.empty(len(vectors), dtype=np.int64)
    out[low] = leaves_of(tree.below, vectors[low])
    out[~low] = leaves_of(tree.above, vectors[~low])
    return out


def search_order(forest: list[Node], vector: np.ndarray, visits: int, sizes: np.ndarray, least: int) -> list[int]:
    """The ``visits`` leaves that lie nearest to a vector, over all trees.

    There are more if no tree's leaves among them hold ``least`` vectors; ``sizes`` has how many each leaf holds.

    One priority queue holds the open branches of every tree. A branch waits by the squared
    distances to the cuts that separate it from the vector.
    """
    queue = [(0.0, i, i, tree) for i, tree in enumerate(forest)]
    pushed, found, held = len(queue), [], [0] * len(forest)
    while queue and (len(found) < visits or max(held) < least):
        far, _, of, node = heapq.heappop(queue)
        while node.normal is not None:
            margin = float(vector @ node.normal) - node.cut
            near, other = (node.below, node.above) if margin < 0 else (node.above, node.below)
            heapq.heappush(queue, (far + margin * margin, pushed, of, other))
            pushed += 1
            node = near
        found.append(node.leaf)
        held[of] += int(sizes[node.leaf])
    return found


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def best_in_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """For each query its ``k`` best rows of the block: largest inner product, then smallest id.

    A matrix product finds who can be among the best; their scores are then computed one by
    one in the same way, so that equal vectors tie exactly.
    """
    q_ids, ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
    q, x = _matrix(queries["vector"]), _matrix(rows["vector"])
    found = []
    for at in range(0, len(q) if len(x) else 0, 512):
        part = q[at : at + 512]
        scores = part @ x.T
        scores[q_ids[at : at + 512, None] == ids[None, :]] = -np.inf
        last = min(k, len(x))
        least = np.partition(scores, len(x) - last, axis=1)[:, len(x) - last]
        i, j = np.nonzero((scores >= least[:, None] - 1e-9 * (1 + np.abs(least[:, None]))) & (scores > -np.inf))
        exact = (part[i] * x[j]).sum(axis=1)
        order = np.lexsort((ids[j], -exact, i))
        i, j, exact = i[order], j[order], exact[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        top = place < k
        found.append((q_ids[at + i[top]], ids[j[top]], exact[top]))
    if not found:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    trees: int = 4,
    leaves: int = 32,
    visit_share: float = 0.28,
    fit_rows: int = 20_000,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both tables have ``vec_id`` (long) and ``embedding`` (array). Returns query_id, rank
    (from 1), vec_id and score, without the query's own row; ties go to the smaller vec_id.
    Vectors that are missing, zero, or hold missing or non-finite numbers take no part, nor do
    those without an id or of another length than most. Repeated rows count once. An empty
    table gives an empty result.

    The trees are fitted to a random sample of about ``fit_rows`` vectors, and every vector is
    in one leaf of each tree. A query visits ``visit_share`` of all leaves, the nearest first,
    or more until ``k`` others are within reach, and ranks all rows of those exactly. Where
    vectors have few near neighbours, as random ones in many dimensions, recall needs a large
    share; where they cluster, a small one does.
    Rows and queries meet in blocks of about ``block_rows``, however full a leaf is.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = usable & F.exists("embedding", lambda v: v != 0) & F.col("vec_id").isNotNull()
    clean = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(usable)
    answer = "query_id long, rank int, vec_id long, score double"
    # Repeated rows would take the places of others among the best of a block.
    vectors, queries = materialize(clean(vectors).distinct(), "vectors"), clean(queries).distinct()
    lengths = vectors.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    if usual is None:
        return spark.createDataFrame([], answer)
    same_length = F.size("embedding") == usual["length"]
    vectors, queries = vectors.filter(same_length), queries.filter(same_length)
    n, asked = usual["n"], queries.count()
    sample = vectors.sample(min(1.0, fit_rows / n), seed).limit(2 * fit_rows).select("embedding").toArrow()
    points = _matrix(sample["embedding"]) if sample.num_rows else np.zeros((1, usual["length"]))
    ids = iter(range(trees * leaves))
    forest = [grow_tree(points, leaves, np.random.default_rng([seed, t]), ids) for t in range(trees)]
    n_leaves = next(ids, trees * leaves)
    visits = max(trees, round(visit_share * n_leaves))
    # The sample's vectors in each leaf: all of a small table, and never more than there are.
    sizes = np.bincount(np.concatenate([leaves_of(tree, points) for tree in forest]), minlength=n_leaves)
    row_blocks = max(1, -(-n // (leaves * block_rows)))
    query_blocks = max(1, -(-asked // block_rows))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["vector"])
            found = np.stack([leaves_of(tree, x) for tree in forest], axis=1)
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(forest))
            yield batch.append_column("leaf", pa.ListArray.from_arrays(offsets, pa.array(found.ravel())))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [search_order(forest, q, visits, sizes, k + 1) for q in _matrix(batch["vector"])]
            yield batch.append_column("leaf", pa.array(found, pa.list_(pa.int64())))

    # A leaf's rows are dealt over row_blocks and its queries over query_blocks: a row goes to
    # each block of queries, a query to each block of rows.
    dealt = lambda c, blocks: F.pmod(F.xxhash64(c), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    cells = ["leaf", "row_block", "query_block"]
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    rows = rows.mapInArrow(place, "vec_id long, vector array<double>, leaf array<long>")
    rows = rows.select("vec_id", "vector", F.explode("leaf").alias("leaf"), dealt("vec_id", row_blocks).alias("row_block"))
    rows = rows.select("*", every(query_blocks).alias("query_block"))
    wanted = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    wanted = wanted.mapInArrow(visit, "query_id long, vector array<double>, leaf array<long>")
    wanted = wanted.select(
        "query_id", "vector", F.explode("leaf").alias("leaf"), dealt("query_id", query_blocks).alias("query_block")
    ).select("*", every(row_blocks).alias("row_block"))
    scored = wanted.groupBy(*cells).cogroup(rows.groupBy(*cells)).applyInArrow(
        lambda left, right: best_in_block(left, right, k),
        "query_id long, vec_id long, score double",
    )
    # A row met in several trees has the same score in each, so its copies share one rank.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = scored.withColumn("rank", rank).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score").distinct()
