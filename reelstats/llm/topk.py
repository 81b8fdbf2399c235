"""Exact nearest vectors by inner product with the threshold algorithm.

Each block of vectors keeps one sorted list per dimension. A query walks down
all lists at once, from the end that suits the sign of its own component, and
scores every vector it meets. No vector below the current depth can score more
than the components at that depth allow, so the walk ends as soon as this
bound falls under the k-th best score. Queries meet every block; the best of
all blocks are merged per query.

A task holds one block, sorts its lists once, and then reads the query groups
sent to it one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per block and queries per group; together they bound a task's memory.
BLOCK = 16_384
GROUP = 512
#: Query groups that one task at most searches for in its block; bounds what a lost task costs.
SHARE = 64
FIRST_DEPTH = 64


class SortedLists:
    """A block of integer vectors with its per-dimension lists, highest component first.

    ``reach`` is the largest absolute component of the queries to come.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, reach: int):
        # Whole numbers stay exact in floats while no sum of products can leave the mantissa.
        largest = float(max(np.abs(vectors).max(initial=1), 1)) * max(reach, 1) * max(1, vectors.shape[1])
        exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
        self.ids, self.vectors = ids, vectors.astype(exact)
        self.order = np.argsort(-self.vectors, axis=0, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(self.vectors, self.order, 0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own; ties go to smaller ids."""
        n, query = len(self.ids), query.astype(self.vectors.dtype)
        rising, falling = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
        seen = self.ids == query_id
        rows, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        done, depth = 0, min(n, FIRST_DEPTH)
        while True:
            met = np.zeros(n, bool)
            met[self.order[done:depth, falling]] = True
            met[self.order[n - depth:n - done, rising]] = True
            if depth == n:
                met[:] = True  # a query of zeros has no list to walk
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            if len(rows) > k:
                kept = scores >= np.partition(scores, -k)[-k]
                rows, scores = rows[kept], scores[kept]
            if depth == n or seen.all():
                break
            bound = self.sorted[depth - 1, falling] @ query[falling] + self.sorted[n - depth, rising] @ query[rising]
            if len(rows) >= k and scores.min() > bound:  # an equal score could still have a smaller id
                break
            done, depth = depth, min(n, depth * 4)
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[first]], scores[first].astype(np.int64)


def _blocks(vectors: DataFrame, size: int, total: int, name: str) -> DataFrame:
    """Vectors packed into about ``total / size`` rows (``name``, ids, values); equal rows count once."""
    n = max(1, -(-total // size))
    # Rows are dealt by id and content, so that one repeated id or vector cannot fill a block.
    dealt = vectors.withColumn(name, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int"))
    packed = F.sort_array(F.collect_set(F.struct("vec_id", "vector")))
    return dealt.groupBy(name).agg(packed.alias("rows"))


def _search(batches: Iterator[pa.RecordBatch], k: int, reach: int) -> Iterator[pa.RecordBatch]:
    """Answer the query groups that follow each block (a row without group). A block without vectors has no row."""
    held, lists = None, None
    for batch in batches:
        for block, group, rows in zip(batch.column("block").to_pylist(), batch.column("group").to_pylist(), batch.column("rows")):
            if group is not None and block != held:
                continue
            ids, vectors = _unpacked(rows)
            if group is None:
                held, lists = block, SortedLists(ids, vectors, reach)
                continue
            found = [lists.best(q, v, k) for q, v in zip(ids.tolist(), vectors)]
            counts = [len(f[0]) for f in found]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(sum(counts), group, np.int32)),
                pa.array(np.repeat(np.arange(len(found)), counts)), pa.array(np.repeat(ids, counts)),
                pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                names=["group", "place", "query_id", "vec_id", "score"])


def _unpacked(rows: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = rows.values.field("vec_id"), rows.values.field("vector")
    return ids.to_numpy(zero_copy_only=False), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """Each component x as floor(scale * x); null if a component is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's k highest inner products.

    ``vectors`` has vec_id and vector (array of long, one length for all).
    Null vectors, empty vectors and null ids take no part. A query leaves out
    all rows with its own id. Fewer than k others: all of them. Rows that are
    equal in id and vector count once; if an id has several vectors, each of
    them is a query with ranks of its own.
    """
    sound = vectors.where("vec_id is not null and size(vector) > 0")
    queries = sound.where(is_query)
    largest = F.array_max(F.transform("vector", F.abs))
    sizes = sound.agg(F.count("*").alias("n"), F.count(F.when(is_query, 1)).alias("queries"),
                      F.coalesce(F.max(F.when(is_query, largest)), F.lit(0)).alias("reach")).first()
    n_blocks, n_groups = (max(1, -(-n // size)) for n, size in ((sizes["n"], BLOCK), (sizes["queries"], GROUP)))
    # Each block goes to a few tasks that share the query groups: more where there are fewer blocks than cores.
    idle = -(-vectors.sparkSession.sparkContext.defaultParallelism // n_blocks)
    shares = max(-(-n_groups // SHARE), min(n_groups, idle))
    blocks = (_blocks(sound, BLOCK, sizes["n"], "block")
              .select("block", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
                      F.lit(None).cast("int").alias("group"), "rows"))
    groups = (_blocks(queries, GROUP, sizes["queries"], "group")
              .select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
                      (F.col("group") % shares).alias("share"), "group", "rows"))
    met = (blocks.unionByName(groups).repartition("block", "share")
           .sortWithinPartitions("block", "share", F.col("group").asc_nulls_first()).select("block", "group", "rows"))
    found = met.mapInArrow(partial(_search, k=k, reach=sizes["reach"]),
                           "group int, place long, query_id long, vec_id long, score long")
    # Every block meets the queries of a group in the same order, so the place in it tells them apart.
    order = Window.partitionBy("group", "place").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
