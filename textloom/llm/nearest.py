"""The nearest vectors of each query, exactly, as a join of blocks.

Queries and candidates are packed into blocks, and every block of queries
meets every block of candidates once, in a tile.  A tile first multiplies the
vectors as rounded to whole numbers of eight bits.  Rounding moves a vector by
a known length, so each product bounds the true distance from both sides.
Only pairs that may still be among the nearest are measured in double
precision.  Each tile keeps a heap of the best for each query, and the heaps
of all tiles are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.llm.common import stored

#: Numbers in a block of queries, and in a lane of candidates: 16 and 64 MB.
BLOCK = 1 << 22
LANE = 1 << 24
#: Candidates that are packed in one row.
PACKED = 2048
#: Pairs whose product is held at once, and numbers of pairs measured at once.
PAIRS = 1 << 21
#: Products of whole numbers up to 127 add up exactly in single precision below this many.
EXACT = (1 << 24) // 127**2


class Rounded:
    """Vectors as whole numbers up to 127 times a scale, with what that loses."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors.astype(np.float64)
        self.scale = np.abs(self.exact).max(axis=1) / 127
        self.whole = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        near = self.whole * self.scale[:, None]
        self.lost = np.sqrt(((self.exact - near) ** 2).sum(axis=1))
        self.square = (near**2).sum(axis=1)

    def products(self, other: Rounded, rows: slice) -> np.ndarray:
        kind = np.float32 if self.whole.shape[1] < EXACT else np.float64
        return self.whole[rows].astype(kind) @ other.whole.astype(kind).T

    def bounds(self, other: Rounded, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest distance that each pair can have."""
        both = self.products(other, rows) * self.scale[rows, None] * other.scale
        square = self.square[rows, None] + other.square
        far = np.sqrt(np.maximum(square - 2 * both, 0))
        # Room for the rounding of this sum itself.
        room = self.lost[rows, None] + other.lost + 1e-7 * np.sqrt(square)
        return far - room, far + room


class Heaps:
    """The ``k`` best candidates so far of each query of a block."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.ids, self.k = Rounded(queries), ids, k
        self.far = np.full((len(ids), k), np.inf)
        self.found = np.zeros((len(ids), k), np.int64)

    def meet(self, candidates: Rounded, ids: np.ndarray) -> None:
        step = max(1, PAIRS // len(ids))
        for at in range(0, len(self.ids), step):
            rows = slice(at, at + step)
            least, most = self.queries.bounds(candidates, rows)
            own = self.ids[rows, None] == ids
            most[own] = np.inf
            limit = self.far[rows, -1]
            if len(ids) >= self.k:
                limit = np.minimum(limit, np.partition(most, self.k - 1, axis=1)[:, self.k - 1])
            q, c = np.nonzero((least <= limit[:, None]) & ~own)
            self._push(q + at, c, candidates, ids)

    def _push(self, q: np.ndarray, c: np.ndarray, candidates: Rounded, ids: np.ndarray) -> None:
        """Measure these pairs, and keep the best of them and of the heaps."""
        if not len(q):
            return
        far = np.empty(len(q))
        step = max(1, PAIRS // candidates.exact.shape[1])
        for at in range(0, len(q), step):
            apart = self.queries.exact[q[at : at + step]] - candidates.exact[c[at : at + step]]
            far[at : at + step] = np.sqrt((apart**2).sum(axis=1))
        changed = np.unique(q)
        full = np.isfinite(self.far[changed])
        q = np.concatenate([np.repeat(changed, full.sum(axis=1)), q])
        far = np.concatenate([self.far[changed][full], far])
        found = np.concatenate([self.found[changed][full], ids[c]])
        order = np.lexsort((found, far, q))
        q, far, found = q[order], far[order], found[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        best = rank < self.k
        self.far[q[best], rank[best]], self.found[q[best], rank[best]] = far[best], found[best]


def _matrix(values: pa.ListScalar, rows: int) -> np.ndarray:
    return values.values.to_numpy().reshape(rows, -1)


def _tile(k: int):
    def nearest(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(queries) and len(candidates):
            ids = queries["query_ids"][0].values.to_numpy()
            heaps = Heaps(_matrix(queries["queries"][0], len(ids)), ids, k)
            for row in range(len(candidates)):
                ids = candidates["ids"][row].values.to_numpy()
                heaps.meet(Rounded(_matrix(candidates["vectors"][row], len(ids))), ids)
            q, rank = np.nonzero(np.isfinite(heaps.far))
            columns = [heaps.ids[q], heaps.found[q, rank], heaps.far[q, rank]]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return nearest


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one length as one row, with their ids and numbers."""
    for whole in batches:
        for batch in (whole.slice(k, PACKED) for k in range(0, len(whole), PACKED)):
            for dims in batch.column("dims").unique():
                some = batch.filter(pc.equal(batch.column("dims"), dims))
                lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (some.column("id"), some.column("vector").flatten())]
                yield pa.RecordBatch.from_arrays([pa.array([dims.as_py()], pa.int32()), *lists], ["dims", "ids", "vectors"])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers only, and not all 0."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``is_query`` selects,
    the ``k`` rows of ``vectors`` at the smallest Euclidean distance, or all
    where there are fewer.  Equal distances go by the smaller id.

    Rows whose vector is null, all 0, or has null or non-finite numbers take
    no part, nor do rows without an id.  Vectors of different lengths are never
    near each other.  A query whose id stands on several rows is answered once,
    for the smallest of their vectors, and is never its own answer; a candidate
    is listed as often as it stands in the table.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    fit = rows.filter(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("dims", F.size("vector"))
    asked = fit.filter("asks").groupBy("dims", "id").agg(F.min("vector").alias("vector"))
    asked = stored(asked.groupBy("id").agg(F.min(F.struct("vector", "dims")).alias("v")).select("id", "v.vector", "v.dims"), "queries")
    n_blocks, n_lanes = ((t.agg(F.sum(F.col("dims").cast("bigint"))).first()[0] or 0) // size + 1 for t, size in ((asked, BLOCK), (fit, LANE)))

    def dealt(key: str, into: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(into))

    def each(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))).alias(name)

    numbers = fit.schema["vector"].dataType.simpleString()
    blocks = asked.groupBy("dims", dealt("id", n_blocks).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("q"))
    packed = fit.select("dims", "id", "vector").mapInArrow(_pack, f"dims int, ids array<bigint>, vectors {numbers}")
    # Either side is copied for each part of the other, so that every two parts meet in one task.
    left = blocks.select("dims", "block", each("lane", n_lanes), F.col("q.id").alias("query_ids"), F.flatten("q.vector").alias("queries"))
    right = packed.select("dims", each("block", n_blocks), dealt("ids", n_lanes).alias("lane"), "ids", "vectors")
    tile = ("dims", "block", "lane")
    found = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(_tile(k), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
