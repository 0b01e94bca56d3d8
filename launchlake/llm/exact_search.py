"""Exact nearest neighbours by integer inner product.

Components become whole numbers, so products have no rounding and ties are real ties.
Vectors are packed into tiles. Queries go to the tasks in blocks of bounded size; for each
block every task multiplies it with its tiles, one matrix product per tile, and keeps the
best rows per query as it goes. A tree of groupings then merges the tasks' lists, at most
``_FAN`` at a time, so no group grows with the table.

The work is the number of queries times the number of vectors. What travels is one list of
``k`` entries per task and query, and each block once to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlake.llm.vectors import matrix
from launchlake.sources.store import Work

_FAN = 32
_AT_ONCE = 512
_TILE = "dims int, ids binary, points binary"
_LISTS = "query_id bigint, task int, best array<struct<lost:bigint,vec_id:bigint>>"


def pack_tiles(table: DataFrame, scale: float = 1024, tile_rows: int = 4096) -> DataFrame:
    """Tiles of up to ``tile_rows`` equally long vectors: ``dims``, ``ids`` and ``points``, the whole
    numbers floor(``scale`` * component) as little-endian 64-bit integers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & finite).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def pack(batches):
        waiting: dict[int, list] = {}
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for dims in np.unique(sizes).tolist():
                some = batch.filter(pa.array(sizes == dims))
                points = np.floor(scale * (matrix(some.column("vector")) if dims else np.zeros((len(some), 0))))
                if points.size and np.abs(points).max() >= 2.0**63:
                    raise ValueError("a scaled component exceeds 64 bits")
                parts = waiting.setdefault(dims, [])
                parts.append((some.column("vec_id").to_numpy(), points.astype("<i8")))
                if sum(len(ids) for ids, _ in parts) >= tile_rows:
                    yield from tiles(dims, waiting.pop(dims))
        for dims, parts in waiting.items():
            yield from tiles(dims, parts)

    def tiles(dims, parts):
        ids, points = (np.concatenate(x) for x in zip(*parts))
        for i in range(0, len(ids), tile_rows):
            row = [dims], [ids[i : i + tile_rows].astype("<i8").tobytes()], [points[i : i + tile_rows].tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), pa.array(row[1]), pa.array(row[2])], names=["dims", "ids", "points"])

    return rows.mapInArrow(pack, _TILE)


def _read(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], "<i8")
    return ids, np.frombuffer(row["points"], "<i8").reshape(len(ids), row["dims"])


def _longest(points: np.ndarray) -> float:
    return float(np.sqrt((points.astype(float) ** 2).sum(1)).max(initial=0))


def exact_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """All inner products, in the narrowest type that holds every partial sum exactly.

    No partial sum exceeds the product of the longest query and the longest point."""
    most = _longest(queries) * _longest(points) * 1.001
    if most >= 2.0**63:
        raise ValueError("an inner product exceeds 64 bits")
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return queries.astype(kind) @ points.astype(kind).T


class TopLists:
    """The ``k`` best rows seen so far for each of some queries: highest score, then smallest id."""

    def __init__(self, asked: np.ndarray, k: int):
        self.asked, self.k = asked, k
        self.query, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(len(asked), np.iinfo(np.int64).min)

    def add(self, ids: np.ndarray, products: np.ndarray) -> None:
        """Takes in a tile. Only scores that reach both a query's list and the tile's own best
        ``k`` and one more (the query itself may be among them) are looked at further."""
        bar = self.least.astype(products.dtype)
        if len(ids) > self.k + 1:
            bar = np.maximum(bar, np.partition(products, -self.k - 1, axis=1)[:, -self.k - 1])
        query, row = np.nonzero(products >= bar[:, None])
        other = ids[row] != self.asked[query]
        query, row = query[other], row[other]
        query = np.concatenate([self.query, query])
        scores = np.concatenate([self.scores, products[query[len(self.query) :], row].astype(np.int64)])
        ids = np.concatenate([self.ids, ids[row]])
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        place = np.arange(len(order)) - np.searchsorted(query, query)
        kept = order[place < self.k]
        self.query, self.ids, self.scores = query[place < self.k], ids[kept], scores[kept]
        full = place[place < self.k] == self.k - 1
        self.least[self.query[full]] = self.scores[full]

    def rows(self, task: int) -> pa.RecordBatch:
        starts = np.searchsorted(self.query, np.arange(len(self.asked) + 1)).astype(np.int32)
        entries = pa.StructArray.from_arrays([pa.array(-self.scores), pa.array(self.ids)], names=["lost", "vec_id"])
        columns = [pa.array(self.asked), pa.array(np.full(len(self.asked), task, np.int32)), pa.ListArray.from_arrays(pa.array(starts), entries)]
        return pa.RecordBatch.from_arrays(columns, names=["query_id", "task", "best"])


def search_block(tiles: DataFrame, block: list[dict], k: int) -> DataFrame:
    """Every task's best ``k`` rows for each query of ``block``, which are tiles of queries."""

    def search(batches):
        asked = []
        for dims in sorted({row["dims"] for row in block}):
            ids, points = (np.concatenate(x) for x in zip(*(_read(row) for row in block if row["dims"] == dims)))
            asked += [(ids[i : i + _AT_ONCE], points[i : i + _AT_ONCE]) for i in range(0, len(ids), _AT_ONCE)]
        best = [TopLists(ids, k) for ids, _ in asked]
        for batch in batches:
            for ids, points in map(_read, batch.to_pylist()):
                for (_, queries), lists in zip(asked, best):
                    if queries.shape[1] == points.shape[1]:
                        lists.add(ids, exact_products(queries, points))
        yield from (lists.rows(TaskContext.get().partitionId()) for lists in best if len(lists.ids))

    return tiles.mapInArrow(search, _LISTS)


def top_k(queries: DataFrame, table: DataFrame, k: int = 10, scale: float = 1024, block_rows: int = 16384) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each row of ``queries``, itself
    left out: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``. Products are those of floor(``scale`` * component).
    Vectors that are null or hold null or non-finite components take no part; zero vectors do. A query
    is compared with vectors of its own length only. Rows that repeat a ``vec_id`` are one vector, the
    first of the usable ones in order of their components; rows without ``vec_id`` take no part. A
    product that does not fit 64 bits raises an error. No queries or no vectors give no rows; other
    columns are ignored. About ``block_rows`` queries travel to every task at once."""
    work = Work(table.sparkSession, "exact-search")
    tiles = work.materialize(pack_tiles(table, scale), "tiles")
    asked = work.materialize(pack_tiles(queries, scale).withColumn("tile", F.monotonically_increasing_id()), "queries")
    blocks, room = [], 0
    for row in asked.select("tile", (F.length("ids") / 8).alias("rows")).sort("tile").collect():
        if room < row["rows"]:
            blocks, room = [*blocks, []], max(block_rows, row["rows"])
        blocks[-1].append(row["tile"])
        room -= row["rows"]
    lists = []
    for some in blocks:
        block = [r.asDict() for r in asked.where(F.col("tile").between(some[0], some[-1])).collect()]
        lists.append(_merged(work.materialize(search_block(tiles, block, k), "lists"), k, work))
    if not lists:
        return table.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    found = lists[0]
    for more in lists[1:]:
        found = found.unionByName(more)
    found = found.select("query_id", F.posexplode("best").alias("place", "entry"))
    return found.select("query_id", (F.col("place") + 1).alias("rank"), "entry.vec_id", (-F.col("entry.lost")).alias("score"))


def _merged(lists: DataFrame, k: int, work: Work) -> DataFrame:
    """One list per query, merged level by level."""
    most = lists.agg(F.max("task")).first()[0] or 0
    while True:
        most //= _FAN
        best = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        lists = lists.groupBy("query_id", F.floor(F.col("task") / _FAN).cast("int").alias("task")).agg(best)
        if not most:
            return work.materialize(lists, "merged")
