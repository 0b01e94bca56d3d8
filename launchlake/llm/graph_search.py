"""Approximate nearest neighbours by inner product, on robustly pruned directed graphs.

Vectors are dealt to shards of bounded size. Each shard becomes a graph: greedy searches
propose neighbours for every vector, and relaxed pruning keeps those that no kept neighbour
already covers, so that edges lead in diverse directions. A beam search then follows the
graph from a central vector towards a query. Every query is searched in every shard.

Largest inner product becomes nearest distance with one more coordinate, which lifts all
vectors of a shard to one length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlake.llm.vectors import matrix, usable
from launchlake.sources.store import Work

_AT_ONCE = 512


class Graph:
    """A pruned graph over the rows of ``vectors``, whose length is the same for all."""

    def __init__(self, vectors: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.2, edges: np.ndarray | None = None):
        self.vectors, self.degree, self.beam, self.relax = vectors.astype(np.float32), degree, beam, relax
        self.start = int((self.vectors @ self.vectors.mean(0)).argmax()) if len(vectors) else 0
        if edges is not None:
            self.edges = edges
            return
        n = len(vectors)
        rng = np.random.default_rng(n)
        self.edges = rng.integers(0, max(n, 1), (n, degree)).astype(np.int32)
        for rows in np.array_split(rng.permutation(n), max(1, math.ceil(n / _AT_ONCE))):
            if len(rows):
                self._insert(rows)

    def _insert(self, rows: np.ndarray) -> None:
        """Gives ``rows`` new neighbours, and makes those point back."""
        near, _ = self.search(self.vectors[rows], self.beam)
        self.edges[rows] = self._prune(rows, np.hstack([near, self.edges[rows]]))
        back = np.stack([self.edges[rows].ravel(), np.repeat(rows, self.degree)])
        back = back[:, back[0] != back[1]]
        back = back[:, np.argsort(back[0], kind="stable")]
        targets, starts, counts = np.unique(back[0], return_index=True, return_counts=True)
        for some in np.array_split(np.arange(len(targets)), max(1, math.ceil(len(targets) / _AT_ONCE))):
            if not len(some):
                continue
            wide = np.repeat(targets[some][:, None], counts[some].max(), axis=1)
            for k, (s, c) in enumerate(zip(starts[some], counts[some])):
                wide[k, :c] = back[1, s : s + c]
            self.edges[targets[some]] = self._prune(targets[some], np.hstack([self.edges[targets[some]], wide]))

    def _prune(self, rows: np.ndarray, options: np.ndarray) -> np.ndarray:
        """For each row the nearest option, then the nearest that no chosen one covers, and so on.

        Places left over go to the nearest covered options, which keeps groups of near copies
        connected; a row without enough options is filled up with itself."""
        options = np.sort(options, axis=1)
        repeated = np.zeros(options.shape, bool)
        repeated[:, 1:] = options[:, 1:] == options[:, :-1]
        at = self.vectors[options]
        distance = 2 - 2 * np.einsum("rd,rod->ro", self.vectors[rows], at)
        distance[repeated | (options == rows[:, None])] = np.inf
        between = 2 - 2 * at @ at.transpose(0, 2, 1)
        every, kept, free = np.arange(len(rows)), np.zeros(options.shape, bool), distance.copy()
        for _ in range(self.degree):
            best = free.argmin(1)
            found = np.isfinite(free[every, best])
            if not found.any():
                break
            kept[every[found], best[found]] = True
            free[self.relax * between[every, best] <= distance] = np.inf
            free[every, best] = np.inf
        order = np.argsort(np.where(kept, distance - 10, distance), axis=1, kind="stable")[:, : self.degree]
        chosen = np.where(np.isfinite(distance[every[:, None], order]), options[every[:, None], order], rows[:, None])
        return chosen.astype(np.int32)

    def search(self, queries: np.ndarray, beam: int, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest rows found for each query, nearest first, and their products.

        All queries advance together; each turn opens the ``width`` nearest rows not opened yet."""
        n, every = len(queries), np.arange(len(queries))[:, None]
        queries = queries.astype(np.float32)
        ids = np.full((n, beam), self.start, np.int32)
        score = np.full((n, beam), -np.inf, np.float32)
        score[:, 0] = queries @ self.vectors[self.start]
        opened = np.ones((n, beam), bool)
        opened[:, 0] = False
        seen = np.zeros((n, len(self.vectors)), bool)
        seen[:, self.start] = True
        while not opened.all():
            turn = np.argsort(opened, axis=1, kind="stable")[:, :width]
            new = self.edges[np.where(opened[every, turn], self.start, ids[every, turn])].reshape(n, -1)
            opened[every, turn] = True
            new = np.sort(new, axis=1)
            known = seen[every, new]
            known[:, 1:] |= new[:, 1:] == new[:, :-1]
            seen[every, new] = True
            found = np.einsum("qd,qnd->qn", queries, self.vectors[new])
            found[known] = -np.inf
            ids, score = np.hstack([ids, new]), np.hstack([score, found])
            opened = np.hstack([opened, known])
            best = np.argsort(-score, axis=1, kind="stable")[:, :beam]
            ids, score, opened = ids[every, best], score[every, best], opened[every, best]
            opened |= score == -np.inf
        return ids, score


def _lifted(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Vectors with one more coordinate that gives all the length 1, and their common divisor."""
    squares = (vectors**2).sum(1)
    most = math.sqrt(squares.max()) if len(vectors) else 1.0
    return np.hstack([vectors / most, np.sqrt(np.maximum(0, 1 - squares / most**2))[:, None]]), most


def build_index(table: DataFrame, shard_rows: int = 4096, degree: int = 32, beam: int = 64) -> DataFrame:
    """One row per shard of about ``shard_rows`` vectors: ``shard``, ids, vectors and edges.

    ``table`` has ``vec_id`` and ``embedding``; which vectors take part says ``vectors.usable``.
    The index is written to the shared folder, so a lost executor costs no graph."""
    work = Work(table.sparkSession, "graph-index")
    vectors = work.materialize(usable(table), "vectors")
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        raw = matrix(group["vector"])
        graph = Graph(_lifted(raw)[0], degree, beam)
        row = {"shard": group["shard"][0].as_py(), "size": len(raw), "ids": group["vec_id"].to_numpy().astype("<i8").tobytes()}
        row |= {"vectors": raw.astype("<f8").tobytes(), "edges": graph.edges.astype("<i4").tobytes()}
        return pa.Table.from_pylist([row], pa.schema([("shard", pa.int32()), ("size", pa.int32()), *((c, pa.binary()) for c in ("ids", "vectors", "edges"))]))

    index = dealt.groupBy("shard").applyInArrow(build, "shard int, size int, ids binary, vectors binary, edges binary")
    return work.materialize(index, "graphs")


def search_index(index: DataFrame, queries: DataFrame, k: int = 20, beam: int = 100, block_rows: int = 2048) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``queries`` (``vec_id``, ``embedding``), itself
    left out: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, their inner product in double
    precision. Ties go to the smaller ``vec_id``. Queries that are no usable vectors get no rows.

    Queries travel in blocks of about ``block_rows``, one copy per shard."""
    work = Work(index.sparkSession, "graph-search")
    asked = work.materialize(usable(queries), "queries")
    blocks = max(1, math.ceil(asked.count() / block_rows))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def gather(group: pa.Table) -> pa.Table:
        return pa.table({"asked": [group["vec_id"].to_numpy().astype("<i8").tobytes()], "points": [matrix(group["vector"]).astype("<f8").tobytes()]})

    packed = asked.groupBy("block").applyInArrow(gather, "asked binary, points binary")
    last = index.agg(F.max("shard")).first()[0] or 0
    pairs = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last))))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, n = np.frombuffer(row["ids"], "<i8"), row["size"]
                raw = np.frombuffer(row["vectors"], "<f8").reshape(n, -1)
                graph = Graph(_lifted(raw)[0], edges=np.frombuffer(row["edges"], "<i4").reshape(n, -1))
                asked = np.frombuffer(row["asked"], "<i8")
                points = np.frombuffer(row["points"], "<f8").reshape(len(asked), -1)
                for start in range(0, len(asked), _AT_ONCE):
                    some, who = points[start : start + _AT_ONCE], asked[start : start + _AT_ONCE]
                    lifted = np.hstack([some, np.zeros((len(some), 1))])
                    found, rough = graph.search(lifted, max(beam, k + 1))
                    exact = np.einsum("qd,qnd->qn", some, raw[found])
                    exact[~np.isfinite(rough) | (ids[found] == who[:, None])] = -np.inf
                    order = np.lexsort((ids[found], -exact), axis=1)[:, :k]
                    every = np.arange(len(some))[:, None]
                    real = np.isfinite(exact[every, order])
                    columns = [np.repeat(who[:, None], order.shape[1], axis=1), ids[found][every, order], exact[every, order]]
                    yield pa.RecordBatch.from_arrays([pa.array(c[real]) for c in columns], names=["query_id", "vec_id", "score"])

    found = index.join(pairs, "shard").select("size", "ids", "vectors", "edges", "asked", "points")
    found = found.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
