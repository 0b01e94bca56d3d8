"""Links near-duplicate vectors with a subspace pigeonhole join.

Unit vectors of cosine c lie at squared distance 2 - 2c. A fixed random rotation spreads
that distance over all coordinates, which are then split into low-dimensional blocks. If
every block of two vectors were farther apart than its share of the squared distance, the
whole would be too, so near vectors are near in at least one block. Each block is joined
on its own within that budget, and what is found is verified in full precision.

A block is joined by range: its first coordinate is cut into slices as wide as the block's
budget, and vectors meet those of their own and the next slice. Slices that hold many
vectors are cut into tiles, and each pair of tiles is a task of its own. Tasks return one
row per linked vector, not the pairs, so large groups of copies stay small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlake.llm.components import with_components
from launchlake.llm.vectors import matrix, usable
from launchlake.sources.store import Work


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in the axes of a rotation that depends on the number of dimensions alone."""
    dims = vectors.shape[1]
    turn, _ = np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))
    return vectors / np.linalg.norm(vectors / np.abs(vectors).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(vectors).max(1, keepdims=True) @ turn


def _edges_of(dims: int, block_dims: int) -> list[tuple[int, int]]:
    """First and last coordinate of each block."""
    return [(i, min(i + block_dims, dims)) for i in range(0, dims, block_dims)]


def link_near_vectors(table: DataFrame, min_cosine: float = 0.93, block_dims: int = 16, tile_rows: int = 4096) -> DataFrame:
    """One row per ``vec_id`` of ``table`` (``vec_id``, ``embedding``, ``label``): ``n_links``, how many
    other vectors of its label have a cosine of at least ``min_cosine`` with it, and ``component_id``,
    the smallest ``vec_id`` reachable over such links, itself included.

    Vectors without label, and those that are null, empty, zero or hold null or non-finite components,
    link with nothing. Rows that repeat a ``vec_id`` are one vector. Vectors of one label that differ in
    length raise an error. Rows without ``vec_id`` are left out; other columns are ignored.
    """
    work = Work(table.sparkSession, "vector-links")
    budget = 2 - 2 * min_cosine + 1e-9

    def cut(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            turned = _rotated(matrix(batch.column("vector")))
            dims = turned.shape[1]
            slices = [np.floor(turned[:, a] / math.sqrt(budget * (b - a) / dims)) for a, b in _edges_of(dims, block_dims)]
            rows = pa.array(list(np.array(slices, np.int32).T), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, rows], names=["vec_id", "vector", "label", "slices"])

    labelled = usable(table, "label").where("label is not null").select("vec_id", "vector", F.col("label").cast("string"))
    vectors = work.materialize(labelled.mapInArrow(cut, "vec_id bigint, vector array<double>, label string, slices array<int>"), "slices")

    key = ["label", "block", "slice"]
    placed = vectors.select("vec_id", "vector", "label", F.posexplode("slices").alias("block", "own"))
    placed = placed.select("*", F.explode(F.sequence(F.col("own"), F.col("own") + 1)).alias("slice"))
    sizes = placed.groupBy(key).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    tiled = placed.join(sizes, key).withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiled = tiled.select(*key, F.least("tile", "other").alias("t1"), F.greatest("tile", "other").alias("t2"), "tile", "own", "vec_id", "vector")

    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        ids, raw = group["vec_id"].to_numpy(), matrix(group["vector"])
        home = group["own"].to_numpy() == group["slice"][0].as_py()
        tile, block = group["tile"].to_numpy(), group["block"][0].as_py()
        apart = group["t1"][0].as_py() != group["t2"][0].as_py()
        turned = _rotated(raw)
        blocks = [(turned[:, a:b], budget * (b - a) / turned.shape[1]) for a, b in _edges_of(turned.shape[1], block_dims)]
        unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

        def near(k: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            part, most = blocks[k]
            x, y = part[rows], part[columns]
            return (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T <= most

        everyone = np.arange(len(ids))
        for start in range(0, len(ids), 512):
            rows = everyone[start : start + 512]
            columns = everyone[start:]
            found = near(block, rows, columns) & (rows[:, None] < columns) & (home[rows][:, None] | home[columns])
            if apart:
                found &= tile[rows][:, None] != tile[columns]
            if not found.any():
                continue
            some_rows, some_columns = found.any(1), found.any(0)
            rows, columns, found = rows[some_rows], columns[some_columns], found[some_rows][:, some_columns]
            for earlier in range(block):  # a pair counts in the first block that finds it
                found &= ~near(earlier, rows, columns)
            found &= unit[rows] @ unit[columns].T >= min_cosine
            links[rows] += found.sum(1)
            links[columns] += found.sum(0)
            for row, linked in zip(rows, found):
                roots = root[columns[linked]]
                if len(roots) and (roots != root[row]).any():
                    joined = np.unique(np.append(roots, root[row]))
                    root[np.isin(root, joined)] = joined[0]
        linked = links > 0
        return pa.table({"vec_id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    found = tiled.groupBy(*key, "t1", "t2").applyInArrow(join, "vec_id bigint, links bigint, root bigint")
    found = work.materialize(found, "links")
    counts = found.groupBy(F.col("vec_id").alias("_vec")).agg(F.sum("links").alias("n"))
    everyone = table.where("vec_id is not null").select(F.col("vec_id").cast("bigint")).distinct()
    counted = everyone.join(counts, F.col("vec_id") == F.col("_vec"), "left")
    counted = counted.select("vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"))
    return with_components(counted, "vec_id", found.select("vec_id", "root"))
