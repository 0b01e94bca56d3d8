"""Mixes documents of several sources in the proportion of given weights.

Every source's documents are put in a random order and cut into blocks of about
``block_words`` words. A source gives a quota of whole blocks, repeated when its
target exceeds its size. A splitting tree deals the quotas to output shards: at
each node a multivariate hypergeometric draw decides how many of each source's
remaining blocks go to the left half of the shards, so quotas are met exactly and
every shard is a fair sample of the mixture. Inside a shard, documents are shuffled.

Only one row per source reaches the driver: the mixture's own configuration.
Which shard a block belongs to follows from the quotas and a seed, so each task
works it out for itself, and reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlake.llm.columns import set_aside
from launchlake.sources.store import Work

Sources = list[str | None]


def cycle_weights(sources: Sources) -> list[float]:
    """Weights 1, 2, 3, repeating, for the sources in code point order, null last."""
    return [1.0 + i % 3 for i in range(len(sources))]


def capped_targets(sizes: list[int], weights: list[float], most_repeats: float) -> list[float]:
    """Shares the sum of ``sizes`` by weight. No target exceeds ``most_repeats`` times its
    source's size; what is cut off is shared among the others by weight, until none exceeds."""
    caps = np.array(sizes, float) * most_repeats
    weights = np.array(weights, float)
    targets, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        left = sum(sizes) - targets[~free].sum()
        shares = np.where(free, weights, 0) / weights[free].sum() * left
        over = free & (shares > caps)
        if not over.any():
            targets[free] = shares[free]
            break
        targets[over], free = caps[over], free & ~over
    return targets.tolist()


class SplittingTree:
    """Deals ``quotas`` (blocks per source) to ``shards`` shards of nearly equal block counts."""

    def __init__(self, quotas: list[int], shards: int, seed: int):
        self.quotas, self.shards, self.seed = quotas, shards, seed
        self.splits: dict[tuple[int, int], list[int]] = {}

    def left(self, low: int, high: int, quotas: list[int]) -> list[int]:
        """Blocks per source that go to the left half of the shards [low, high)."""
        if (low, high) not in self.splits:
            rng = np.random.default_rng([self.seed, low, high])
            draw = round(sum(quotas) * ((high - low) // 2) / (high - low))
            self.splits[low, high] = rng.multivariate_hypergeometric(quotas, draw, method="marginals").tolist()
        return self.splits[low, high]

    def shard(self, source: int, block: int) -> int | None:
        """The shard that gets the source's ``block``-th block, counted over all its rounds; None beyond its quota."""
        low, high, quotas = 0, self.shards, self.quotas
        if block >= quotas[source]:
            return None
        while high - low > 1:
            left, middle = self.left(low, high, quotas), (low + high) // 2
            if block < left[source]:
                high, quotas = middle, left
            else:
                block -= left[source]
                low, quotas = middle, [q - x for q, x in zip(quotas, left)]
        return low


def _word_counts(batches):
    for batch in batches:
        texts = batch.column(3).cast(pa.binary()).to_pylist()
        sizes = pa.array([len(t.split()) if t else 0 for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], sizes], names=["doc_id", "source", "place", "size"])


def mix_sources(
    docs: DataFrame,
    weights_of: Callable[[Sources], list[float]] = cycle_weights,
    most_repeats: float = 3,
    block_words: int = 1_000_000,
    shard_words: int = 50_000_000,
    seed: int = 17,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, ``place`` (see below), ``size`` in
    words, ``source_size``, ``target`` (both of its source, in words) and ``copies``, an array
    with one struct (``shard``, ``position``) for each time that the mixture takes the document.

    The mixture holds as many words as ``docs``, shared among sources by weight. A source is
    taken whole as often as its target allows, and once more up to the document where its target
    is met best; hence no document is taken more than ``ceil(most_repeats)`` times. ``place``, a
    hash of id and text that gives the document's random place in its source, lets callers join
    the copies to the texts.

    A null source is a source of its own, after all others. Null and empty texts have size 0.
    Rows with equal id and text are taken together. No rows give no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", F.col("source").cast("string"), _place(seed).alias("place"), F.col("text").cast("string"))
    sized = sized.mapInArrow(_word_counts, f"doc_id {id_type}, source string, place bigint, size bigint")
    sized = Work(spark, "mixing").materialize(sized, "sizes")

    sums = {r["source"]: int(r["words"]) for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    sources: Sources = sorted(sums, key=lambda s: (s is None, s or ""))
    sizes = [sums[s] for s in sources]
    targets = capped_targets(sizes, weights_of(sources), most_repeats)
    blocks = [max(1, math.ceil(n / block_words)) for n in sizes]
    rounds = [int(t // n) if n else 0 for t, n in zip(targets, sizes)]
    rest = [t - r * n for t, r, n in zip(targets, rounds, sizes)]

    plan = spark.createDataFrame(
        list(zip(range(len(sources)), sources, blocks, rest)), "number int, name string, blocks int, rest double"
    )
    # One row per source, as many as the driver has just listed.
    placed = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
    cuts = {r["number"]: (r["block"], r["place"]) for r in _cuts(placed).collect()}
    ends = [cuts.get(i, (-1, 0)) for i in range(len(sources))]
    tree = SplittingTree(
        [b * r + end + 1 for b, r, (end, _) in zip(blocks, rounds, ends)], max(1, math.ceil(sum(sizes) / shard_words)), seed
    )
    number = {s: i for i, s in enumerate(sources)}
    copies_type = pa.list_(pa.struct([("shard", pa.int32()), ("position", pa.int64())]))

    def deal(batches):
        for batch in batches:
            rows = [number[s] for s in batch.column(1).to_pylist()]
            copies = []
            for i, place in zip(rows, batch.column(2).to_pylist()):
                block = (place >> 31) * blocks[i] >> 32
                # The mixture holds what the tree deals, but for the documents behind the cut in a source's last block.
                times = rounds[i] + (block != ends[i][0] or place <= ends[i][1])
                dealt = [(tree.shard(i, k * blocks[i] + block), _position(place, k)) for k in range(times)]
                copies.append([copy for copy in dealt if copy[0] is not None])
            columns = [
                *batch.columns,
                pa.array([sizes[i] for i in rows], pa.int64()),
                pa.array([targets[i] for i in rows], pa.float64()),
                pa.array([[{"shard": s, "position": p} for s, p in c] for c in copies], copies_type),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "source", "place", "size", "source_size", "target", "copies"]
    return sized.mapInArrow(
        deal,
        f"doc_id {id_type}, source string, place bigint, size bigint, source_size bigint, target double, "
        "copies array<struct<shard: int, position: bigint>>",
    )


def take_mixture(docs: DataFrame, mixture: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as ``mixture``, made from them by ``mix_sources`` with the same
    seed, takes them: shard by shard, in each shard's own random order."""
    docs, restore = set_aside(docs, "doc_id", "text")
    copies = mixture.select(F.col("doc_id").alias("_doc"), F.col("place").alias("_place"), "copies").where(F.size("copies") > 0)
    copies = copies.dropDuplicates(["_doc", "_place"])
    placed = docs.withColumn("_at", _place(seed))
    joined = placed.join(copies, (F.col("_at") == F.col("_place")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
    taken = joined.select(*docs.columns, F.explode("copies").alias("_copy"))
    ordered = taken.repartitionByRange("_copy.shard", "_copy.position").sortWithinPartitions("_copy.shard", "_copy.position")
    return restore(ordered.drop("_copy"))


def _place(seed: int) -> Column:
    """A document's random place in its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.col("text").cast("string")), 1)


def _position(place: int, copy: int) -> int:
    """A copy's random place in its shard: the document's place mixed with the copy's number."""
    x = (place + (copy + 1) * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 % 2**64
    return (x ^ x >> 31) * 0x94D049BB133111EB % 2**63


def _cuts(placed: DataFrame) -> DataFrame:
    """Per source, the last block of its incomplete round and the last place taken in it.

    Sums per block come first, so running sums go over blocks and then over the
    documents of one block, never over a whole source. Nothing is returned for a
    source whose round would stay empty.
    """
    block = F.shiftright(F.shiftright("place", 31) * F.col("blocks"), 32)
    placed = placed.withColumn("block", block.cast("int"))
    earlier = Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("number", "block", "rest").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    last = sums.where("rest > before and rest <= before + words").select("number", "block", "before")
    # One block per source.
    inside = placed.join(F.broadcast(last), ["number", "block"])
    upto = Window.partitionBy("number", "block").orderBy("place")
    taken = inside.withColumn("miss", F.abs(F.col("before") + F.sum("size").over(upto) - F.col("rest")))
    best = taken.groupBy("number", "block").agg(
        F.min(F.struct("miss", "place")).alias("best"), F.first(F.col("rest") - F.col("before")).alias("gap")
    )
    # Taking nothing of the block may come nearer than taking its first document.
    place = F.when(F.col("best.miss") <= F.col("gap"), F.col("best.place")).otherwise(F.lit(-1))
    return best.select("number", "block", place.alias("place"))
