"""Links documents whose word shingles overlap enough, exactly.

Finding the documents that share enough shingles with a given one is a T-occurrence
search over inverted lists. As in DivideSkip, only the shortest of a document's lists are
merged: a partner must stand in at least one of them. For what they propose, the other,
long lists are probed by binary search, without being read.

Lists are kept few and short in three ways, none of which loses a link:

- Documents with equal shingle sets are one class.
- Similar sets share several of their smallest hashes, so only those are exchanged at first, and
  documents that share too few of them with others drop out. Whole sets are exchanged for the rest.
- Classes are first linked to the one that heads most of their lists. Only lists that still hold
  several groups can add links.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlake.llm.components import components
from launchlake.llm.hashing import Parts, deal, dealt, mixed
from launchlake.sources.store import Work

# A class of very many documents is spread over this many join keys.
_SPREAD = 16
_POSTING = np.dtype([("shingle", "<u8"), ("key", "<i8"), ("size", "<i4")])


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words, A-Z in lower case; of the whole text
    if it has fewer words; none for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    run = min(words, len(found))
    return np.unique(Parts(b" ".join(found)).hashes((ends - lengths)[: len(found) - run + 1], ends[run - 1 :]))


def _least(n, percent: int):
    """How many of its ``n`` shingles a set shares with any similar one."""
    return (percent * n + 99) // 100


def _more(n, percent: int):
    return np.minimum(8 + n // 10, _least(n, percent))


def _exchanged(n, percent: int):
    """How many of a set's hashes, smallest first, are exchanged: all that a similar set may lack, and more."""
    return n - _least(n, percent) + _more(n, percent)


def _needed(n, percent: int):
    """How many of those it shares with any similar set, which may be smaller and so exchange fewer."""
    return _more(_least(n, percent), percent)


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` (distinct) and
    ``component_id``, the smallest ``doc_id`` reachable over links, itself included.

    Two documents link when the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``percent`` %. A text of fewer words is one shingle. Null, empty and blank texts have none and link
    with nothing, and so do rows without ``doc_id``. Repeated rows are kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    work = Work(spark, "shingles")
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.col("text").cast("string"))

    def key_of(hashes: np.ndarray) -> int:
        return int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)

    def summarize(batches):
        for batch in batches:
            sets = [shingle_hashes(t, words) for t in batch.column(1).to_pylist()]
            keys = pa.array([key_of(s) if len(s) else None for s in sets], pa.int64())
            starts = pa.array([s[: _exchanged(len(s), percent)].tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sets), pa.int64()), keys, starts], names=["doc_id", "n_shingles", "key", "hashes"])

    sets = work.materialize(docs.mapInArrow(summarize, f"doc_id {id_type}, n_shingles bigint, key bigint, hashes binary"), "sets")
    known = sets.where("key is not null and doc_id is not null")
    classes = work.materialize(known.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "classes")

    def post(batches):
        for batch in batches:
            starts = [np.frombuffer(s, "<u8") for s in batch.column("hashes").to_pylist()]
            if starts:
                lengths = list(map(len, starts))
                postings = np.empty(sum(lengths), _POSTING)
                postings["shingle"] = np.concatenate(starts)
                postings["key"] = np.repeat(batch.column("key").to_numpy(), lengths)
                postings["size"] = np.repeat(batch.column("n_shingles").to_numpy(), lengths)
                found, blocks = deal(postings["shingle"], buckets, postings)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(blocks, pa.binary())], names=["bucket", "postings"])

    def invert(group: pa.Table) -> pa.Table:
        """The inverted lists of a range of shingles, but for those with one class only. Neighbouring
        shingles mostly stand in the same classes, so lists with the same members are merged into one."""
        postings = dealt(group["postings"], _POSTING)
        postings = postings[np.lexsort((postings["key"], postings["shingle"]))]
        fresh = np.ones(len(postings), bool)
        fresh[1:] = (postings["shingle"][1:] != postings["shingle"][:-1]) | (postings["key"][1:] != postings["key"][:-1])
        postings = postings[fresh]
        _, starts, lengths = np.unique(postings["shingle"], return_index=True, return_counts=True)
        shared = np.repeat(lengths, lengths) > 1
        members = np.bitwise_xor.reduceat(mixed(postings["key"].astype(np.uint64)), starts) if len(starts) else np.zeros(0, np.uint64)
        members, postings = np.repeat(members, lengths)[shared], postings[shared]
        order = np.lexsort((postings["key"], members))
        members, key = members[order], postings["key"][order]
        fresh = np.ones(len(members), bool)
        fresh[1:] = (members[1:] != members[:-1]) | (key[1:] != key[:-1])
        first = np.flatnonzero(fresh)
        size = postings["size"][order][first].astype(np.int64)
        return pa.table({
            "members": members[first].view(np.int64), "key": key[first], "size": size, "needed": _needed(size, percent),
            "least": _least(size, percent), "weight": np.diff(first, append=len(members)),
        })

    def inverted(sets: DataFrame) -> DataFrame:
        """Merged lists: ``weight`` shingles have the same ``members``, of which ``key`` is one. Ranges are merged apart."""
        posted = sets.select("key", "n_shingles", "hashes").mapInArrow(post, "bucket int, postings binary")
        schema = "members bigint, key bigint, size bigint, needed bigint, least bigint, weight bigint"
        return posted.groupBy("bucket").applyInArrow(invert, schema)

    near = inverted(known).groupBy("key", "needed").agg(F.sum("weight").alias("shared")).where("shared >= needed")

    def full(batches):
        for batch in batches:
            found = [shingle_hashes(t, words) for t in batch.column(0).to_pylist()]
            keys = pa.array([key_of(s) for s in found], pa.int64())
            sizes = pa.array(map(len, found), pa.int64())
            yield pa.RecordBatch.from_arrays([keys, sizes, pa.array([s.tobytes() for s in found], pa.binary())], names=["key", "n_shingles", "hashes"])

    wanted = near.join(classes, "key").select(F.col("first").alias("doc_id"))
    texts = docs.join(wanted, "doc_id").select("text").mapInArrow(full, "key bigint, n_shingles bigint, hashes binary")
    texts = work.materialize(texts, "candidates")

    # Whole sets now: classes that share enough lists with others. The one with the fewest shingles of its
    # own heads a list, since what others were copied from differs least from each of them.
    lists = inverted(texts).groupBy("members", "key", "size", "least").agg(F.sum("weight").alias("weight"))
    lists = work.materialize(lists, "lists")
    near = lists.groupBy("key", "size", "least").agg(F.sum("weight").alias("shared")).where("shared >= least")
    near = near.select("key", (F.col("size") - F.col("shared")).alias("own"))
    lists = work.materialize(lists.join(near, "key"), "near-lists")
    heads = lists.groupBy("members").agg(F.min(F.struct("own", "key")).alias("head"))
    tops = lists.join(heads, "members").where("key != head.key").groupBy("key", F.col("head.key").alias("head")).agg(F.sum("weight").alias("n"))
    tops = tops.groupBy("key").agg(F.max(F.struct("n", "head")).alias("top"))

    def probe(batches):
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = sorted((np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")), key=len)
                at = np.searchsorted(y, x)
                both = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        one = texts.select(F.col("key").alias("a"), F.col("hashes").alias("x"))
        other = texts.select(F.col("key").alias("b"), F.col("hashes").alias("y"))
        return work.materialize(pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(probe, "a bigint, b bigint"), name)

    links = verified(tops.select(F.col("key").alias("a"), F.col("top.head").alias("b")), "first-links")

    # Lists that still hold several groups, and classes with enough of them.
    group = components(links)
    open_lists = lists.join(group.withColumnRenamed("id", "key"), "key", "left")
    open_lists = open_lists.select("members", "key", "size", "least", "weight", F.coalesce("component", "key").alias("group"))
    several = open_lists.groupBy("members").agg(F.count("*").alias("length"), F.min("group").alias("low"), F.max("group").alias("high"))
    open_lists = open_lists.join(several.where("low < high").select("members", "length"), "members")
    # A pair is found in the first list that it shares, where both classes must still have as many shingles
    # ahead as they need to share. That leaves each class with its shortest lists.
    ahead = Window.partitionBy("key").orderBy("length", "members").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    short = work.materialize(open_lists.withColumn("ahead", F.sum("weight").over(ahead)).where("ahead >= least"), "short-lists")
    a, b = short.alias("a"), short.alias("b")
    alike = (F.col("a.length") == F.col("b.length")) & (F.col("a.members") == F.col("b.members")) & (F.col("a.key") < F.col("b.key"))
    enough = (100 + percent) * F.least("a.ahead", "b.ahead") >= percent * (F.col("a.size") + F.col("b.size"))
    pairs = a.join(b, alike & (F.col("a.group") != F.col("b.group")) & enough).select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()
    links = links.union(verified(pairs, "more-links"))

    # Every class's smallest document, over its group; classes of one document without links need no row.
    grouped = classes.join(components(links).withColumnRenamed("id", "key"), "key", "left").withColumn("group", F.coalesce("component", "key"))
    least = grouped.groupBy("group").agg(F.min("first").alias("least"), F.sum("copies").alias("members")).where("members > 1")
    spread = F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("part")
    named = grouped.join(least, "group").select(F.col("key").alias("_key"), "least", spread)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(_SPREAD)).cast("int")
    joined = sets.select("doc_id", "n_shingles", "key").join(named, (F.col("key") == F.col("_key")) & (F.col("part") == part), "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))
