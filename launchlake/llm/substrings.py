"""Removes long byte strings that already occur earlier in the corpus, exactly.

Every window of ``length`` bytes is assigned to an anchor, the position in it whose short
hash is smallest. Equal windows have equal anchors, so the corpus is compared anchor by
anchor, and neighbouring windows with one anchor travel as one segment. Most segments are
settled by hashes: those whose anchor occurs once repeat nothing, and a later copy of an
equal segment repeats it whole.

Only segments that share an anchor but differ are compared as text. A task sorts their
suffixes and finds how long neighbours in that order agree by extending intervals of their
Burrows-Wheeler transform backwards, breadth first: common prefixes come out by increasing
length, and the search stops at ``length``. What is still undivided then agrees for at least
``length`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlake.llm.hashing import Parts, deal, dealt
from launchlake.sources.store import Work

_GRAM = 32
# Texts are scanned in pieces of so many windows, which bounds memory and lets positions fit the low bits of a sort key.
_PIECE = 1 << 20
# Characters, of 9 bits each, that the first sort key of a suffix holds.
_PACKED = 7
_SEGMENT = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("size", "<i4")])


def _segments(texts: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """The segments that hold all windows of ``texts``, which are hashed as one string."""
    joined, found = b"".join(texts), []
    ends = np.cumsum([len(text) for text in texts])
    for base in range(0, max(len(joined) - length + 1, 0), _PIECE):
        piece = joined[base : base + _PIECE + length - 1]
        parts, n = Parts(piece), len(piece) - _GRAM + 1
        grams = parts.hashes(np.arange(n), np.arange(_GRAM, len(piece) + 1))
        low = np.uint64((1 << 23) - 1)
        order = grams & ~low | np.arange(n, dtype=np.uint64)
        # The minimum of each run of ``span`` positions, from minima within blocks of that size.
        span = length - _GRAM + 1
        padded = np.full(-(-n // span) * span, ~np.uint64(0))
        padded[:n] = order
        blocks = padded.reshape(-1, span)
        upto = np.minimum.accumulate(blocks, axis=1).ravel()
        since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchors = (np.minimum(since[: n - span + 1], upto[span - 1 : n]) & low).astype(np.int64)
        # Windows that reach into the next text are none.
        cuts = ends[(ends > base) & (ends < base + len(piece))] - base
        crossing = (cuts[:, None] - np.arange(1, length)).ravel()
        inside = np.ones(len(anchors) + 1, bool)
        inside[crossing[(crossing >= 0) & (crossing < len(anchors))]] = False
        inside[-1] = False
        new = np.append(True, anchors[1:] != anchors[:-1]) | np.append(True, ~inside[:-2])
        first = np.flatnonzero(new & inside[:-1])
        stops = np.flatnonzero(np.append(new, True) | ~inside)
        final = stops[np.searchsorted(stops, first, side="right")] - 1 + length
        rows = np.zeros(len(first), _SEGMENT)
        rows["anchor"] = grams[anchors[first]]
        rows["content"] = parts.hashes(first, final) ^ (anchors[first] - first).astype(np.uint64)
        text = np.searchsorted(ends, base + first, side="right")
        rows["doc"], rows["start"] = docs[text], base + first - np.append(0, ends)[text]
        rows["size"] = final - first
        found.append(rows)
    return np.concatenate(found) if found else np.zeros(0, _SEGMENT)


def _slices(batch: pa.RecordBatch, most: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts of a batch, about ``most`` bytes at a time."""
    ids, texts, size, start = batch.column(0).to_numpy(), [], 0, 0
    for i, text in enumerate(batch.column(1)):
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= most or i + 1 == len(ids):
            yield ids[start : i + 1], texts
            texts, size, start = [], 0, i + 1


def _suffix_order(codes: np.ndarray, length: int) -> np.ndarray:
    """Positions in the order of the text that follows, compared for ``length`` characters at least.
    Equal ones stay in order of position."""
    rank, done, n = np.zeros(len(codes), np.int64), _PACKED, len(codes)
    for k in range(_PACKED):
        rank = rank << 9 | np.roll(codes, -k)
    while done <= length:
        order = np.argsort(rank)
        ranked = rank[order]
        new = np.append(0, np.cumsum(ranked[1:] != ranked[:-1]))
        rank[order] = new
        rank = rank * n + np.roll(rank, -done)
        done *= 2
    return np.argsort(rank, kind="stable")


def equal_prefixes(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in suffix order, and a number for each that is equal for those whose next ``length``
    characters are equal. The text is taken as a circle.

    A boundary between neighbouring suffixes that agree for k characters becomes one of k + 1 when the
    character before them is put in front. All boundaries of k characters are extended before those of
    k + 1, so each is found with its true length."""
    order = _suffix_order(codes, length)
    before = codes[order - 1]  # the Burrows-Wheeler transform
    source = np.argsort(before, kind="stable")  # where each suffix stands without its first character
    first = before[source]
    divided = np.append(True, first[1:] != first[:-1])
    waiting = np.flatnonzero(~divided)
    below, above = source[waiting], source[waiting - 1]
    for _ in range(1, length):
        sums = np.cumsum(divided, dtype=np.int32)
        apart = sums[below] > sums[above]
        if not apart.any():
            break
        divided[waiting[apart]] = True
        waiting, below, above = waiting[~apart], below[~apart], above[~apart]
    return order, np.cumsum(divided)


def _repeats(texts: list[bytes], doc: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Rows (text, first window, last window) of the runs of windows that an earlier place has too."""
    sizes = np.array([len(t) for t in texts])
    codes = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8).astype(np.int64) + 1
    offsets = np.cumsum(sizes + 1) - sizes - 1
    codes[offsets + sizes] = 0
    order, group = equal_prefixes(codes, length)
    text = np.searchsorted(offsets, order, side="right") - 1
    at = order - offsets[text]
    again = group[1:] == group[:-1]
    whole = (at + length <= sizes[text]) & (np.append(again, False) | np.append(False, again))
    text, at, group = text[whole], at[whole], group[whole]
    place = np.lexsort((start[text] + at, doc[text], group))
    text, at, group = text[place], at[place], group[place]
    # A place may stand in several texts; only another place makes a repeat.
    where = np.stack([doc[text], start[text] + at])
    _, heads, counts = np.unique(group, return_index=True, return_counts=True)
    later = (where != np.repeat(where[:, heads], counts, axis=1)).any(0)
    text, at = text[later], at[later]
    place = np.lexsort((at, text))
    text, at = text[place], at[place]
    if not len(text):
        return np.zeros((0, 3), np.int64)
    new = np.append(True, (text[1:] != text[:-1]) | (at[1:] != at[:-1] + 1))
    first = np.flatnonzero(new)
    return np.stack([text[first], at[first], at[np.append(first[1:], len(text)) - 1]], axis=1)


def remove_repeats(docs: DataFrame, length: int = 100, block_bytes: int = 1 << 18, group_bytes: int = 1 << 23, texts: bool = False) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept_sha256`` of the remaining bytes; ``texts`` adds these
    as ``kept``, binary, since a cut may fall within a character.

    A byte is removed when a string of ``length`` bytes that covers it also starts earlier: in a document
    with a smaller ``doc_id``, or earlier in the same one. Strings are judged on the input. Null texts are
    empty. Rows that repeat a ``doc_id`` are one place each only if their texts are equal too; otherwise
    what they share at different starts is removed from the later start. Rows without ``doc_id`` stay
    whole and remove nothing. Other columns are ignored.

    Each group of segments that a task compares comes from about ``group_bytes`` of text.
    """
    spark = docs.sparkSession
    work = Work(spark, "repeats")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // group_bytes)
    docs = docs.select("doc_id", F.encode(F.coalesce(F.col("text"), F.lit("")), "utf-8").alias("text"))

    def scan(batches):
        for batch in batches:
            for ids, texts in _slices(batch, 4 * _PIECE):
                rows = _segments(texts, ids, length)
                found, blocks = deal(rows["anchor"], buckets, rows)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(blocks, pa.binary())], names=["bucket", "segments"])

    def compare(group: pa.Table) -> pa.Table:
        """Later copies of equal segments, and segments that must be compared as text (with their anchor)."""
        rows = dealt(group["segments"], _SEGMENT)
        order = np.argsort(rows["anchor"])  # most anchors occur once; only the others are looked at further
        again = rows["anchor"][order[1:]] == rows["anchor"][order[:-1]]
        rows = rows[order[np.append(again, False) | np.append(False, again)]] if len(rows) else rows
        rows = rows[np.lexsort((rows["start"], rows["doc"], rows["content"], rows["anchor"]))]
        same_anchor, copy = np.zeros((2, len(rows)), bool)
        same_anchor[1:] = rows["anchor"][1:] == rows["anchor"][:-1]
        copy[1:] = same_anchor[1:] & (rows["content"][1:] == rows["content"][:-1])
        anchor = np.cumsum(~same_anchor) - 1
        contents = np.bincount(anchor, ~copy)
        open_ = ~copy & (contents[anchor] > 1)
        chosen = rows[copy | open_]
        anchors = pa.array(chosen["anchor"].view(np.int64), mask=copy[copy | open_])
        return pa.table({"doc_id": chosen["doc"], "start": chosen["start"], "size": chosen["size"], "anchor": anchors})

    scanned = docs.where("doc_id is not null").mapInArrow(scan, "bucket int, segments binary")
    found = scanned.groupBy("bucket").applyInArrow(compare, "doc_id bigint, start bigint, size int, anchor bigint")
    found = work.materialize(found, "segments")

    asked = found.where("anchor is not null").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("anchor", "start", "size")).alias("asked"))

    def cut(batches):
        for batch in batches:
            rows = [
                (a["anchor"], doc, a["start"], text[a["start"] : a["start"] + a["size"]])
                for doc, text, asked in zip(*(c.to_pylist() for c in batch.columns))
                for a in asked
            ]
            anchor, doc, start, part = zip(*rows) if rows else ((), (), (), ())
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip((anchor, doc, start, part), kinds)], names=["anchor", "doc_id", "start", "part"])

    def extend(batches):
        """Compares the segments of whole anchors, about ``block_bytes`` at a time."""
        rows, size, last = [], 0, None

        def result():
            anchor, doc, start, part = zip(*rows)
            doc, start = np.array(doc), np.array(start)
            text, first, final = _repeats(list(part), doc, start, length).T
            return pa.RecordBatch.from_arrays(
                [pa.array(doc[text]), pa.array(start[text] + first), pa.array((final - first + length).astype(np.int32))], names=["doc_id", "start", "size"]
            )

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= block_bytes and row[0] != last:
                    yield result()
                    rows, size = [], 0
                rows.append(row)
                size, last = size + len(row[3]), row[0]
        if rows:
            yield result()

    parts = docs.join(asked, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "asked")
    parts = parts.mapInArrow(cut, "anchor bigint, doc_id bigint, start bigint, part binary")
    parts = parts.repartition(buckets, "anchor").sortWithinPartitions("anchor")
    repeats = parts.mapInArrow(extend, "doc_id bigint, start bigint, size int")
    spans = found.where("anchor is null").select("doc_id", "start", "size").union(repeats)
    spans = spans.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "size")).alias("spans"))

    def remove(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept, at, runs = [], 0, 0
                for start, end in sorted((s["start"], s["start"] + s["size"]) for s in spans or ()):
                    if start > at or not runs:
                        kept.append(text[at:start])
                        runs += 1
                    at = max(at, end)
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) if rows else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            made = [pa.array(c, k) for c, k in zip(columns, kinds)][: 4 + texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 + texts])

    joined = docs.join(spans, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "spans")
    schema = f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept binary" * texts
    return joined.mapInArrow(remove, schema)
