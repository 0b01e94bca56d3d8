"""Packs tokenized documents into as few fixed-length sequences as possible.

How pieces can share a sequence depends only on their lengths, and there are at
most ``capacity`` different lengths. The driver therefore sees a histogram of
lengths, whatever the corpus holds. Which combinations of lengths fill the
sequences is a configuration linear program: cover every length's count with
as few configurations as possible. Multiplicative weights solve it: each length
has a price, a knapsack dynamic program finds the most valuable configuration,
and prices of the lengths that it serves fall. The fractional solution is
rounded down, and what remains is packed by best fit, again on the histogram.

Tasks number the pieces of each length; a piece's number and length then tell
its sequence and its place there.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlake.llm.token_counts import TextEncoder
from launchlake.sources.store import Work

#: A configuration, as (length, how many) pairs, and how many sequences follow it.
Plan = list[tuple[tuple[tuple[int, int], ...], int]]


def _best_configuration(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> Counter:
    """The most valuable multiset of lengths that fits, by the unbounded knapsack dynamic program."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            values = best[room - lengths[:n]] + prices[:n]
            if values[k := int(values.argmax())] > best[room]:
                best[room], choice[room] = values[k], lengths[k]
    found: Counter = Counter()
    room = capacity
    while room > 0:
        if length := int(choice[room]):
            found[length] += 1
            room -= length
        else:
            room -= 1
    return found


def configuration_program(counts: dict[int, int], capacity: int, steps: int) -> list[tuple[Counter, float]]:
    """A fractional packing of ``counts`` pieces per length, by multiplicative weights.

    Each step takes the configuration that is worth most, as often as the stock of one of
    its lengths allows, and lowers the prices of its lengths by the share of stock served.
    """
    lengths = np.array(sorted(counts))
    stock = np.array([counts[n] for n in lengths.tolist()], float)
    prices, served = lengths.astype(float), np.zeros(len(lengths))
    used: dict[tuple, float] = Counter()
    for _ in range(steps):
        best = _best_configuration(prices, lengths, capacity)
        at = np.searchsorted(lengths, list(best))
        many = np.array(list(best.values()), float)
        amount = (stock[at] / many).min()
        prices[at] *= np.exp(-0.1 * many * amount / stock[at])
        served[at] += many * amount
        used[tuple(sorted(best.items()))] += amount
    scale = stock.sum() / served.sum()
    return [(Counter(dict(best)), amount * scale) for best, amount in used.items()]


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Longest pieces first, each into the fullest sequence that still takes it.

    Equal sequences are handled as one group, so the work depends on the lengths, not on the pieces."""
    groups: dict[int, Plan] = {}  # by the room that is left
    rooms: list[int] = []

    def put(room: int, best: tuple, times: int) -> None:
        if times:
            if room not in groups:
                groups[room] = []
                insort(rooms, room)
            groups[room].append((best, times))

    for n in sorted(counts, reverse=True):
        left = counts[n]
        while left:
            i = bisect_left(rooms, n)
            if i == len(rooms):
                full, rest = divmod(left, capacity // n)
                put(capacity % n, ((n, capacity // n),), full)
                put(capacity - rest * n, ((n, rest),), int(rest > 0))
                break
            room = rooms[i]
            best, times = groups[room].pop()
            if not groups[room]:
                del groups[room], rooms[i]
            many = min(room // n, left)
            used = min(times, left // many)
            put(room - many * n, (*best, (n, many)), used)
            put(room, best, times - used)
            left -= many * used
    return [group for some in groups.values() for group in some]


def plan_sequences(counts: dict[int, int], capacity: int, steps: int = 600) -> Plan:
    """Configurations and how many sequences follow each, for exactly ``counts`` pieces per length.

    The program's solution is rounded down, and what remains is packed by best fit. Small pieces fill
    gaps best when many of them remain, so smaller shares of the solution are tried too, and the plan of
    fewest sequences wins."""
    counts = {n: k for n, k in counts.items() if k}
    if not counts:
        return []
    program = sorted(configuration_program(counts, capacity, steps), key=lambda x: -x[1])
    plans = []
    for tenths in range(10, -1, -1):
        left, plan = Counter(counts), []
        for best, amount in program:
            times = min(int(amount * tenths / 10), *(left[n] // k for n, k in best.items()))
            if times:
                plan.append((tuple(sorted(best.items(), reverse=True)), times))
                left.subtract({n: k * times for n, k in best.items()})
        plans.append(plan + best_fit({n: k for n, k in left.items() if k}, capacity))
    return min(plans, key=lambda plan: sum(times for _, times in plan))


class Places:
    """Sequence and offset of the ``number``-th piece of a length under a plan."""

    def __init__(self, plan: Plan):
        given: Counter = Counter()
        rows, sequence = [], 0
        for best, times in plan:
            offset = 0
            for length, many in best:
                rows.append((length, given[length], sequence, many, offset))
                given[length] += many * times
                offset += many * length
            sequence += times
        rows.sort()
        self.length, self.first, self.sequence, self.many, self.offset = np.array(rows, np.int64).reshape(-1, 5).T
        self.keys = self.length << 48 | self.first

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(self.keys, length << 48 | number, side="right") - 1
        nth = number - self.first[row]
        return self.sequence[row] + nth // self.many[row], self.offset[row] + nth % self.many[row] * length


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece`` (from 0), ``start`` (its document's
    ids before it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id`` and
    ``offset`` (its place there; sequences are filled from 0 without gaps).

    A document is the ids of its whole text and then ``end_id``; null and empty texts are just that
    one id. Only documents of more than ``capacity`` ids are cut, all pieces but the first having
    ``capacity`` ids. ``keep_ids`` adds the pieces' ``ids``. Repeated rows are packed each for
    itself; no rows give no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"] + ["ids"] * keep_ids
    end = int(end_id).to_bytes(4, "little")

    def cut(batches):
        encoder = TextEncoder(tokenizer_file)
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, pieces = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.ids(text or "").astype("<u4").tobytes() + end
                n = len(ids) // 4
                start, stop = 0, (n - 1) % capacity + 1
                for piece in range((n + capacity - 1) // capacity):
                    part = ids[4 * start : 4 * stop]
                    length = stop - start
                    rows.append((i, piece, start, length, zlib.crc32(part), seen[length]))
                    seen[length] += 1
                    if keep_ids:
                        pieces.append(np.frombuffer(part, "<u4").astype(np.int32))
                    start, stop = stop, stop + capacity
            table = np.array(rows, np.int64).reshape(-1, 6)
            columns = [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1], pa.int32()), *(pa.array(table[:, k]) for k in (2, 3, 4))]
            columns += [pa.array(np.full(len(table), task)), pa.array(table[:, 5])]
            columns += [pa.array(pieces, pa.list_(pa.int32()))] * keep_ids
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, task bigint, nth bigint"
    pieces = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, schema + ", ids array<int>" * keep_ids)
    pieces = Work(spark, "packing").materialize(pieces, "pieces")

    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["task", "length"]).withColumn("number", F.col("before") + F.col("nth"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batches):
        for batch in batches:
            found = places.of(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            columns = [batch.column(c) for c in kept] + [pa.array(x) for x in found]
            columns += [batch.column("ids")] if keep_ids else []
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "sequence_id", "offset"] + ["ids"] * keep_ids)

    return numbered.select(*kept, "number", *["ids"] * keep_ids).mapInArrow(
        place,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
        + ", ids array<int>" * keep_ids,
    )
