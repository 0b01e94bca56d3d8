"""Launch and landing pad counters kept current from streams of changes.

The change rows are deduplicated by ``change_id`` (Spark keeps the seen ids in
its state store, so a row delivered again in any later micro-batch counts
once), turned into per-image deltas, and summed per pad in a stateful
aggregation. Deltas commute, so late rows need no watermark and count like
any other. After every micro-batch the absolute totals (stored counters plus
all deltas so far) of every pad are written as one epoch of an
:class:`~launchlake.streaming.epochs.EpochLog`; a replayed micro-batch
writes nothing new. The checkpoint lets a stopped query resume where it
left off.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchlake.operators.changes import change_deltas, landing_deltas
from launchlake.schemas import TABLE_SCHEMAS
from launchlake.streaming.epochs import EpochLog, write_totals


@dataclass(frozen=True)
class Counters:
    """A stored table of pads, its two counters, and what a change is worth to the pad it names."""

    table: str
    attempts: str
    successes: str
    deltas: Callable[[DataFrame], DataFrame]


LAUNCHES = Counters("launch_pads", "attempted_launches", "successful_launches", change_deltas)
LANDINGS = Counters("landing_pads", "attempted_landings", "successful_landings", landing_deltas)


def running_sums(changes: DataFrame, counters: Counters = LAUNCHES) -> DataFrame:
    """Streaming per-pad sums of the deltas of deduplicated changes."""
    deltas = counters.deltas(changes.dropDuplicates(["change_id"]))
    return deltas.groupBy("site_id").agg(F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes"))


def totals(pads: DataFrame, sums: DataFrame, counters: Counters = LAUNCHES) -> DataFrame:
    """Stored pads plus the sums of the changes that name them."""
    more = {
        counters.attempts: F.coalesce("attempts", F.lit(0)),
        counters.successes: F.coalesce("successes", F.lit(0)),
    }
    columns = [(F.col(c) + more[c]).cast("int").alias(c) if c in more else F.col(c) for c in pads.columns]
    return pads.join(sums.withColumnRenamed("site_id", "name"), "name", "left").select(*columns)


def start(
    changes: DataFrame,
    pads: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
    counters: Counters = LAUNCHES,
) -> StreamingQuery:
    """Start a counter stream. ``changes`` is a streaming DataFrame of the
    change feed; ``pads`` the stored pads that seed the counters. The other
    arguments are those of :func:`~launchlake.streaming.epochs.write_totals`."""
    return write_totals(
        running_sums(changes, counters),
        root,
        checkpoint,
        lambda sums, attempt: attempt.write(counters.table, totals(pads, sums, counters)),
        available_now,
        state_partitions,
    )


def current(spark: SparkSession, root: str, pads: DataFrame, counters: Counters = LAUNCHES) -> DataFrame:
    """Pad counters of the latest committed micro-batch (the stored pads when
    none has committed yet)."""
    latest = EpochLog(spark, root).latest(counters.table, TABLE_SCHEMAS[counters.table])
    return pads if latest is None else latest
