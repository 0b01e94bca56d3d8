"""Launch records loaded as they arrive on a stream.

The six feeds other than launches are loaded first in batch. Each micro-batch of the
launch feed then runs the same launch step as the batch load against the
state committed so far: stored launches (so a name loaded in an earlier
micro-batch rejects later records with that name), the pad counters and the
payload attachments. Its new launches, core flights, counter increments,
attachments and rejects are written as one epoch of an
:class:`~launchlake.streaming.epochs.EpochLog`, then committed together with
the launch high-water mark. Records arrive in ``ord`` order, so the earliest
record of a name always wins, whatever the micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchlake import AS_OF
from launchlake.operators import loads as L
from launchlake.plans.load_all import launch_step
from launchlake.schemas import REJECTS_SCHEMA, TABLE_SCHEMAS
from launchlake.sources.store import Store, Tables, Work
from launchlake.streaming.epochs import EpochLog

ATTACHMENT_SCHEMA = "payload_id bigint, new_launch_id bigint"
COUNTED_SCHEMA = "launch_pad_id bigint, attempts bigint, successes bigint"


def state(log: EpochLog, base: Store, before: int | None = None) -> tuple[Tables, int]:
    """Tables as committed by the epochs before ``before`` (all when None),
    on top of the base store, with the launch high-water mark."""
    commits = log.commits(before)
    t = base.tables()

    def appended(name: str, schema: str) -> DataFrame:
        return log.read(name, schema, commits)

    launch_cols = [c.strip().split(" ")[0] for c in TABLE_SCHEMAS["launches"].split(",")]
    t["launches"] = t["launches"].select(*launch_cols).unionByName(
        appended("launches", TABLE_SCHEMAS["launches"]).select(*launch_cols)
    )
    t["launch_cores"] = t["launch_cores"].unionByName(
        appended("launch_cores", TABLE_SCHEMAS["launch_cores"]).drop("epoch", "attempt")
    )
    counted = appended("counted", COUNTED_SCHEMA).groupBy("launch_pad_id").agg(
        F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes")
    )
    t["launch_pads"] = L.add_pad_counts(t["launch_pads"], counted)
    moves = (
        appended("attachments", ATTACHMENT_SCHEMA)
        .groupBy("payload_id")
        .agg(F.max_by("new_launch_id", "epoch").alias("new_launch_id"))
    )
    t["payloads"] = L.attach(t["payloads"], moves)
    marks = base.high_water()
    high_water = max([marks.get("launches", 0)] + [hw for _, hw in commits.values()])
    return t, high_water


def rejects(log: EpochLog) -> DataFrame:
    """Quarantined launch records (ord, reason) of every committed micro-batch."""
    return log.read("rejects", REJECTS_SCHEMA.replace("feed string, ", ""), log.commits()).drop("epoch", "attempt")


def start(
    launch_feed: DataFrame,
    base: Store,
    root: str,
    checkpoint: str,
    as_of: str = AS_OF,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading a streaming launch feed on top of ``base``."""
    spark = launch_feed.sparkSession
    log = EpochLog(spark, root)

    def load_batch(batch: DataFrame, epoch: int) -> None:
        if log.committed(epoch):
            return
        work = Work(spark, f"stream-launches-{epoch}")
        batch = work.materialize(batch, "batch")
        if batch.isEmpty():
            return
        tables, high_water = state(log, base, before=epoch)
        step = launch_step(batch, tables, high_water, as_of, work)
        attempt = log.attempt(epoch)
        attempt.write("launches", step.launches.select(*_cols("launches")))
        attempt.write("launch_cores", step.launch_cores.select(*_cols("launch_cores")))
        attempt.write("counted", step.counted)
        attempt.write("attachments", step.attachments)
        attempt.write("rejects", step.outcomes.where(F.col("reason").isNotNull()))
        attempt.commit(step.high_water)

    writer = launch_feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _cols(name: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in TABLE_SCHEMAS[name].split(",")]
