"""Exactly-once output of ``foreachBatch`` micro-batches.

Every micro-batch (epoch) writes its tables under
``<root>/<table>/epoch=<n>/attempt=<uuid>`` and then a commit marker under
``<root>/_commits``. Readers only see attempts with a marker, one attempt per
epoch, so a batch that failed half way is invisible and a batch that Spark
replays after a restart is either skipped (already committed) or recomputed
from the epochs before it. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

COMMIT_SCHEMA = "high_water bigint, epoch bigint, attempt string"


class EpochLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame | None:
        """The table of all attempts, or None before anything was written to it."""
        path = f"{self.root}/{name}"
        try:
            return self.spark.read.schema(f"{schema}, epoch bigint, attempt string").option("basePath", path).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def committed(self, epoch: int) -> bool:
        """Whether ``epoch`` has committed; reads only its own markers, however many epochs there are."""
        try:
            return not self.spark.read.schema("high_water bigint").parquet(f"{self.root}/_commits/epoch={epoch}").isEmpty()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def latest(self, name: str, schema: str) -> DataFrame | None:
        """Rows of ``name`` from the last committed epoch, or None when none has committed."""
        markers = self._read("_commits", "high_water bigint")
        # Of several markers of one epoch, the smallest attempt counts, as in commits().
        last = markers and markers.groupBy("epoch").agg(F.min("attempt").alias("attempt")).orderBy(F.desc("epoch")).first()
        if not last:
            return None
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/epoch={last['epoch']}/attempt={last['attempt']}")

    def commits(self, before: int | None = None) -> dict[int, tuple[str, int]]:
        """Committed epochs: epoch -> (attempt, high water). One row per
        micro-batch, so this stays small."""
        df = self._read("_commits", "high_water bigint")
        if df is None:
            return {}
        if before is not None:
            df = df.where(F.col("epoch") < before)
        chosen: dict[int, tuple[str, int]] = {}
        for r in df.collect():
            e = int(r["epoch"])
            if e not in chosen or r["attempt"] < chosen[e][0]:
                chosen[e] = (r["attempt"], int(r["high_water"] if r["high_water"] is not None else 0))
        return chosen

    def read(self, name: str, schema: str, commits: dict[int, tuple[str, int]]) -> DataFrame:
        """Rows of ``name`` from the given committed epochs (partition-pruned)."""
        keys = [f"{e}/{a}" for e, (a, _) in commits.items()]
        if not keys:
            return self.spark.createDataFrame([], f"{schema}, epoch bigint, attempt string")
        df = self._read(name, schema)
        if df is None:
            raise FileNotFoundError(f"{self.root}/{name} is missing, though {len(keys)} epochs have committed it")
        return df.where(F.concat_ws("/", F.col("epoch").cast("string"), F.col("attempt")).isin(keys))

    def attempt(self, epoch: int) -> "EpochAttempt":
        return EpochAttempt(self, epoch)


class EpochAttempt:
    """One try at writing an epoch; visible only after :meth:`commit`."""

    def __init__(self, log: EpochLog, epoch: int):
        self.log = log
        self.epoch = epoch
        self.attempt = uuid.uuid4().hex

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Writes ``df`` as this attempt's ``name`` and returns it as stored."""
        path = f"{self.log.root}/{name}/epoch={self.epoch}/attempt={self.attempt}"
        df.write.mode("errorifexists").parquet(path)
        return self.log.spark.read.schema(df.schema).parquet(path)

    def commit(self, high_water: int = 0) -> None:
        marker = self.log.spark.createDataFrame([(high_water,)], "high_water bigint")
        self.write("_commits", marker.coalesce(1))


def write_totals(
    totals: DataFrame,
    root: str,
    checkpoint: str,
    write: Callable[[DataFrame, EpochAttempt], object],
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Starts a stream that hands the whole aggregate ``totals`` to ``write`` after every micro-batch,
    and commits what it wrote under ``root``.

    ``state_partitions`` sets how many partitions hold the streaming state; a query keeps that number
    for the life of its checkpoint, so it should match the cluster's cores rather than a setting tuned
    for batch shuffles."""
    spark = totals.sparkSession
    log = EpochLog(spark, root)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        if log.committed(epoch):
            return
        attempt = log.attempt(epoch)
        write(batch, attempt)
        attempt.commit()

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if state_partitions is None:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()  # the query takes its own copy of the settings here
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
