"""Streaming jobs taking ``(spark, feeds_dir)``: the change feed and the
launch feed are read as streams from the feeds folder and run to the end of
what is available, with their checkpoints and outputs under
``spark.checkpoint.dir``."""

from __future__ import annotations

import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from launchlake import AS_OF
from launchlake.plans import jobs
from launchlake.plans.load_all import load_all
from launchlake.schemas import FEED_SCHEMAS
from launchlake.sources.feeds import feed_path, read_feeds
from launchlake.sources.store import Store, new_work_dir
from launchlake.streaming import launch_board as SB
from launchlake.streaming import launches as SL
from launchlake.streaming import pad_counters as SP


# Of what has already arrived, a micro-batch takes this much: each has a fixed cost and looks at
# all that the ones before it stored, so a large feed should not come in very many of them.
CATCH_UP = 512 << 20  # bytes


def read_stream(
    spark: SparkSession, folder: str, feed: str, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """A feed read as a stream, in arrival order, ``files_per_batch`` files per
    micro-batch, or as many as make up ``bytes_per_batch`` if that is given. When ``<folder>/<feed>.parquet`` is a dataset folder, its
    files are the stream; otherwise every Parquet file named
    ``<feed>*.parquet`` directly in ``folder`` is one delivery."""
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option(*limit)
    dataset = feed_path(folder, feed)
    try:
        files = spark.read.schema(FEED_SCHEMAS[feed]).parquet(dataset).inputFiles()
    except AnalysisException:
        files = []
    if files and any(f.rstrip("/") != dataset.rstrip("/") and not f.endswith(f"/{feed}.parquet") for f in files):
        return reader.parquet(dataset)
    return reader.option("pathGlobFilter", f"{feed}*.parquet").parquet(folder)


def stream_pad_counters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    base = jobs.loaded_store(spark, feeds_dir)
    root = new_work_dir(spark, "stream-pads")
    query = SP.start(
        read_stream(spark, feeds_dir, "launch_changes", bytes_per_batch=CATCH_UP),
        base.read("launch_pads"),
        f"{root}/out",
        f"{root}/checkpoint",
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    query.awaitTermination()
    return SP.current(spark, f"{root}/out", base.read("launch_pads")).select(
        "name", "attempted_launches", "successful_launches"
    )


def stream_landing_counters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Landing pads with their counters after all changes of core flights."""
    pads = jobs.loaded_tables(spark, feeds_dir, "launchpad_feed", "landpad_feed")["landing_pads"]
    root = new_work_dir(spark, "stream-landings")
    query = SP.start(
        read_stream(spark, feeds_dir, "core_flight_changes", bytes_per_batch=CATCH_UP),
        pads,
        f"{root}/out",
        f"{root}/checkpoint",
        state_partitions=spark.sparkContext.defaultParallelism,
        counters=SP.LANDINGS,
    )
    query.awaitTermination()
    return SP.current(spark, f"{root}/out", pads, SP.LANDINGS).select("name", "attempted_landings", "successful_landings")


def stream_launch_board(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """All launches as the two change feeds leave them, with their core flights."""
    root = new_work_dir(spark, "stream-board")
    query = SB.start(
        read_stream(spark, feeds_dir, "launch_changes", bytes_per_batch=CATCH_UP),
        read_stream(spark, feeds_dir, "core_flight_changes", bytes_per_batch=CATCH_UP),
        f"{root}/out",
        f"{root}/checkpoint",
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    query.awaitTermination()
    return SB.current(spark, f"{root}/out")


_base_stores: dict[tuple[str, str], Store] = {}
_lock = threading.Lock()


def base_store(spark: SparkSession, feeds_dir: str) -> Store:
    """The six feeds other than launches loaded in batch, once per application."""
    key = (spark.sparkContext.applicationId, feeds_dir)
    with _lock:
        if key not in _base_stores:
            store = Store(spark, new_work_dir(spark, "base-store"))
            load_all(spark, read_feeds(spark, feeds_dir), store, as_of=AS_OF, include_launches=False)
            _base_stores[key] = store
        return _base_stores[key]


def stream_load_launches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    base = base_store(spark, feeds_dir)
    root = new_work_dir(spark, "stream-launches")
    query = SL.start(read_stream(spark, feeds_dir, "launch_feed", bytes_per_batch=CATCH_UP), base, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    tables, _ = SL.state(SL.EpochLog(spark, f"{root}/out"), base)
    return jobs.launch_rows(tables).drop("id")
