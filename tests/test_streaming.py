"""Streams give the batch answer however they are split, stopped, restarted
or replayed."""

import glob
import os
import shutil
import tempfile
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from launchlake.operators import loads as L
from launchlake.plans import jobs
from launchlake.schemas import FEED_SCHEMAS
from launchlake.sources.feeds import read_feed
from launchlake.streaming import jobs as stream_jobs
from launchlake.streaming import launch_board as SB
from launchlake.streaming import launches as SL
from launchlake.streaming import pad_counters as SP
from launchlake.streaming.epochs import EpochLog
from tests.compare import rows_of_spark
from tests.conftest import feeds_dir


def land(df, folder: str, name: str, parts: list) -> None:
    """Delivers one Parquet file per part into the landing folder, named
    after the feed, in the order given."""
    os.makedirs(folder, exist_ok=True)
    for cond in parts:
        staging = tempfile.mkdtemp(prefix="launchlake-delivery-", dir="/tmp")
        df.where(cond).coalesce(1).write.mode("append").parquet(staging)
        (part,) = glob.glob(f"{staging}/part-*.parquet")
        delivery = len(glob.glob(f"{folder}/{name}-*.parquet"))
        shutil.copy(part, f"{folder}/{name}-{delivery:03d}.parquet")
        time.sleep(0.05)  # distinct modification times keep the arrival order


def test_launch_board_survives_restart_replay_and_late_rows(spark, scratch):
    """Made-up changes: a launch deleted and launched anew, late and repeated rows, and changes that name nothing."""
    folder, out, checkpoint = f"{scratch}/feeds", f"{scratch}/out", f"{scratch}/checkpoint"
    day = lambda n: datetime(2026, 1, n)
    ship = lambda name, success=None: (name, "pad", day(1), success)
    flight = lambda name, core, success=None: (name, core, "barge", success, True)
    launches = [
        (1, "insert", day(1), None, ship("A")),
        (2, "delete", day(5), ship("A"), None),
        (3, "insert", day(6), None, ship("A", True)),
        (4, "insert", day(1), None, ship("B")),
        (5, "update", day(3), ship("B"), ship("B", False)),
        (6, "insert", day(2), None, ship("C")),
        (7, "delete", day(3), ship("C"), None),
        (8, "insert", day(2), None, ship(None)),
    ]
    flights = [
        (1, "insert", day(2), None, flight("A", "old")),
        (2, "insert", day(5), None, flight("A", "same day")),
        (3, "insert", day(7), None, flight("A", "new", True)),
        (4, "insert", day(2), None, flight("B", "b1", True)),
        (5, "update", day(4), flight("B", "b1", True), flight("B", "b1", False)),
        (6, "insert", day(2), None, flight("B", "b2")),
        (7, "delete", day(3), flight("B", "b2"), None),
        (8, "insert", day(9), None, flight("D", "no launch")),
        (9, "insert", day(9), None, flight("B", None)),
    ]
    launches = spark.createDataFrame(launches, FEED_SCHEMAS["launch_changes"])
    flights = spark.createDataFrame(flights, FEED_SCHEMAS["core_flight_changes"])
    cid = F.col("change_id")

    def run():
        streams = [stream_jobs.read_stream(spark, folder, name) for name in ("launch_changes", "core_flight_changes")]
        SB.start(*streams, out, checkpoint).awaitTermination()
        return sorted((r.launch_name, r.launch_success, r.cores, r.landed) for r in SB.current(spark, out).collect())

    land(launches, folder, "launch_changes", [cid > 2])
    land(flights, folder, "core_flight_changes", [cid % 2 == 1])
    assert run() == [("A", True, 2, 1), ("B", False, 1, 0)]
    land(launches, folder, "launch_changes", [cid <= 4])
    land(flights, folder, "core_flight_changes", [cid % 2 == 0, cid < 5])
    assert run() == [("A", True, 1, 1), ("B", False, 1, 0)]


def test_landing_counters_count_replayed_changes_once(spark, scratch):
    source = feeds_dir("sf0.001")
    pads = jobs.loaded_store(spark, source).read("landing_pads")
    changes = read_feed(spark, source, "core_flight_changes")
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    cid = F.col("change_id")
    for parts in ([cid % 2 == 0], [cid % 2 == 1, cid % 3 == 0]):
        land(changes, landing, "core_flight_changes", parts)
        stream = stream_jobs.read_stream(spark, landing, "core_flight_changes")
        SP.start(stream, pads, out, checkpoint, counters=SP.LANDINGS).awaitTermination()
    at_once = stream_jobs.stream_landing_counters(spark, source)
    assert rows_of_spark(SP.current(spark, out, pads, SP.LANDINGS).select(*at_once.columns)) == rows_of_spark(at_once)
    assert rows_of_spark(pads.select(*at_once.columns)) != rows_of_spark(at_once)


def test_a_missing_table_of_a_committed_epoch_is_an_error(spark, scratch):
    log = EpochLog(spark, scratch)
    assert not log.committed(0) and log.latest("rows", "id bigint") is None
    attempt = log.attempt(0)
    attempt.write("rows", spark.range(2))
    attempt.commit()
    assert log.committed(0) and not log.committed(1)
    assert log.latest("rows", "id bigint").count() == 2
    with pytest.raises(FileNotFoundError):
        log.read("others", "id bigint", log.commits())


def test_launch_stream_matches_batch_load(spark, scratch):
    source = feeds_dir("sf0.001")
    base = stream_jobs.base_store(spark, source)
    feed = read_feed(spark, source, "launch_feed")
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    o = F.col("ord")
    land(feed, landing, "launch_feed", [o < 300, (o >= 300) & (o < 700)])
    SL.start(stream_jobs.read_stream(spark, landing, "launch_feed"), base, out, checkpoint).awaitTermination()
    land(feed, landing, "launch_feed", [o >= 700])
    SL.start(stream_jobs.read_stream(spark, landing, "launch_feed"), base, out, checkpoint).awaitTermination()
    tables, _ = SL.state(EpochLog(spark, out), base)
    quarantined = {r["ord"] for r in SL.rejects(EpochLog(spark, out)).collect()}
    rejected = {r["ord"] for r in jobs.feed_rejects(spark, source).where(F.col("feed") == "launches").collect()}
    assert quarantined == rejected
    streamed = jobs.launch_rows(tables).drop("id")
    batch = jobs.load_launches(spark, source).drop("id")
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    # Counters and attachments agree with the batch load too.
    loaded = jobs.loaded_tables(spark, source)
    assert rows_of_spark(tables["launch_pads"].select("name", "attempted_launches", "successful_launches")) == (
        rows_of_spark(loaded["launch_pads"].select("name", "attempted_launches", "successful_launches"))
    )
    assert rows_of_spark(tables["payloads"].select("name", "launch_id").where(F.col("launch_id").isNotNull())) == (
        rows_of_spark(L.attach(loaded["payloads"], loaded["payloads"].limit(0).select(
            F.col("id").alias("payload_id"), F.col("launch_id").alias("new_launch_id")
        )).select("name", "launch_id").where(F.col("launch_id").isNotNull()))
    )


def test_small_files_share_a_micro_batch(spark, scratch):
    changes = read_feed(spark, feeds_dir("sf0.001"), "launch_changes")
    changes.repartition(5).write.parquet(f"{scratch}/feeds/launch_changes.parquet")
    stream = stream_jobs.read_stream(spark, f"{scratch}/feeds", "launch_changes", bytes_per_batch=stream_jobs.CATCH_UP)
    seen = []
    writer = stream.writeStream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True)
    writer.foreachBatch(lambda batch, epoch: seen.append(batch.count())).start().awaitTermination()
    assert seen == [changes.count()]
