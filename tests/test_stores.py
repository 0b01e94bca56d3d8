"""Stored tables that are missing, and landing pads in order of arrival."""

import pytest
from pyspark.errors import AnalysisException

from launchlake.plans import jobs
from launchlake.sources.store import Store
from tests import feeds as f


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        Store(spark, scratch).read("launches").count()


def test_a_pad_cannot_use_a_location_that_a_later_record_creates(spark, scratch):
    # Made-up pads at one coordinate; the first names no location, so only the second creates it.
    early = f.landpad(0, "lz_early", 12.0, 34.0)
    early = (*early[:-1], f.location(12.0, 34.0, name=None))
    f.write_feeds(spark, scratch, landpad_feed=[early, f.landpad(1, "lz_late", 12.0, 34.0)])
    assert [r["name"] for r in jobs.load_landing_pads(spark, scratch).collect()] == ["lz_late"]


def test_a_single_table_loads_from_its_own_feeds(spark, scratch):
    spark.createDataFrame([f.rocket(0, "r1")], f.FEED_SCHEMAS["rocket_feed"]).write.parquet(f"{scratch}/rocket_feed.parquet")
    assert [r["name"] for r in jobs.load_rockets(spark, scratch).collect()] == ["r1"]
    spark.createDataFrame([f.rocket(1, "r2")], f.FEED_SCHEMAS["rocket_feed"]).write.mode("append").parquet(f"{scratch}/rocket_feed.parquet")
    assert jobs.load_rockets(spark, scratch).count() == 2  # a changed feed is loaded again


def test_texts_over_their_limit_reject_the_record(spark, scratch):
    # Made-up names: the limit is met exactly, exceeded by spaces only, and exceeded.
    f.write_feeds(
        spark, scratch, rocket_feed=[f.rocket(0, "r")], core_feed=[f.core(0, "B1")], launchpad_feed=[f.launchpad(0, "lp", 1.0, 2.0)],
        payload_feed=[f.payload(i, f"p{i}", [f"c{i}"], nationality=n) for i, n in enumerate(["N" * 50, "N" * 50 + " ", "N" * 51])],
        launch_feed=[f.launch(i, n, "r", "lp", [("B1", None, None, True)]) for i, n in enumerate(["L" * 100, "M" * 100 + " ", "K" * 101])],
    )
    assert {r["name"] for r in jobs.load_payloads(spark, scratch).collect()} == {"p0", "p1"}
    assert {r["nationality"] for r in jobs.upsert_customers(spark, scratch).collect()} == {"N" * 50}
    assert {r["full_name"] for r in jobs.insert_single_core_launches(spark, scratch).collect()} == {"L" * 100, "M" * 100}


def test_later_versions_share_the_files_they_leave_alone(spark, scratch):
    core = "id bigint, serial_id string, status string, original_launch timestamp_ntz, reuse_count int, ord bigint"
    rows = lambda *ids: spark.createDataFrame([(i, f"B{i}", "active", None, 0, i) for i in ids], core)
    first = Store(spark, f"{scratch}/1")
    first.append("cores", rows(1, 2))
    second = Store(spark, f"{scratch}/2").based_on(first.commit())
    second.append("cores", rows(3))
    third = Store(spark, f"{scratch}/3").based_on(second.commit())
    third.revise("cores", rows(3), lambda df: df.where("id != 3"))
    third.commit()
    versions = [Store.open(spark, f"{scratch}/{n}") for n in (1, 2, 3)]
    assert [sorted(r["id"] for r in v.read("cores").collect()) for v in versions] == [[1, 2], [1, 2, 3], [1, 2]]
    assert versions[2].paths("cores")[0] == versions[0].paths("cores")[0]
    with pytest.raises(AnalysisException):
        Store.open(spark, f"{scratch}/4")
