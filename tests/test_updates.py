"""Changes to stored tables: what later versions hold, keep and share."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from launchlake import AS_OF
from launchlake.functions.keys import running_totals
from launchlake.operators import loads as L
from launchlake.operators import summaries as S
from launchlake.plans import jobs
from launchlake.plans import load_all as LA
from launchlake.plans import updates as U
from launchlake.sources.feeds import read_feed, read_feeds, read_json_feed
from launchlake.sources.store import Store, new_work_dir
from tests import feeds as f
from tests.compare import rows_of_spark
from tests.conftest import feeds_dir


def ids(df, *columns):
    return sorted(tuple(r) for r in df.select(*(columns or ["id"])).collect())


def test_restated_launches_keep_their_ids_payloads_and_right_counters(spark):
    folder = feeds_dir("odd")
    before = jobs.loaded_store(spark, folder)
    after = U.restate_launches(before, read_feed(spark, folder, "launch_feed"))
    old, new = before.tables(), Store.open(spark, after.root).tables()
    assert ids(old["launches"], "id", "full_name") == ids(new["launches"], "id", "full_name")
    assert after.paths("payloads") == before.paths("payloads")
    fed = old["launch_pads"].select("id", "ord").join(
        read_feed(spark, folder, "launchpad_feed").select("ord", "attempted_launches", "successful_launches"), "ord"
    )
    law = L.add_pad_counts(fed, L.counted_on_pads(new["launches"], AS_OF))
    counters = ("id", "attempted_launches", "successful_launches")
    assert ids(law, *counters) == ids(new["launch_pads"], *counters)
    assert new["launch_cores"].join(new["launches"].select(F.col("id").alias("launch_id")), "launch_id", "left_anti").isEmpty()
    again = U.restate_launches(after, read_feed(spark, folder, "launch_feed"))
    assert rows_of_spark(again.read("launches")) == rows_of_spark(new["launches"])
    assert ids(again.read("launch_pads"), *counters) == ids(new["launch_pads"], *counters)


def test_later_requests_see_what_earlier_ones_left(spark, scratch):
    # Made-up requests: a payload leaves the first launch, which can then be deleted, and then its pad's location.
    on = [("B1", None, None, True)]
    f.write_feeds(
        spark, scratch, rocket_feed=[f.rocket(0, "r")], core_feed=[f.core(0, "B1")],
        launchpad_feed=[f.launchpad(0, "lp1", 1.0, 2.0), f.launchpad(1, "lp2", 3.0, 4.0)], payload_feed=[f.payload(0, "p", mass=7.5)],
        launch_feed=[f.launch(0, "L1", "r", "lp1", on, ["p"]), f.launch(1, "L2", "r", "lp2", on)],
        payload_requests=[(0, "L2", "p", None)],
        removals=[(0, "launch", "L1", None), (1, "launch", "L2", None), (2, "location", "lp1", None), (3, "location", "lp2", None)],
    )
    assert [tuple(r) for r in jobs.apply_pending_requests(spark, scratch).collect()] == [("lp2", 11, 6, 1, 1, 7.5)]
    assert jobs.load_launches(spark, scratch).count() == 2  # the loaded version is as it was
    store = U.delete_launches(jobs.loaded_store(spark, scratch), read_feed(spark, scratch, "removals"))
    found = Store.open(spark, store.root).read("launch_outcomes", U.OUTCOME_SCHEMA)
    assert ids(found, "ord", "outcome") == [(0, "refused"), (1, "deleted")]


def test_merged_customers_keep_every_payload(spark, scratch):
    # Made-up spellings of one customer; the second is linked to most payloads and has no nationality.
    payloads = [(["Acme"], "A"), (["ACME "], None), (["ACME ", "Acme"], None), (["ACME "], "B"), (["Other"], "C")]
    f.write_feeds(spark, scratch, payload_feed=[f.payload(i, f"p{i}", c, nationality=n) for i, (c, n) in enumerate(payloads)])
    assert ids(jobs.merge_customer_spellings(spark, scratch), "name", "nationality", "spellings", "payloads") == [("ACME ", "A", 2, 4), ("Other", "C", 1, 1)]
    store = U.merge_customers(jobs.loaded_store(spark, scratch, feeds=("payload_feed",)))
    names = {r["id"]: r["name"] for r in store.read("payload_customers").collect()}
    assert [names[r["some_customer_id"]] for r in store.read("payloads").sort("ord").collect()] == ["ACME "] * 4 + ["Other"]
    assert store.read("payload_belonging").count() == 5


def test_a_new_delivery_adds_to_the_stored_tables(spark):
    """All feeds in two deliveries: what is stored stays in its files, and the second adds the rest."""
    folder = feeds_dir("sf0.001")
    feeds = read_feeds(spark, folder)
    cut = {n: df.approxQuantile("ord", [0.7], 0.0)[0] for n, df in feeds.items()}
    early = {n: df.where(F.col("ord") <= cut[n]) for n, df in feeds.items()}
    first = LA.load_all(spark, early, Store(spark, new_work_dir(spark, "delivery")))
    second = U.refresh(first, feeds)
    third = U.refresh(Store.open(spark, second.root), feeds)
    for name in ("rockets", "cores", "landing_pads", "payload_customers", "payload_belonging", "missions", "launches", "launch_cores"):
        assert second.paths(name)[:-1] == first.paths(name)
    key = {"cores": "serial_id", "launches": "full_name"}
    once = jobs.loaded_store(spark, folder)
    for name in ("rockets", "cores", "payloads", "payload_customers", "launches"):
        by = key.get(name, "name")
        stored = dict(ids(second.read(name), by, "id"))
        assert set(ids(first.read(name), by, "id")) <= set(stored.items()) and len(set(stored.values())) == len(stored)
        assert set(stored) == {r[0] for r in ids(once.read(name), by)}
        assert rows_of_spark(third.read(name)) == rows_of_spark(second.read(name))
    counters = ("name", "attempted_launches", "successful_launches")
    pads = feeds["launchpad_feed"].select("ord", "attempted_launches", "successful_launches", F.col("site_id").alias("name"))
    pads = pads.join(second.read("launch_pads").select("id", "name", "ord"), ["name", "ord"])
    assert ids(L.add_pad_counts(pads, L.counted_on_pads(second.read("launches"), AS_OF)), *counters) == ids(second.read("launch_pads"), *counters)


def test_one_document_is_read_without_the_others(spark, scratch):
    documents = S.launch_documents(jobs.loaded_tables(spark, feeds_dir("sf0.001")))
    published = S.publish_documents(documents, scratch, documents.count(), per_bucket=50)
    assert published.count() == documents.count()
    name = published.first()["full_name"]
    found = S.find_document(spark, scratch, name)
    assert [r["full_name"] for r in found.collect()] == [name]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(full_name" in plan
    assert S.find_document(spark, scratch, "no such launch").count() == 0


@pytest.mark.parametrize("rows", [3, 500])
def test_running_totals_equal_a_window(spark, rows):
    # Made-up values, most of them in one group.
    data = [("hot" if i % 5 else "cold", i * 7 % rows, i % 3, i if i % 4 == 0 else None) for i in range(rows)]
    df = spark.createDataFrame(data, "k string, at int, n int, t int").groupBy("k", "at").agg(F.sum("n").alias("n"), F.max("t").alias("t"))
    before = Window.partitionBy("k").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    wanted = df.select("k", "at", F.coalesce(F.sum("n").over(before), F.lit(0)), F.max("t").over(before))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert rows_of_spark(running_totals(df, "k", "at", ["n"], ["t"])) == rows_of_spark(wanted)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_elements_that_are_no_records_spoil_only_themselves(spark, scratch):
    # Made-up landing with elements of other kinds, an empty array and a file that is cut off.
    good = {"core_serial": "B1", "status": "active", "reuse_count": 1}
    files = {"a": json.dumps([good, 0, None, [good], "B2"]), "b": "[]", "c": json.dumps([{**good, "reuse_count": "many"}, good]), "d": '{"core'}
    for name, text in files.items():
        with open(f"{scratch}/{name}.json", "w") as file:
            file.write(text)
    found = read_json_feed(spark, scratch, "core_feed").sort("ord").collect()
    assert [r["ord"] for r in found] == list(range(8))
    assert [r["ord"] for r in found if r["_corrupt"] is None] == [0, 6]
    assert found[6]["core_serial"] == "B1" and found[6]["original_launch"] is None
