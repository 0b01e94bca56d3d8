"""Laws that hold for any load: the quarantine accounts for every record,
stored tables keep the schema's constraints, estimates stay within their
error, landed JSON reads back exactly, and partitioning changes nothing."""

import json
import os

from pyspark.sql import functions as F

from launchlake.operators import loads as L
from launchlake.operators import reports as R
from launchlake.plans import jobs
from launchlake.plans import load_all as LA
from launchlake.sources.feeds import read_feed, read_feeds, read_json_feed
from launchlake.sources.store import Store, Work
from tests.compare import rows_of_spark
from tests.conftest import feeds_dir
from tests.feeds import core, launch, launchpad, rocket, write_feeds


def test_quarantine_accounts_for_every_record(spark):
    source = feeds_dir("sf0.001")
    report = {r["feed"]: (r["total"], r["loaded"]) for r in jobs.load_all(spark, source).collect()}
    rejects = {r["feed"]: r["n"] for r in jobs.feed_rejects(spark, source).groupBy("feed").agg(F.count("*").alias("n")).collect()}
    for feed, (total, loaded) in report.items():
        assert rejects.get(feed, 0) == total - loaded
    rej = jobs.feed_rejects(spark, source)
    assert rej.where(F.col("reason").isNull()).count() == 0
    assert rej.groupBy("feed", "ord").count().where("count > 1").count() == 0


def test_stored_tables_keep_the_constraints(spark):
    t = jobs.loaded_tables(spark, feeds_dir("sf0.001"))
    unique = {
        "rockets": ["name"], "cores": ["serial_id"], "locations": ["lat", "lon"], "launch_pads": ["name"],
        "landing_pads": ["name"], "payload_customers": ["name"], "missions": ["name"], "payloads": ["name"],
        "launches": ["full_name"], "payload_belonging": ["payload_id", "customer_id"],
        "launch_cores": ["launch_id", "core_id"],
    }
    for name, key in unique.items():
        assert t[name].groupBy(*key).count().where("count > 1").count() == 0, name
        assert t[name].where(" OR ".join(f"{k} IS NULL" for k in key)).count() == 0, name
    for name in unique:
        if "id" in t[name].columns:
            assert t[name].groupBy("id").count().where("count > 1").count() == 0, name
    references = [
        ("launch_pads", "id", "locations", "id"), ("landing_pads", "id", "locations", "id"),
        ("launches", "rocket_id", "rockets", "id"), ("launches", "launch_pad_id", "launch_pads", "id"),
        ("launch_cores", "launch_id", "launches", "id"), ("launch_cores", "core_id", "cores", "id"),
        ("launch_cores", "landing_pad_id", "landing_pads", "id"), ("payloads", "mission_id", "missions", "id"),
        ("payloads", "launch_id", "launches", "id"), ("payload_belonging", "payload_id", "payloads", "id"),
        ("payload_belonging", "customer_id", "payload_customers", "id"), ("missions", "some_payload_id", "payloads", "id"),
    ]
    for child, col, parent, key in references:
        dangling = t[child].where(F.col(col).isNotNull()).join(
            t[parent].select(F.col(key).alias(col)), col, "left_anti"
        )
        assert dangling.count() == 0, f"{child}.{col}"
    assert t["launches"].join(t["launch_cores"].select(F.col("launch_id").alias("id"), F.col("core_id").alias("some_core_id")),
                              ["id", "some_core_id"], "left_anti").count() == 0
    assert t["payloads"].join(t["payload_belonging"].select(F.col("payload_id").alias("id"),
                                                            F.col("customer_id").alias("some_customer_id")),
                              ["id", "some_customer_id"], "left_anti").count() == 0
    assert t["launch_pads"].where("successful_launches > attempted_launches").count() == 0
    assert t["landing_pads"].where("successful_landings > attempted_landings").count() == 0
    assert t["launches"].where("static_fire_date >= launch_date").count() == 0
    assert t["cores"].where(~F.col("status").isin("active", "retired", "destroyed", "unknown")).count() == 0
    assert t["landing_pads"].where(~F.col("landing_type").isin("asds", "rtls")).count() == 0


def test_estimates_stay_within_five_percent(spark):
    t = jobs.loaded_tables(spark, feeds_dir("sf0.01"))
    links = t["payloads"].select(F.col("id").alias("payload_id"), "manufacturer").join(t["payload_belonging"], "payload_id")
    exact = {r[0]: r[1] for r in links.groupBy("manufacturer").agg(F.countDistinct("customer_id")).collect()}
    approx = {r["manufacturer"]: r["customers"] for r in R.approx_manufacturer_customers(t).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    mp = t["missions"].select(F.col("id").alias("mission_id"), F.col("full_name").alias("m")).join(t["payloads"], "mission_id")
    exact = {r[0]: r[1] for r in mp.groupBy("m").agg(F.countDistinct("manufacturer")).collect()}
    approx = {r["mission_full_name"]: r["manufacturers"] for r in R.approx_mission_manufacturers(t).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_landed_json_arrays_read_back(spark, scratch):
    feed = read_feed(spark, feeds_dir("sf0.001"), "launch_feed").orderBy("ord")
    records = [json.loads(r) for r in feed.drop("ord").toJSON().collect()]
    # Made-up landing: the records split over two array files, plus one record
    # whose date field has the wrong type.
    records.append({"mission_name": "Wrong type", "launch_date_utc": 42, "launch_success": "yes"})
    os.makedirs(f"{scratch}/landing")
    half = len(records) // 2
    for i, chunk in enumerate((records[:half], records[half:])):
        with open(f"{scratch}/landing/launches-{i}.json", "w") as fh:
            json.dump(chunk, fh)
    landed = read_json_feed(spark, f"{scratch}/landing", "launch_feed")
    assert landed.count() == len(records)
    corrupt = landed.where(F.col("_corrupt").isNotNull()).collect()
    assert [r["ord"] for r in corrupt] == [len(records) - 1]
    clean = landed.where(F.col("_corrupt").isNull()).drop("_corrupt")
    assert rows_of_spark(clean) == rows_of_spark(read_feed(spark, feeds_dir("sf0.001"), "launch_feed"))


def test_results_do_not_depend_on_partitioning(spark, scratch):
    source = feeds_dir("sf0.001")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        feeds = {n: df.repartition(5) for n, df in read_feeds(spark, source).items()}
        store = LA.load_all(spark, feeds, Store(spark, f"{scratch}/store"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = jobs.loaded_store(spark, source)
    for name in ("rockets", "cores", "locations", "launch_pads", "landing_pads", "payload_customers", "payloads",
                 "payload_belonging", "missions", "launches", "launch_cores"):
        assert rows_of_spark(store.read(name)) == rows_of_spark(expected.read(name)), name
    assert rows_of_spark(LA.feed_rejects(store)) == rows_of_spark(LA.feed_rejects(expected))


def test_appended_rows_are_coerced_or_refused(spark, scratch):
    from launchlake.sources.store import append_rows

    stored = Store(spark, f"{scratch}/before")
    stored.write("cores", spark.createDataFrame([(1, "B1", "active", None, 0, 0)], "id bigint, serial_id string, "
                 "status string, original_launch timestamp_ntz, reuse_count int, ord bigint"))
    # Made-up incoming rows as text: one converts, one has a count that is not a number.
    rows = spark.createDataFrame(
        [("2", "B2", "retired", "2019-03-01 12:00:00", "3", "1"), ("3", "B3", "active", None, "many", "2")],
        "id string, serial_id string, status string, original_launch string, reuse_count string, ord string",
    )
    table, refused = append_rows(stored, "cores", rows, Store(spark, f"{scratch}/after"))
    assert sorted(r["serial_id"] for r in table.collect()) == ["B1", "B2"]
    assert [(r["serial_id"], r["reason"]) for r in refused.collect()] == [("B3", "type:reuse_count")]
    assert table.schema["reuse_count"].dataType.simpleString() == "int"


def test_landed_json_lines_read_back(spark, scratch):
    from launchlake.sources.feeds import read_json_lines_feed

    feed = read_feed(spark, feeds_dir("sf0.001"), "payload_feed")
    lines = feed.toJSON().collect()
    # Made-up landing: the records as JSON Lines in two files, plus one broken line.
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/payloads-0.jsonl", "w") as fh:
        fh.write("\n".join(lines[:500]) + "\n")
    with open(f"{scratch}/landing/payloads-1.jsonl", "w") as fh:
        fh.write("\n".join(lines[500:]) + "\n{not json\n")
    landed = read_json_lines_feed(spark, f"{scratch}/landing", "payload_feed").cache()
    assert landed.where(F.col("_corrupt").isNotNull()).count() == 1
    clean = landed.where(F.col("_corrupt").isNull()).drop("_corrupt")
    assert rows_of_spark(clean) == rows_of_spark(feed)


def test_checked_launches_leave_their_cores_behind(spark):
    """Lists of cores are long; only what the first one says of the landing goes on with the launch."""
    source = feeds_dir("sf0.001")
    feed = read_feed(spark, source, "launch_feed")
    checked, _ = L.checked_launches(L.stage_launches(feed), jobs.loaded_tables(spark, source), Work(spark, "checked"))
    assert not {"cores", "full_name", "launch_date_utc", "static_fire_date_utc"} & set(checked.columns)
    intents = {r["ord"]: r["intent"] for r in feed.selectExpr("ord", "get(rocket.first_stage.cores, 0).landing_intent AS intent").collect()}
    assert {r["ord"]: r["land_intent"] for r in checked.select("ord", "land_intent").collect()} == intents


def test_flights_keep_the_order_of_their_cores(spark, scratch):
    """Launches with one core and with several are looked up apart, with the same outcome."""
    flown = lambda *serials: [(s, None, True, True) for s in serials]
    launches = [("one", "B"), ("three", "ACB"), ("second unknown", "AX"), ("unknown", "X"), ("none", "")]
    folder = write_feeds(
        spark, f"{scratch}/feeds", rocket_feed=[rocket(0, "r")], launchpad_feed=[launchpad(0, "p", 1.0, 1.0)],
        core_feed=[core(i, s) for i, s in enumerate("ABC")],
        launch_feed=[launch(i, name, "r", "p", flown(*serials)) for i, (name, serials) in enumerate(launches)],
    )
    t = jobs.loaded_tables(spark, folder)
    checked, _ = L.checked_launches(L.stage_launches(read_feed(spark, folder, "launch_feed")), t, Work(spark, "checked"))
    names = {r["id"]: r["serial_id"] for r in t["cores"].collect()} | {None: "X"}
    found = {r["ord"]: (r["reason"], "".join(names[f["core_id"]] for f in r["flights"] or [])) for r in checked.collect()}
    assert found == {0: (None, "B"), 1: (None, "ACB"), 2: ("unknown:core", "AX"), 3: ("unknown:core", "X"), 4: ("required:cores", "")}
