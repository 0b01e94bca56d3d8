"""Edge cases of validation, first wins, capacity and changes on small
made-up feeds, with results worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from launchlake.operators import audits as A
from launchlake.operators import capacity as C
from launchlake.operators import reports as R
from launchlake.plans import load_all as LA
from launchlake.sources.feeds import read_feed, read_feeds
from launchlake.sources.store import Store, Work
from tests import feeds as f

T0 = datetime(2021, 1, 1)
LATER = datetime(2022, 1, 1)
AS_OF = "2027-01-01 00:00:00"


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    # Made-up feeds for the test: every name, coordinate and date is invented.
    f.write_feeds(
        spark,
        folder,
        rocket_feed=[
            f.rocket(0, "dup_leo", weights=[("leo", 10.0), ("leo", 20.0)]),
            f.rocket(1, "no_leo", weights=[("gto", 5.0)]),
            f.rocket(2, "cap100", weights=[("mars", 7.0), ("leo", 100.0)]),
            f.rocket(3, "cap101", weights=[("leo", 101.0)]),
            f.rocket(4, "cap100", weights=[("leo", 999.0)]),
        ],
        core_feed=[
            f.core(0, "B1", "inactive"),
            f.core(1, "B2", "lost"),
            f.core(2, "B3", "active"),
            f.core(3, "B4", "expended"),
            f.core(4, "B'5", "active", original=None),
            f.core(5, "B6"),
            f.core(6, "B7", original="TBD"),
            f.core(7, "B8"),
        ],
        launchpad_feed=[
            f.launchpad(0, "lp_a", 28.5618571, -80.577366, attempted=38, successful=36),
            f.launchpad(1, "lp_b", 28.5618571, -80.577366),
            f.launchpad(2, "lp_bad", 10.0, 10.0, status="Active"),
            f.launchpad(3, "lp_unused", 30.0, 30.0),
        ],
        landpad_feed=[
            f.landpad(0, "lz_1", 28.5618572, -80.577366),
            f.landpad(1, "lz_2", 28.5618571, -80.577366),
            f.landpad(2, "lz_3", 20.0, 20.0, landing_type="asds"),
            f.landpad(3, "lz_4", 21.0, 21.0, landing_type="RTLS"),
        ],
        payload_feed=[
            f.payload(0, "p_rejected", ["X"], manufacturer=None, nationality="A"),
            f.payload(1, "p1", ["X"], nationality="B"),
            f.payload(2, "p_empty", []),
            f.payload(3, "p_dup", ["Y", "Y"]),
            f.payload(4, "p2", ["X", "Z"], mass=None),
            f.payload(5, "w500", mass=500.0),
            f.payload(6, "w60", mass=60.0),
            f.payload(7, "w50", mass=50.0),
            f.payload(8, "w30", mass=30.0),
            f.payload(9, "w60b", mass=60.0),
            f.payload(10, "w40_5", mass=40.5),
            f.payload(11, "w61", mass=61.0),
            f.payload(12, "w40_5b", mass=40.5),
            f.payload(13, "r60", mass=60.0),
            f.payload(14, "r50", mass=50.0),
            f.payload(15, "r30", mass=30.0),
            f.payload(16, "r500", mass=500.0),
        ],
        mission_feed=[
            f.mission(0, "M0", ["missing", "p1"]),
            f.mission(1, "M1", ["p1", "missing"]),
            f.mission(2, "M2", ["p2", "p1"]),
        ],
        launch_feed=[
            f.launch(0, "L_unknown_pad", "cap100", "lp_a", [("B1", "nowhere", True, True)]),
            f.launch(1, "L_unknown_core", "cap100", "lp_a", [("B999", None, None, False)]),
            f.launch(2, "L_twice", "cap100", "lp_a", [("B2", None, None, False), ("B2", None, None, False)]),
            f.launch(3, "L_none", "cap100", "lp_a", []),
            f.launch(4, "L_two", "cap100", "lp_a", [("B3", "lz_1", True, True), ("B6", "lz_4", False, None)]),
            f.launch(5, "L_500", "cap100", "lp_a", [("B3", None, None, False)], ["w500"]),
            f.launch(6, "L_605030", "cap100", "lp_a", [("B3", None, None, False)], ["w60", "w50", "w30"]),
            f.launch(7, "L_60_405", "cap100", "lp_a", [("B3", None, None, False)], ["w60b", "w40_5"]),
            f.launch(8, "L_61_405", "cap101", "lp_a", [("B3", None, None, False)], ["w61", "w40_5b"]),
            f.launch(9, "L_req", "cap100", "lp_a", [("B6", None, None, False)], date="2030-01-01T00:00:00.000Z",
                     success=None),
            f.launch(10, "L_req2", "cap100", "lp_a", [("B6", None, None, False)], date="2030-01-02T00:00:00.000Z",
                     success=None),
            f.launch(11, "L_static_equal", "cap100", "lp_a", [("B8", None, None, False)],
                     date="2020-05-05T00:00:00.000Z", static="2020-05-05T00:00:00.000Z"),
            f.launch(12, "L_unknown_pad", "cap100", "lp_a", [("B8", None, None, False)], success=False),
            f.launch(13, "S_a1", "cap101", "lp_a", [("B8", None, None, False)], success=True),
            f.launch(14, "S_a2", "cap101", "lp_a", [("B8", None, None, False)], success=False),
            f.launch(15, "S_a3", "cap101", "lp_a", [("B8", None, None, False)], success=None),
            f.launch(16, "S_b1", "dup_leo", "lp_a", [("B8", None, None, False)], success=None),
        ],
        payload_requests=[
            (0, "L_req", "r60", T0),
            (1, "L_req", "r50", T0),
            (2, "L_req", "r30", T0),
            (3, "L_req2", "r500", T0),
            (4, "nowhere", "r30", T0),
            (5, "L_req", None, T0),
        ],
        launch_changes=[
            f.change(1, "update", LATER, ("U1", "lp_a", T0, False), ("U1", "lp_a", T0, True)),
            f.change(2, "update", LATER, ("U2", "lp_a", T0, None), ("U2", "lp_a", T0, True)),
            f.change(2, "update", LATER, ("U2", "lp_a", T0, None), ("U2", "lp_a", T0, True)),
        ],
        removals=[
            (0, "launch", "L_500", T0),
            (1, "launch", "L_unknown_pad", T0),
            (2, "launch", "L_unknown_pad", T0),
            (3, "location", "lp_unused", T0),
            (4, "location", "lp_a", T0),
            (5, "location", "nothing", T0),
        ],
    )
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    LA.load_all(spark, read_feeds(spark, folder), store, as_of=AS_OF)
    return folder, store


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_rocket_capacities_take_the_first_leo_entry(scenario):
    _, store = scenario
    rockets = by(store.read("rockets"), "name")
    assert rockets["dup_leo"]["leo_payload_weight"] == 10.0
    assert rockets["dup_leo"]["mars_payload_weight"] is None
    assert "no_leo" not in rockets
    assert rockets["cap100"]["leo_payload_weight"] == 100.0  # the later cap100 loses
    assert rockets["cap100"]["mars_payload_weight"] == 7.0


def test_core_status_recoding_and_dates(scenario):
    _, store = scenario
    cores = by(store.read("cores"), "serial_id")
    assert cores["B1"]["status"] == "retired"
    assert cores["B2"]["status"] == "destroyed"
    assert cores["B3"]["status"] == "active"
    assert "B4" not in cores  # expended is outside the schema
    assert cores["B'5"]["original_launch"] is None
    assert "B7" not in cores  # TBD is not a date
    assert cores["B1"]["original_launch"] == datetime(2019, 3, 1, 12, 0)


def test_pads_share_and_claim_locations(spark, scenario):
    _, store = scenario
    launch_pads = by(store.read("launch_pads"), "name")
    landing_pads = by(store.read("landing_pads"), "name")
    assert set(launch_pads) == {"lp_a", "lp_unused"}
    assert set(landing_pads) == {"lz_1", "lz_4"}
    assert landing_pads["lz_1"]["id"] == launch_pads["lp_a"]["id"]
    assert landing_pads["lz_1"]["landing_type"] == "asds"
    orphans = R.orphan_locations(store.tables()).collect()
    # lp_bad and lz_3 were rejected but their valid location fields stay stored.
    assert sorted((o["lat"], o["lon"]) for o in orphans) == [(10.0, 10.0), (20.0, 20.0)]


def test_customers_links_and_missions(scenario):
    _, store = scenario
    customers = by(store.read("payload_customers"), "name")
    assert customers["X"]["nationality"] == "B"
    assert "Y" not in customers
    payloads = by(store.read("payloads"), "name")
    assert {"p_rejected", "p_empty", "p_dup"}.isdisjoint(payloads)
    assert payloads["p2"]["weight"] == 0.0
    missions = by(store.read("missions"), "name")
    assert set(missions) == {"M1", "M2"}
    assert payloads["p1"]["mission_id"] == missions["M2"]["id"]
    assert payloads["p2"]["mission_id"] == missions["M2"]["id"]


def test_launch_acceptance(scenario):
    _, store = scenario
    launches = by(store.read("launches"), "full_name")
    assert {"L_unknown_core", "L_twice", "L_none", "L_static_equal"}.isdisjoint(launches)
    assert "L_two" in launches
    flights = store.read("launch_cores").where(F.col("launch_id") == launches["L_unknown_pad"]["id"]).collect()
    assert len(flights) == 1 and flights[0]["landing_pad_id"] is None
    assert launches["L_unknown_pad"]["launch_success"] is True  # the later record of that name loses
    two = store.read("launch_cores").where(F.col("launch_id") == launches["L_two"]["id"]).collect()
    assert {r["land_intent"] for r in two} == {True}


def test_manifests_stop_at_the_first_refusal(scenario):
    _, store = scenario
    t = store.tables()
    on = {r["payload_name"]: r["launch_name"] for r in C.payload_launches(t).collect()}
    assert on["w500"] == "L_500"  # an empty launch admits any first payload
    assert on["w60"] == "L_605030" and on["w50"] is None and on["w30"] is None
    assert on["w60b"] == "L_60_405" and on["w40_5"] == "L_60_405"  # 100.5 rounds to 100
    assert on["w61"] == "L_61_405" and on["w40_5b"] is None  # 101.5 rounds to 102
    rejects = by(LA.feed_rejects(store).where(F.col("feed") == "launches"), "ord")
    assert rejects[6]["reason"] == "manifest:refused"
    assert rejects[8]["reason"] == "manifest:refused"


def test_capacity_checked_requests(spark, scenario):
    folder, store = scenario
    t = store.tables()
    requests = read_feed(spark, folder, "payload_requests")
    for strict, expected in (
        (False, {0: "admitted", 1: "refused", 2: "admitted", 3: "admitted", 4: "no_launch", 5: "no_payload"}),
        (True, {0: "admitted", 1: "refused", 2: "admitted", 3: "refused", 4: "no_launch", 5: "no_payload"}),
    ):
        decided = C.decide_requests(C.resolve_requests(requests, t), t, Work(spark, "test"), strict=strict)
        assert {r["ord"]: r["outcome"] for r in decided.collect()} == expected


def test_reports_on_outcomes(scenario):
    _, store = scenario
    t = store.tables()
    stats = by(R.rocket_launch_stats(t), "name")
    assert (stats["cap101"]["success"], stats["cap101"]["fail"], stats["cap101"]["unknown"]) == (2, 1, 0)
    assert "dup_leo" not in stats
    outcomes = by(R.rocket_launch_outcomes(t), "name")
    assert outcomes["dup_leo"]["unknown"] == 1
    recent = {r["full_name"] for r in R.recent_launches(t, "2025-01-01 00:00:00").collect()}
    assert recent == {"L_req", "L_req2"}  # planned launches count as recent


def test_static_fire_audit(spark, scenario):
    folder, _ = scenario
    rows = A.audit_launch_dates(A.Staged(read_feeds(spark, folder))).collect()
    assert [r["row_key"] for r in rows] == ["11"]


def test_pad_counters_include_loaded_launches(scenario):
    _, store = scenario
    lp_a = by(store.read("launch_pads"), "name")["lp_a"]
    # Loaded launches before as_of with a known outcome: L_unknown_pad, L_two, L_500, L_605030,
    # L_60_405, L_61_405, S_a1 (successes) and S_a2 (failure).
    assert (lp_a["attempted_launches"], lp_a["successful_launches"]) == (38 + 8, 36 + 7)


def test_reloading_adds_nothing(spark, scenario, tmp_path):
    folder, store = scenario
    again = Store(spark, str(tmp_path / "again"))
    LA.load_all(spark, read_feeds(spark, folder), again, stored=store, as_of=AS_OF)
    assert {r["feed"]: r["loaded"] for r in LA.load_report(again).collect()} == {
        "rockets": 0, "cores": 0, "launchpads": 0, "landpads": 0, "payloads": 0, "missions": 0, "launches": 0,
    }
    for name in ("rockets", "cores", "launches", "payloads", "payload_customers", "locations"):
        assert again.read(name).count() == store.read(name).count()
