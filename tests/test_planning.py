"""Plans for waiting payloads keep within capacity and leave out nothing that still fits."""

import random

import pytest
from pyspark.sql import functions as F

from launchlake import AS_OF
from launchlake.operators import planning as P
from launchlake.plans import jobs
from launchlake.plans import updates as U
from launchlake.sources.store import Work
from tests.conftest import feeds_dir


def check(capacity: dict, load: dict, weights: dict, plan: dict) -> None:
    """``plan`` maps every waiting payload to a launch or None."""
    load = dict(load)
    for payload, launch in plan.items():
        if launch is not None:
            load[launch] += weights[payload]
    for launch in set(plan.values()) - {None}:
        assert round(load[launch]) <= round(capacity[launch])
    for payload, launch in plan.items():
        if launch is None:
            assert all(round(load[l] + weights[payload]) > round(capacity[l]) for l in capacity)


@pytest.mark.parametrize("seed", [1, 2])
def test_plan_is_sound_and_complete(spark, seed):
    """Made-up launches, one of them overloaded, and more payloads than they can carry."""
    rng = random.Random(seed)
    capacity = {i: rng.choice([0.0, 100.0, 101.0, 250.5, 900.0]) for i in range(12)}
    load = {i: rng.choice([0.0, 40.25, 99.5]) for i in capacity}
    weights = {i: rng.choice([0.0, 0.5, 1.0, 7.25, 30.0, 61.5, 140.0, 2000.0]) for i in range(120)}
    rows = [(i, w, None) for i, w in weights.items()] + [(1000 + i, w, i) for i, w in load.items()] + [(2000, 1.0, 99)]
    t = {
        "payloads": spark.createDataFrame(rows, "id bigint, weight float, launch_id bigint"),
        "rockets": spark.createDataFrame([*capacity.items()], "id bigint, leo_payload_weight float"),
        "launches": spark.createDataFrame([(i, i, "2030-01-01") for i in capacity] + [(99, 4, "2020-01-01")],
                                          "id bigint, rocket_id bigint, day string")
        .withColumn("launch_date", F.col("day").cast("timestamp_ntz")),
    }
    moves = P.plan_waiting(t, AS_OF, Work(spark, "test")).collect()
    found = {r["payload_id"]: r["new_launch_id"] for r in moves}
    assert len(found) == len(moves) and 0 < len(found) < len(weights)
    check(capacity, load, weights, {p: found.get(p) for p in weights})


def test_stored_payloads_get_planned_launches(spark):
    source = feeds_dir("sf0.001")
    t = jobs.loaded_tables(spark, source)
    names = {r["id"]: r["full_name"] for r in t["launches"].select("id", "full_name").collect()}
    rows = P.planned_launches(t, AS_OF).collect()
    plan = jobs.plan_waiting_payloads(spark, source).collect()
    assert len(plan) == t["payloads"].where(F.col("launch_id").isNull()).count() > 0
    check(
        {names[r["launch_id"]]: r["capacity"] for r in rows},
        {names[r["launch_id"]]: r["load"] for r in rows},
        {r["payload_name"]: r["weight"] for r in plan},
        {r["payload_name"]: r["launch_name"] for r in plan},
    )


def test_a_plan_tells_its_moves_and_leaves_other_payloads_alone(spark):
    store = jobs.loaded_store(spark, feeds_dir("sf0.001"))
    planned = U.plan_waiting_payloads(store)
    moves = {r["payload_id"]: r["new_launch_id"] for r in planned.read("planned_payloads").collect()}
    before = {r["id"]: r.asDict() for r in store.read("payloads").collect()}
    after = {r["id"]: r.asDict() for r in planned.read("payloads").collect()}
    assert moves and all(before[p]["launch_id"] is None for p in moves)
    assert after == {p: row | ({"launch_id": moves[p]} if p in moves else {}) for p, row in before.items()}
