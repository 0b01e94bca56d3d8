"""The distributed capacity fold agrees with a plain sequential model."""

import random

import pytest
from pyspark.sql import functions as F

from launchlake.operators import capacity as C
from launchlake.operators import loads as L
from launchlake.sources.store import Work


def bround(x: float) -> int:
    return round(x)  # Python rounds halves to even


def sequential(requests, launches, payloads, strict):
    """Requests one by one, exactly as the rule reads."""
    weight = {p["name"]: p["weight"] for p in payloads}
    pid = {p["name"]: p["id"] for p in payloads}
    cap = {l["full_name"]: bround(l["leo"]) for l in launches}
    lid = {l["full_name"]: l["id"] for l in launches}
    load, seen = {}, {}
    for p in payloads:
        if p["launch_id"] is not None:
            load[p["launch_id"]] = load.get(p["launch_id"], 0.0) + p["weight"]
            seen.setdefault(p["launch_id"], set()).add(p["id"])
    out = {}
    for ord_, launch_name, payload_name in sorted(requests):
        if launch_name not in lid:
            out[ord_] = "no_launch"
            continue
        if payload_name not in pid:
            out[ord_] = "no_payload"
            continue
        launch = lid[launch_name]
        current = load.get(launch, 0.0 if strict else None)
        w = weight[payload_name]
        if current is not None and bround(bround(current) + w) > cap[launch_name]:
            out[ord_] = "refused"
            continue
        out[ord_] = "admitted"
        if pid[payload_name] not in seen.setdefault(launch, set()):
            seen[launch].add(pid[payload_name])
            load[launch] = (current or 0.0) + w
    return out


def make_case(seed: int):
    """Made-up launches, payloads and requests for the test."""
    rnd = random.Random(seed)
    launches = [{"id": i, "full_name": f"L{i}", "rocket_id": i % 3} for i in range(1, 7)]
    rockets = [{"id": r, "leo": leo} for r, leo in enumerate([100.0, 100.5, 250.0])]
    leo = {r["id"]: r["leo"] for r in rockets}
    for l in launches:
        l["leo"] = leo[l["rocket_id"]]
    payloads = [
        {
            "id": i,
            "name": f"P{i}",
            "weight": rnd.choice([0.0, 0.25, 10.0, 30.5, 40.5, 49.75, 60.0, 99.5, 150.0]),
            "launch_id": rnd.choice([None, None, None, 1, 2]),
        }
        for i in range(40)
    ]
    requests = []
    for o in range(160):
        hot = rnd.random() < 0.5  # one launch takes half of all requests
        launch = "L1" if hot else rnd.choice([f"L{i}" for i in range(1, 7)] + ["nowhere"])
        name = rnd.choice([p["name"] for p in payloads] + ["ghost", None])
        requests.append((o * 3 + rnd.randint(0, 2), launch, name))
    return launches, rockets, payloads, requests


def decide(spark, launches, rockets, payloads, requests, strict=False):
    """Outcome per ``ord``, and how many rounds the fold took."""
    t = {
        "launches": spark.createDataFrame(
            [(l["id"], l["full_name"], l["rocket_id"]) for l in launches], "id bigint, full_name string, rocket_id bigint"
        ),
        "rockets": spark.createDataFrame(
            [(r["id"], r["leo"]) for r in rockets], "id bigint, leo_payload_weight float"
        ),
        "payloads": spark.createDataFrame(
            [(p["id"], p["name"], p["weight"], p["launch_id"]) for p in payloads],
            "id bigint, name string, weight float, launch_id bigint",
        ),
    }
    req = spark.createDataFrame(requests, "ord bigint, launch_name string, payload_name string")
    rounds = []

    class CountingWork(Work):
        def materialize(self, df, name):
            rounds.append(name)
            return super().materialize(df, name)

    # A chunk of 16 ords splits the hot launch over many chunks.
    decided = C.decide_requests(C.resolve_requests(req, t), t, CountingWork(spark, "test"), strict=strict, chunk=16)
    return {r["ord"]: r["outcome"] for r in decided.collect()}, rounds.count("round")


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("strict", [False, True])
def test_fold_matches_sequential_model(spark, seed, strict):
    launches, rockets, payloads, requests = make_case(seed)
    got, _ = decide(spark, launches, rockets, payloads, requests, strict)
    assert got == sequential(requests, launches, payloads, strict)


def test_alternating_refusals_take_few_rounds(spark):
    """Made-up requests to one launch: small payloads that fit, each followed by one just too
    heavy for the room left, so that every second request is refused at a different load."""
    launches = [{"id": 1, "full_name": "L1", "rocket_id": 1, "leo": 1000.0}]
    payloads, requests = [], []
    for i in range(400):
        payloads.append({"id": 2 * i, "name": f"small{i}", "weight": 2.0, "launch_id": None})
        payloads.append({"id": 2 * i + 1, "name": f"large{i}", "weight": 999.0 - 2.0 * i, "launch_id": None})
        requests += [(2 * i, "L1", f"small{i}"), (2 * i + 1, "L1", f"large{i}")]
    got, rounds = decide(spark, launches, [{"id": 1, "leo": 1000.0}], payloads, requests)
    assert got == sequential(requests, launches, payloads, False)
    assert list(got.values()).count("refused") == 400
    assert rounds <= 10


@pytest.mark.parametrize("strict", [False, True])
def test_launches_with_room_for_all_need_no_round(spark, strict):
    """Made-up requests: two payloads that fit together, and one too heavy that is alone on its launch."""
    launches = [{"id": i, "full_name": f"L{i}", "rocket_id": 1, "leo": 100.0} for i in (1, 2)]
    payloads = [{"id": i, "name": f"p{i}", "weight": w, "launch_id": None} for i, w in enumerate([40.0, 59.0, 140.0])]
    requests = [(0, "L1", "p0"), (1, "L1", "p1"), (2, "L2", "p2")]
    got, rounds = decide(spark, launches, [{"id": 1, "leo": 100.0}], payloads, requests, strict)
    assert got == sequential(requests, launches, payloads, strict)
    assert got[2] == ("refused" if strict else "admitted")
    assert rounds == 0


def test_numbering_splits_a_hot_group_exactly(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from launchlake.functions.keys import number_within

    # One group holds most rows, with ties on the first order column, and a
    # wide column that only the full result reads.
    rows = [(0 if i % 4 else i % 7, i % 13, i, "x" * (i % 50)) for i in range(20000)]
    df = spark.createDataFrame(rows, "g int, d int, id int, pad string").repartition(8)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("d", "id")).cast("int"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_within(df, "g", ["d", "id"])
        assert sorted(got.select("g", "id", "seq", "pad").collect()) == sorted(want.select("g", "id", "seq", "pad").collect())
        # The range step spreads the hot group over several tasks.
        ranged = df.repartitionByRange("g", "d", "id").where(F.col("g") == 0)
        assert ranged.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("seed", [4, 5])
def test_two_key_claims_match_sequential_model(spark, seed):
    from launchlake.operators.loads import greedy_two_keys

    rnd = random.Random(seed)
    # Made-up candidates whose locations and names collide often.
    rows = [(o, rnd.randint(0, 12), f"n{rnd.randint(0, 12)}") for o in rnd.sample(range(1000), 80)]
    taken_locs, taken_names, expected = set(), set(), set()
    for o, loc, name in sorted(rows):
        if loc not in taken_locs and name not in taken_names:
            taken_locs.add(loc)
            taken_names.add(name)
            expected.add(o)
    df = spark.createDataFrame(rows, "ord bigint, location_id bigint, key string")
    won = greedy_two_keys(df, "location_id", "key", Work(spark, "test"))
    assert {r["ord"] for r in won.collect()} == expected


def test_first_wins_combines_map_side(spark, capsys):
    from pyspark.sql import functions as F

    from launchlake.functions.keys import first_wins

    staged = spark.range(1000).select(
        F.col("id").alias("ord"), F.lit("hot").alias("key"), F.lit(None).cast("string").alias("reason")
    )
    settled = first_wins(staged, "key")
    capsys.readouterr()
    settled.explain()
    plan = capsys.readouterr().out
    assert "partial_min(ord" in plan
    assert settled.where(F.col("reason").isNull()).count() == 1


@pytest.mark.parametrize("few", [0, 1000])
def test_first_wins_moves_records_only_for_many_contested_keys(spark, capsys, monkeypatch, few):
    from launchlake.functions import keys

    monkeypatch.setattr(keys, "_FEW_KEYS", few)
    rows = [(o, f"k{o * o % 37}", "invalid" if o % 5 == 0 else None) for o in range(200)]
    stored = {"k1", "k4"}
    expected, held = {}, set(stored)
    for o, key, reason in rows:
        expected[o] = reason or ("duplicate:key" if key in held else None)
        held |= set() if reason else {key}
    work = Work(spark, "test")
    staged = work.materialize(spark.createDataFrame(rows, "ord bigint, key string, reason string"), "staged")
    settled = keys.first_wins(staged, "key", spark.createDataFrame([(k,) for k in stored], "key string"), work=work)
    capsys.readouterr()
    settled.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert {r["ord"]: r["reason"] for r in settled.collect()} == expected


def test_records_delivered_again_stay_where_they_are(spark, monkeypatch):
    """Nearly all keys are stored already, so the few new ones decide, and no record is written again."""
    from launchlake.functions import keys

    monkeypatch.setattr(keys, "_FEW_KEYS", 5)
    work, written = Work(spark, "test"), []
    write = work.materialize
    monkeypatch.setattr(work, "materialize", lambda df, name: written.append(name) or write(df, name))
    rows = [(o, f"k{o}", None) for o in range(100)] + [(100, "k99", None), (101, "k3", None), (102, "k98", "invalid")]
    staged = spark.createDataFrame(rows, "ord bigint, key string, reason string")
    stored = spark.createDataFrame([(f"k{o}",) for o in range(97)], "key string")
    settled = keys.first_wins(staged, "key", stored, work=work)
    assert {r["ord"] for r in settled.where("reason IS NULL").collect()} == {97, 98, 99}
    assert settled.where("reason = 'duplicate:key'").count() == 99 and settled.count() == 103
    assert "settled" not in written


def test_entries_listed_alone_are_not_weighed(spark):
    """Made-up manifests: launch 1 lists one payload, launch 2 one that fits and one that does not."""
    manifests = spark.createDataFrame(
        [(1, 10, 1, [("big",)]), (2, 20, 1, [("small",), ("big",)])],
        "launch_id bigint, ord bigint, rocket_id bigint, manifest array<struct<payload_id:string>>",
    ).withColumn("manifest", F.col("manifest.payload_id"))
    payloads = spark.createDataFrame([(5, "small", 1.0), (6, "big", 900.0)], "id bigint, name string, weight float")
    items = L.manifest_items(manifests, payloads, spark.createDataFrame([(1, 100.0)], "id bigint, leo_payload_weight float"))
    alone = items.where("alone").collect()
    assert [(r["launch_id"], r["payload_id"], r["weight"]) for r in alone] == [(1, 6, None)]
    decided = L.attach_launch_manifests(items).collect()
    assert {(r["launch_id"], r["payload_id"], r["admitted"]) for r in decided} == {(2, 5, True), (2, 6, False)}
