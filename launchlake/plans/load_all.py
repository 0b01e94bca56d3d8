"""Full and incremental loads of the seven feeds into stored tables.

Feeds load in dependency order: rockets, cores, launch pads, landing pads,
payloads (with customers and links), missions (with payload assignment) and
launches (with core flights, pad counters and payload manifests). Every
stored table is written once into the output store; on top of an earlier store only
new rows and the folders with changed payloads are. Intermediate results go to the job's
own work folder. Records that are not loaded land in the
``feed_rejects`` quarantine table with a reason, and ``load_report`` counts
records read and loaded per feed.
"""

from __future__ import annotations

from dataclasses import dataclass
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlake import AS_OF
from launchlake.functions.keys import ord_range
from launchlake.operators import loads as L
from launchlake.schemas import LOAD_ORDER, LOAD_REPORT_SCHEMA, REJECTS_SCHEMA, TABLE_SCHEMAS
from launchlake.sources.store import Store, Tables, Work, empty


def _select(df: DataFrame, name: str) -> DataFrame:
    cols = [c.strip().split(" ")[0] for c in TABLE_SCHEMAS[name].split(",")]
    return df.select(*cols)


def _union(stored: DataFrame, new: DataFrame, name: str) -> DataFrame:
    return _select(stored, name).unionByName(_select(new, name))


def load_all(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    out: Store,
    stored: Store | None = None,
    as_of: str = AS_OF,
    work: Work | None = None,
    include_launches: bool = True,
    unreadable: dict[str, DataFrame] | None = None,
) -> Store:
    """Load the feeds into ``out``, on top of the tables in ``stored`` (an
    empty database when None), whose files ``out`` keeps. Loading the same
    feeds again adds no rows. Feeds that are left out load nothing: landing pads need
    launch pads, missions need payloads and launches need all other feeds. ``unreadable`` has, per feed, elements that are no records
    (``ord``, ``reason``); they are quarantined and counted with the feed.
    ``include_launches=False`` loads the six feeds other than launches, leaving the
    launch feed to a later (for example streaming) load.

    Rockets, cores, pads (launch pads, then landing pads) and payloads (then
    missions) do not depend on each other, so their jobs are submitted from
    concurrent threads. Launch records are checked as soon as rockets, cores
    and pads are stored, while payloads still load; only the manifests wait
    for the payloads.
    """
    work = work or Work(spark, "load")
    tables: Tables = {n: empty(spark, s) for n, s in TABLE_SCHEMAS.items()} | (stored.tables() if stored else {})
    marks0 = dict(stored.high_water()) if stored else {}
    if stored:
        out.based_on(stored)

    def rockets() -> _Branch:
        feed = feeds["rocket_feed"]
        r = L.load_rockets(feed, tables["rockets"], marks0.get("rockets", 0), ord_range(feed), work)
        t = {"rockets": out.append("rockets", r.rows["rockets"])}
        return _Branch(t, {"rockets": r.outcomes()}, r.high_water)

    def cores() -> _Branch:
        feed = feeds["core_feed"]
        c = L.load_cores(feed, tables["cores"], marks0.get("cores", 0), ord_range(feed), work)
        t = {"cores": out.append("cores", c.rows["cores"])}
        return _Branch(t, {"cores": c.outcomes()}, c.high_water)

    def pads() -> _Branch:
        feed = feeds["launchpad_feed"]
        lp = L.load_launch_pads(
            feed, tables["locations"], tables["launch_pads"], marks0.get("locations", 0), ord_range(feed), work
        )
        locations = _union(tables["locations"], lp.rows["locations"], "locations")
        launch_pads = _union(tables["launch_pads"], lp.rows["launch_pads"], "launch_pads")
        if "landpad_feed" not in feeds:
            out.append("locations", lp.rows["locations"])
            return _Branch({"launch_pads": launch_pads}, {"launchpads": lp.outcomes()}, lp.high_water)
        feed = feeds["landpad_feed"]
        ld = L.load_landing_pads(
            feed, locations, tables["landing_pads"], lp.high_water["locations"], ord_range(feed), work
        )
        out.append("locations", lp.rows["locations"].unionByName(ld.rows["locations"]))
        t = {
            "launch_pads": work.materialize(launch_pads, "launch_pads_seed"),
            "landing_pads": out.append("landing_pads", ld.rows["landing_pads"]),
        }
        return _Branch(t, {"launchpads": lp.outcomes(), "landpads": ld.outcomes()}, ld.high_water)

    def payloads() -> _Branch:
        feed = feeds["payload_feed"]
        rng = ord_range(feed, "customers")
        settled = L.settle_payloads(feed, tables["payloads"], marks0, rng, work)
        keys = tables["payloads"].select("id", "name", "weight").unionByName(settled.rows["payload_keys"])

        def customers() -> DataFrame:
            p = L.link_customers(settled, tables["payload_customers"], marks0, rng, work)
            out.append("payload_customers", p.rows["payload_customers"])
            out.append("payload_belonging", p.rows["payload_belonging"])
            return p

        if "mission_feed" not in feeds:
            p = customers()
            none = empty(spark, "payload_id bigint, new_mission_id bigint")
            return _Branch({"new_payloads": p.rows["payloads"], "assignments": none}, {"payloads": p.outcomes()}, p.high_water)
        with ThreadPoolExecutor(max_workers=2) as side:
            # Customers and links need only the accepted payloads; missions need
            # only their names and ids, so the two proceed side by side.
            linked = side.submit(customers)
            feed = feeds["mission_feed"]
            m = L.load_missions(feed, keys, tables["missions"], marks0.get("missions", 0), ord_range(feed), work)
            written = side.submit(out.append, "missions", m.rows["missions"])
            assignments = L.mission_assignments(m.rows["accepted"])
            if stored:  # stored payloads are compared with them as well
                assignments = work.materialize(assignments, "assignments")
            p = linked.result()
            # Customers, missions and launches join the new payloads in one go, when these are written.
            new = L.assign_payload_missions(p.rows["payloads"], assignments)
            t = {"payloads": keys, "new_payloads": new, "assignments": assignments}
            written.result()
        return _Branch(t, {"payloads": p.outcomes(), "missions": m.outcomes()}, {**p.high_water, **m.high_water})

    with ThreadPoolExecutor(max_workers=4) as pool:
        starts = (("rocket_feed", rockets), ("core_feed", cores), ("launchpad_feed", pads))
        lookups = [pool.submit(f) for feed, f in starts if feed in feeds]
        payload_branch = pool.submit(payloads) if "payload_feed" in feeds else None
        branches = [f.result() for f in lookups]
        current: Tables = {"launches": tables["launches"]}
        for b in branches:
            current.update(b.tables)
        include_launches = include_launches and "launch_feed" in feeds
        if include_launches:
            checked = check_launches(feeds["launch_feed"], current, marks0.get("launches", 0), as_of, work)
        branches += [payload_branch.result()] if payload_branch else []
    outcomes: dict[str, DataFrame] = {}
    marks = dict(marks0)
    for b in branches:
        current.update(b.tables)
        outcomes.update(b.outcomes)
        marks.update(b.high_water)

    attachments = empty(spark, "payload_id bigint, new_launch_id bigint")
    launch_pads, writes = current.get("launch_pads"), []
    if include_launches:
        step = attach_manifests(checked, current, work)
        outcomes["launches"] = step.outcomes
        marks["launches"] = step.high_water
        attachments = work.materialize(step.attachments, "attachments") if stored else step.attachments
        launch_pads = L.add_pad_counts(launch_pads, step.counted)
        writes += [("launches", step.launches), ("launch_cores", step.launch_cores)]
    elif not stored and len(feeds) >= len(LOAD_ORDER) - 1:
        writes += [(n, tables[n]) for n in ("launches", "launch_cores")]

    def payloads_with_launches() -> None:
        update = lambda rows: L.attach(L.assign_payload_missions(rows, current["assignments"]), attachments)
        if stored:
            moved = current["assignments"].select("payload_id").unionByName(attachments.select("payload_id"))
            out.revise("payloads", moved.withColumnRenamed("payload_id", "id"), update)
        out.append("payloads", L.attach(current["new_payloads"], attachments))

    settled = reduce(
        DataFrame.unionByName,
        [outcomes[name].select(F.lit(name).alias("feed"), "ord", "reason") for _, name in LOAD_ORDER if name in outcomes]
        + [rows.select(F.lit(dict(LOAD_ORDER)[feed]).alias("feed"), "ord", "reason") for feed, rows in (unreadable or {}).items()],
    )
    report = settled.groupBy("feed").agg(
        F.count("*").alias("total"), F.count_if(F.col("reason").isNull()).alias("loaded")
    )
    tasks = [lambda n=n, df=df: out.append(n, df) for n, df in writes]
    tasks += [payloads_with_launches] * ("payload_feed" in feeds) + [lambda: out.write("launch_pads", launch_pads)] * ("launchpad_feed" in feeds)
    tasks.append(lambda: out.write("feed_rejects", settled.where(F.col("reason").isNotNull()), REJECTS_SCHEMA))
    tasks.append(lambda: out.write("load_report", report, LOAD_REPORT_SCHEMA))
    concurrently(tasks)
    out.write_high_water(marks)
    return out.commit()


@dataclass
class _Branch:
    tables: Tables
    outcomes: dict[str, DataFrame]
    high_water: dict[str, int]


def concurrently(tasks: list) -> list:
    """Run independent Spark jobs from concurrent driver threads; the cluster
    schedules their tasks side by side instead of one job after another."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


@dataclass
class LaunchStep:
    """What one batch of launch records adds: launches, core flights, pad
    counter increments, payload attachments, outcomes and the new high water."""

    launches: DataFrame
    launch_cores: DataFrame
    counted: DataFrame
    attachments: DataFrame
    outcomes: DataFrame
    high_water: int


def launch_step(feed: DataFrame, tables: Tables, high_water: int, as_of: str, work: Work) -> LaunchStep:
    """Load a batch of launch records against ``tables`` (rockets, cores,
    launch_pads, landing_pads, launches and payloads as stored so far): the
    accepted launches with their core flights, the attempts and successes they
    add to their pads, and their manifests attached within capacity. A launch
    whose manifest met a refusal stays stored but is not counted as loaded."""
    return attach_manifests(check_launches(feed, tables, high_water, as_of, work), tables, work)


def check_launches(feed: DataFrame, tables: Tables, high_water: int, as_of: str, work: Work) -> L.Loaded:
    """Validation, first wins and ids of launch records; needs rockets, cores,
    launch pads, landing pads and stored launches but not payloads."""
    la = L.load_launches(feed, tables, high_water, ord_range(feed), as_of, work)
    la.rows["counted"] = L.counted_on_pads(la.rows["launches"], as_of)
    return la


def attach_manifests(la: L.Loaded, tables: Tables, work: Work) -> LaunchStep:
    """Manifests of the checked launches attached within capacity."""
    launches = la.rows["launches"]
    # Written once looked up, so that entries listed alone, which are most, need not move again.
    items = work.materialize(L.manifest_items(la.rows["manifests"], tables["payloads"], tables["rockets"]), "entries")
    decided = work.materialize(L.attach_launch_manifests(items), "manifests")
    admitted = [rows.select("payload_id", "launch_id") for rows in (items.where("alone"), decided.where("admitted"))]
    # Few, and written so that Spark knows it and sends them to the records rather than moving these.
    refused = work.materialize(decided.where(F.col("first_refusal").isNotNull()).select("ord").distinct(), "refused")
    outcomes = (
        la.outcomes()
        .join(refused.withColumn("_refused", F.lit(True)), "ord", "left")
        .select("ord", F.coalesce("reason", F.when(F.col("_refused"), F.lit("manifest:refused"))).alias("reason"))
    )
    return LaunchStep(
        launches=launches,
        launch_cores=la.rows["launch_cores"],
        counted=la.rows["counted"],
        attachments=L.latest_attachment(admitted[0].unionByName(admitted[1])),
        outcomes=outcomes,
        high_water=la.high_water["launches"],
    )


def feed_rejects(store: Store) -> DataFrame:
    return store.read("feed_rejects", REJECTS_SCHEMA)


def load_report(store: Store) -> DataFrame:
    return store.read("load_report", LOAD_REPORT_SCHEMA)
