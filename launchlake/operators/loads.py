"""Loads: feed records validated, deduplicated and turned into table rows.

Each load returns the settled records (every record with its ``reason``;
null means accepted) and the new rows of the stored tables. A record is
all or nothing: validation decides first, then first wins on the natural
key, and only then are the record's rows derived. Ids are ``ord`` shifted
above the table's high-water mark, so they are unique, increase with arrival
and need no global ordering.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlake.functions.columns import (
    LANDING_TYPES,
    STATUSES,
    cut,
    first_failure,
    parse_iso,
    round_even,
    too_long,
    ts_literal,
    unparseable,
)
from launchlake.functions.keys import OrdRange, first_wins, with_ids
from launchlake.operators import normalize as N
from launchlake.sources.store import Work


@dataclass
class Loaded:
    """Outcome of one load: settled records, new rows and high-water marks."""

    settled: DataFrame  # ord, reason (null when accepted), and the record's columns
    rows: dict[str, DataFrame] = field(default_factory=dict)
    high_water: dict[str, int] = field(default_factory=dict)

    def outcomes(self) -> DataFrame:
        return self.settled.select("ord", "reason")


def _required(cols: list[str]) -> list[tuple[str, Column]]:
    return [(f"required:{c}", F.col(c).isNull()) for c in cols]


def _lengths(limits: dict[str, int]) -> list[tuple[str, Column]]:
    return [(f"length:{c}", too_long(c, n)) for c, n in limits.items()]


def _enum(c: str, domain: tuple[str, ...]) -> tuple[str, Column]:
    return (f"enum:{c}", ~F.col(c).isin(*domain))


# --- rockets -----------------------------------------------------------------


def load_rockets(feed: DataFrame, stored: DataFrame, high_water: int, rng: OrdRange, work: Work) -> Loaded:
    staged = N.staged_rockets(feed)
    checks = (
        _required(["name", "full_name", "active", "company", "country", "weight"])
        + [("required:leo_payload_weight", F.col("leo_payload_weight").isNull())]
        + _lengths({"name": 20, "full_name": 50, "company": 100, "country": 50})
    )
    staged = staged.withColumn("reason", first_failure(checks)).withColumn("key", cut("name", 20))
    settled = first_wins(
        work.materialize(staged, "rockets"), "key", stored.select(F.col("name").alias("key")), "duplicate:name", work
    )
    rows = with_ids(settled.where(F.col("reason").isNull()), rng.offset(high_water)).select(
        "id",
        F.col("key").alias("name"),
        cut("full_name", 50).alias("full_name"),
        "active",
        cut("company", 100).alias("company"),
        cut("country", 50).alias("country"),
        F.col("weight").cast("float").alias("weight"),
        F.col("leo_payload_weight").cast("float").alias("leo_payload_weight"),
        F.col("mars_payload_weight").cast("float").alias("mars_payload_weight"),
        "ord",
    )
    return Loaded(settled, {"rockets": rows}, {"rockets": rng.next_high_water(high_water)})


# --- cores -------------------------------------------------------------------


def load_cores(feed: DataFrame, stored: DataFrame, high_water: int, rng: OrdRange, work: Work) -> Loaded:
    staged = feed.select(
        "ord",
        F.col("core_serial").alias("serial_id"),
        N.recode_status(F.col("status")).alias("status"),
        parse_iso("original_launch").alias("original_launch"),
        "reuse_count",
        F.col("original_launch").alias("original_launch_text"),
    )
    checks = (
        _required(["serial_id", "status", "reuse_count"])
        + _lengths({"serial_id": 10})
        + [_enum("status", STATUSES), ("invalid:original_launch", unparseable("original_launch_text"))]
    )
    staged = staged.withColumn("reason", first_failure(checks)).withColumn("key", cut("serial_id", 10))
    settled = first_wins(staged, "key", stored.select(F.col("serial_id").alias("key")), "duplicate:serial_id", work)
    rows = with_ids(settled.where(F.col("reason").isNull()), rng.offset(high_water)).select(
        "id", F.col("key").alias("serial_id"), "status", "original_launch", "reuse_count", "ord"
    )
    return Loaded(settled, {"cores": rows}, {"cores": rng.next_high_water(high_water)})


# --- locations and pads ------------------------------------------------------


def _location_valid() -> Column:
    return (
        F.col("location_name").isNotNull()
        & F.col("region").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & ~too_long("location_name", 100)
        & ~too_long("region", 50)
    )


def _new_location_creators(pads: DataFrame, locations: DataFrame) -> DataFrame:
    """Per free coordinate, the lowest-ord record with valid location fields."""
    return (
        pads.where(_location_valid())
        .join(locations.select("lat", "lon"), ["lat", "lon"], "left_anti")
        .groupBy("lat", "lon")
        .agg(F.min("ord").alias("ord"))
        .select("ord", F.lit(True).alias("_creates"))
    )


def _location_rows(records: DataFrame, offset: int) -> DataFrame:
    return with_ids(records, offset).select(
        "id",
        cut("location_name", 100).alias("full_name"),
        cut("region", 50).alias("region"),
        "lat",
        "lon",
    )


def load_launch_pads(
    feed: DataFrame,
    locations: DataFrame,
    stored_pads: DataFrame,
    location_high_water: int,
    rng: OrdRange,
    work: Work,
) -> Loaded:
    """A launch pad record creates its location when the coordinate is free;
    the pad is accepted only if its own record created that location."""
    pads = N.flatten_launch_pads(feed)
    pads = pads.join(_new_location_creators(pads, locations), "ord", "left")
    checks = (
        _required(["name", "full_name", "status", "attempted_launches", "successful_launches"])
        + _lengths({"name": 20, "full_name": 50})
        + [
            _enum("status", STATUSES),
            ("check:counters", F.col("successful_launches") > F.col("attempted_launches")),
            ("invalid:location", ~_location_valid()),
            ("location:taken", F.col("_creates").isNull()),
        ]
    )
    staged = pads.withColumn("reason", first_failure(checks)).withColumn("key", cut("name", 20))
    settled = first_wins(
        work.materialize(staged, "launch_pads"), "key", stored_pads.select(F.col("name").alias("key")), "duplicate:name", work
    )
    offset = rng.offset(location_high_water)
    new_locations = _location_rows(settled.where(F.col("_creates")), offset)
    rows = with_ids(settled.where(F.col("reason").isNull()), offset).select(
        "id",
        F.col("key").alias("name"),
        cut("full_name", 50).alias("full_name"),
        "status",
        "attempted_launches",
        "successful_launches",
        "ord",
    )
    return Loaded(
        settled,
        {"locations": new_locations, "launch_pads": rows},
        {"locations": rng.next_high_water(location_high_water)},
    )


def greedy_two_keys(candidates: DataFrame, key1: str, key2: str, work: Work) -> DataFrame:
    """Records accepted in ``ord`` order when neither key is claimed yet.

    Equivalent to visiting the records one by one and accepting a record
    whose two keys no accepted record holds, computed in rounds: a record
    that is the lowest remaining ``ord`` for both of its keys is accepted,
    and remaining records sharing a key with it are dropped. Every round
    accepts at least the lowest remaining record; conflicts chain rarely, so
    few rounds run. Returns the accepted ``ord`` values.
    """
    remaining = work.materialize(candidates.select("ord", key1, key2), "pending")
    accepted: list[DataFrame] = []
    while not remaining.isEmpty():
        low1 = remaining.groupBy(key1).agg(F.min("ord").alias("ord"))
        low2 = remaining.groupBy(key2).agg(F.min("ord").alias("ord"))
        won = work.materialize(
            remaining.join(low1.select("ord"), "ord", "left_semi").join(low2.select("ord"), "ord", "left_semi"),
            "won",
        )
        accepted.append(won.select("ord"))
        remaining = work.materialize(
            remaining.join(won.select(key1), key1, "left_anti").join(won.select(key2), key2, "left_anti"),
            "pending",
        )
    if not accepted:
        return candidates.select("ord").where(F.lit(False))
    out = accepted[0]
    for df in accepted[1:]:
        out = out.unionByName(df)
    return out


def load_landing_pads(
    feed: DataFrame,
    locations: DataFrame,
    stored_pads: DataFrame,
    location_high_water: int,
    rng: OrdRange,
    work: Work,
) -> Loaded:
    """A landing pad reuses the location at its coordinate or creates it; each
    location holds one landing pad and names stay unique. A location that a
    later record creates does not exist yet for a pad."""
    pads = N.flatten_landing_pads(feed)
    creators = _new_location_creators(pads, locations)
    offset = rng.offset(location_high_water)
    with_creators = work.materialize(pads.join(creators, "ord", "left"), "landpads")
    new_locations = _location_rows(with_creators.where(F.col("_creates")), offset)
    all_locations = locations.select("id", "lat", "lon", F.lit(None).cast("bigint").alias("since")).unionByName(
        new_locations.select("id", "lat", "lon", (F.col("id") - offset).alias("since"))
    )
    exists = F.col("since").isNull() | (F.col("since") <= F.col("ord"))
    located = (
        with_creators.join(all_locations.withColumnRenamed("id", "location_id"), ["lat", "lon"], "left")
        .withColumn("location_id", F.when(exists, F.col("location_id")))
        .drop("since")
    )
    checks = (
        _required(["name", "full_name", "status", "landing_type", "attempted_landings", "successful_landings"])
        + _lengths({"name": 20, "full_name": 50})
        + [
            _enum("status", STATUSES),
            _enum("landing_type", LANDING_TYPES),
            ("check:counters", F.col("successful_landings") > F.col("attempted_landings")),
            ("location:missing", F.col("location_id").isNull()),
        ]
    )
    staged = located.withColumn("reason", first_failure(checks)).withColumn("key", cut("name", 20))
    taken_location = stored_pads.select(F.col("id").alias("location_id"), F.lit("location:taken").alias("_t1"))
    taken_name = stored_pads.select(F.col("name").alias("key"), F.lit("duplicate:name").alias("_t2"))
    staged = (
        staged.join(taken_location, "location_id", "left")
        .join(taken_name, "key", "left")
        .withColumn("reason", F.coalesce("reason", "_t1", "_t2"))
        .drop("_t1", "_t2")
    )
    staged = work.materialize(staged, "landpads_checked")
    won = greedy_two_keys(staged.where(F.col("reason").isNull()), "location_id", "key", work)
    settled = work.materialize(
        staged.join(won.select("ord", F.lit(True).alias("_won")), "ord", "left")
        .withColumn(
            "reason",
            F.coalesce("reason", F.when(F.col("_won").isNull(), F.lit("conflict:location_or_name"))),
        )
        .drop("_won"),
        "landing_pads",
    )
    rows = settled.where(F.col("reason").isNull()).select(
        F.col("location_id").alias("id"),
        F.col("key").alias("name"),
        cut("full_name", 50).alias("full_name"),
        "status",
        "landing_type",
        "attempted_landings",
        "successful_landings",
        "ord",
    )
    return Loaded(
        settled,
        {"locations": new_locations, "landing_pads": rows},
        {"locations": rng.next_high_water(location_high_water)},
    )


# --- payloads and customers --------------------------------------------------


def _cut_customers() -> Column:
    return F.transform("customers", lambda c: cut(c, 50))


def settle_payloads(
    feed: DataFrame, stored_payloads: DataFrame, marks: dict[str, int], rng: OrdRange, work: Work
) -> Loaded:
    """Validation, first wins and ids of payload records. ``rows`` holds the
    accepted records and their (id, name, weight), which missions and manifests need; the
    customers and links follow in :func:`link_customers`."""
    staged = N.normalize_payloads(feed)
    cut_names = _cut_customers()
    checks = (
        _required(["name", "type", "manufacturer"])
        + _lengths({"name": 50, "type": 50, "manufacturer": 100, "nationality": 50})
        + [
            ("required:customers", F.col("customers").isNull() | (F.size("customers") == 0)),
            ("required:customer", F.exists("customers", lambda c: c.isNull())),
            ("length:customer", F.exists("customers", lambda c: too_long(c, 50))),
            ("duplicate:customer", F.size(F.array_distinct(cut_names)) < F.size("customers")),
        ]
    )
    staged = staged.withColumn("reason", first_failure(checks)).withColumn("key", cut("name", 50)).drop("name")
    settled = first_wins(
        work.materialize(staged, "payloads"), "key", stored_payloads.select(F.col("name").alias("key")), "duplicate:name", work
    )
    accepted = with_ids(settled.where(F.col("reason").isNull()), rng.offset(marks.get("payloads", 0)))
    return Loaded(
        settled,
        {"accepted": accepted, "payload_keys": accepted.select("id", F.col("key").alias("name"), F.col("weight").cast("float"))},
        {"payloads": rng.next_high_water(marks.get("payloads", 0))},
    )


def link_customers(
    settled: Loaded, stored_customers: DataFrame, marks: dict[str, int], rng: OrdRange, work: Work
) -> Loaded:
    """Customers and payload–customer links of the accepted payloads, and the
    payload rows with their first customer."""
    accepted = settled.rows["accepted"]
    listed = accepted.select(
        F.col("id").alias("payload_id"),
        "ord",
        cut("nationality", 50).alias("nationality"),
        F.posexplode(_cut_customers()).alias("pos", "name"),
    )
    customers = upsert_customers(listed, stored_customers, marks.get("payload_customers", 0), rng)
    customers = work.materialize(customers, "customers")
    all_customers = stored_customers.select("id", "name").unionByName(customers.select("id", "name"))
    links = work.materialize(
        listed.join(all_customers.select(F.col("id").alias("customer_id"), "name"), "name").select(
            "payload_id", "customer_id", "pos"
        ),
        "links",
    )
    first_customer = links.where(F.col("pos") == 0).select(
        F.col("payload_id").alias("id"), F.col("customer_id").alias("some_customer_id")
    )
    rows = accepted.join(first_customer, "id").select(
        "id",
        F.col("key").alias("name"),
        cut("type", 50).alias("type"),
        F.col("weight").cast("float").alias("weight"),
        cut("manufacturer", 100).alias("manufacturer"),
        "some_customer_id",
        F.lit(None).cast("bigint").alias("mission_id"),
        F.lit(None).cast("bigint").alias("launch_id"),
        "ord",
    )
    return Loaded(
        settled.settled,
        {
            "payloads": rows,
            "payload_customers": customers,
            "payload_belonging": links.select("payload_id", "customer_id"),
        },
        {
            **settled.high_water,
            "payload_customers": rng.next_element_high_water(marks.get("payload_customers", 0)),
        },
    )


def load_payloads(
    feed: DataFrame,
    stored_payloads: DataFrame,
    stored_customers: DataFrame,
    marks: dict[str, int],
    rng: OrdRange,
    work: Work,
) -> Loaded:
    """Payloads with their customers and links, all or nothing per record."""
    return link_customers(settle_payloads(feed, stored_payloads, marks, rng, work), stored_customers, marks, rng, work)


def upsert_customers(listed: DataFrame, stored: DataFrame, high_water: int, rng: OrdRange) -> DataFrame:
    """Customers not stored yet, each with the nationality of the earliest
    accepted payload listing it; ids increase with first appearance."""
    first_seen = F.struct("ord", "pos")
    firsts = (
        listed.join(stored.select("name"), "name", "left_anti")
        .groupBy("name")
        .agg(F.min(first_seen).alias("first"), F.min_by("nationality", first_seen).alias("nationality"))
    )
    return firsts.select(
        rng.element_id(high_water, F.col("first.ord"), F.col("first.pos")).cast("bigint").alias("id"),
        "name",
        "nationality",
    )


# --- missions ----------------------------------------------------------------


def load_missions(
    feed: DataFrame, payloads: DataFrame, stored: DataFrame, high_water: int, rng: OrdRange, work: Work
) -> Loaded:
    """Missions whose first listed payload is stored. All listed payloads are looked up in one go; ``accepted``
    has their ids in ``listed``, which :func:`mission_assignments` needs."""
    staged = N.staged_missions(feed)
    names = staged.select("ord", F.posexplode("payload_ids").alias("pos", "name"))
    known = names.join(payloads.select("name", F.col("id").alias("payload_id")), "name")
    listed = known.groupBy("ord").agg(
        F.max(F.when(F.col("pos") == 0, F.col("payload_id"))).alias("some_payload_id"), F.collect_set("payload_id").alias("listed")
    )
    checks = (
        _required(["name", "full_name"])
        + _lengths({"name": 20, "full_name": 100})
        + [
            ("required:payload_ids", F.col("payload_ids").isNull() | (F.size("payload_ids") == 0)),
            ("required:first_payload", F.get(F.col("payload_ids"), 0).isNull()),
        ]
    )
    # Checked before they meet their payloads' ids, records leave the names behind.
    staged = staged.withColumn("reason", first_failure(checks)).withColumn("key", cut("name", 20))
    staged = staged.drop("name", "payload_ids").join(listed, "ord", "left")
    unknown = first_failure([("unknown:first_payload", F.col("some_payload_id").isNull())])
    staged = work.materialize(staged.withColumn("reason", F.coalesce("reason", unknown)), "missions")
    settled = first_wins(staged, "key", stored.select(F.col("name").alias("key")), "duplicate:name", work)
    accepted = with_ids(settled.where(F.col("reason").isNull()), rng.offset(high_water))
    rows = accepted.select(
        "id", F.col("key").alias("name"), cut("full_name", 100).alias("full_name"), "some_payload_id", "ord"
    )
    return Loaded(settled, {"missions": rows, "accepted": accepted}, {"missions": rng.next_high_water(high_water)})


def mission_assignments(missions: DataFrame) -> DataFrame:
    """(payload id, mission id): the latest accepted mission listing the payload, which has the
    highest id. ``missions`` has id and the ids of its ``listed`` payloads."""
    listed = missions.select(F.col("id").alias("mission_id"), F.explode("listed").alias("payload_id"))
    return listed.groupBy("payload_id").agg(F.max("mission_id").alias("new_mission_id"))


def assign_payload_missions(payloads: DataFrame, assignments: DataFrame) -> DataFrame:
    return (
        payloads.join(assignments.withColumnRenamed("payload_id", "id"), "id", "left")
        .withColumn("mission_id", F.coalesce("new_mission_id", "mission_id"))
        .drop("new_mission_id")
    )


# --- launches ----------------------------------------------------------------


# What a launch record says about its launch, apart from its name.
LAUNCH_VALUES = (
    "launch_date", "launch_success", "static_fire_date", "rocket_id", "launch_pad_id", "some_core_id",
)


def stage_launches(feed: DataFrame) -> DataFrame:
    return feed.select(
        *N.launch_columns(),
        F.col("launch_date_utc"),
        F.col("static_fire_date_utc"),
        F.col("rocket.first_stage.cores").alias("cores"),
        F.col("rocket.second_stage.payloads.payload_id").alias("manifest"),
    )


def resolve_launch_cores(listed: DataFrame, cores: DataFrame, landing_pads: DataFrame) -> DataFrame:
    """Rows that hold a listed ``core`` with its stored core id and landing pad id (null when unknown) instead."""
    listed = listed.select(
        *[c for c in listed.columns if c != "core"],
        F.col("core.core_serial").alias("serial_id"),
        F.col("core.land_success").alias("land_success"),
        F.col("core.landing_vehicle").alias("landing_pad_name"),
    )
    pads = landing_pads.select(F.col("id").alias("landing_pad_id"), F.col("name").alias("landing_pad_name"))
    return listed.join(F.broadcast(pads), "landing_pad_name", "left").join(
        cores.select(F.col("id").alias("core_id"), "serial_id"), "serial_id", "left"
    )


def launch_record_checks() -> list[tuple[str, Column]]:
    """What a launch record can fail by itself, before any name in it is looked up."""
    serials = F.col("cores.core_serial")
    return [
        ("required:full_name", F.col("full_name").isNull()),
        ("length:full_name", too_long("full_name", 100)),
        ("required:launch_date", F.col("launch_date_utc").isNull()),
        ("invalid:launch_date", F.col("launch_date").isNull()),
        ("invalid:static_fire_date", unparseable("static_fire_date_utc")),
        ("check:static_fire", F.col("static_fire_date") >= F.col("launch_date")),
        ("required:cores", F.col("cores").isNull() | (F.size("cores") == 0)),
        ("duplicate:core", F.size(F.array_distinct(serials)) < F.size(serials)),
        ("required:land_intent", F.col("land_intent").isNull()),
    ]


def launch_name_checks() -> list[tuple[str, Column]]:
    return [
        ("unknown:rocket", F.col("rocket_id").isNull()),
        ("unknown:launch_pad", F.col("launch_pad_id").isNull()),
        ("unknown:core", F.exists("flights", lambda f: f["core_id"].isNull())),
    ]


def counted_on_pads(launches: DataFrame, as_of: str) -> DataFrame:
    """Attempts and successes that launches add to their pads: a launch
    counts when it lies before ``as_of`` and its outcome is known."""
    counts = (F.col("launch_date") < ts_literal(as_of)) & F.col("launch_success").isNotNull()
    return (
        launches.where(counts)
        .groupBy("launch_pad_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("launch_success")).alias("successes"),
        )
    )


def add_pad_counts(pads: DataFrame, counted: DataFrame) -> DataFrame:
    """``counted``: launch_pad_id, attempts, successes (may be negative)."""
    return (
        pads.join(counted.withColumnRenamed("launch_pad_id", "id"), "id", "left")
        .withColumn("attempted_launches", (F.col("attempted_launches") + F.coalesce("attempts", F.lit(0))).cast("int"))
        .withColumn(
            "successful_launches", (F.col("successful_launches") + F.coalesce("successes", F.lit(0))).cast("int")
        )
        .drop("attempts", "successes")
    )


def checked_launches(
    staged: DataFrame, tables: dict[str, DataFrame], work: Work, named: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Launch records with the ids they name, the ``reason`` of the first failed
    check and the stored form of their name as ``key``; and their core flights, which the records also
    have as ids in ``flights``. Both keep the names beside the ids only if ``named``. All is written once.

    Records are checked by themselves first, so that the joins move neither their lists of cores nor
    the texts of their dates, only the first core's ``land_intent``, which holds for all cores. Rockets
    and pads, few beside launches, go to every task. Most launches have one core: their records move
    once, to meet it. Only the others have their cores looked up apart and brought back together."""
    staged = staged.withColumn("land_intent", F.get(F.col("cores"), 0)["landing_intent"])
    staged = staged.withColumn("reason", first_failure(launch_record_checks())).withColumn("key", cut("full_name", 100))
    staged = (
        staged.drop("full_name", "launch_date_utc", "static_fire_date_utc")
        .join(
            F.broadcast(tables["rockets"].select(F.col("name").alias("rocket_name"), F.col("id").alias("rocket_id"))),
            "rocket_name",
            "left",
        )
        .join(
            F.broadcast(tables["launch_pads"].select(F.col("name").alias("launch_pad_name"), F.col("id").alias("launch_pad_id"))),
            "launch_pad_name",
            "left",
        )
    )
    staged = staged if named else staged.drop("rocket_name", "launch_pad_name")
    flight = ["pos", "core_id", "land_success", "landing_pad_id", *(["serial_id", "landing_pad_name"] if named else [])]
    find = lambda listed: resolve_launch_cores(listed, tables["cores"], tables["landing_pads"])
    alone = F.coalesce(F.size("cores"), F.lit(0)) == 1
    one = find(staged.where(alone).withColumn("pos", F.lit(0)).withColumn("core", F.get("cores", F.lit(0))).drop("cores"))
    one = one.withColumn("flights", F.array(F.struct(*flight)))
    others = staged.where(~alone)
    found = find(others.select("ord", F.posexplode("cores").alias("pos", "core"))).groupBy("ord")
    others = others.join(found.agg(F.sort_array(F.collect_list(F.struct(*flight))).alias("flights")), "ord", "left")
    columns = [c for c in others.columns if c != "cores"]
    staged = one.select(*columns).unionByName(others.select(*columns))
    staged = staged.withColumn("reason", F.coalesce("reason", first_failure(launch_name_checks())))
    staged = work.materialize(staged.withColumn("some_core_id", F.get("flights", F.lit(0))["core_id"]), "launches")
    return staged, staged.select("ord", F.inline("flights"))


def _flights(launches: DataFrame) -> DataFrame:
    """Core flights of ``launches`` (``id``, ``flights``, ``land_intent``); all take the first core's landing intent."""
    flights = launches.select(F.col("id").alias("launch_id"), "land_intent", F.inline("flights"))
    return flights.select("launch_id", "core_id", "land_intent", "land_success", "landing_pad_id")


def load_launches(
    feed: DataFrame,
    tables: dict[str, DataFrame],
    high_water: int,
    rng: OrdRange,
    as_of: str,
    work: Work,
) -> Loaded:
    """Launches with their core flights; pad counters and manifests follow."""
    staged, _ = checked_launches(stage_launches(feed), tables, work)
    settled = first_wins(
        staged, "key", tables["launches"].select(F.col("full_name").alias("key")), "duplicate:full_name", work
    )
    accepted = with_ids(settled.where(F.col("reason").isNull()), rng.offset(high_water))
    launches = accepted.select("id", F.col("key").alias("full_name"), *LAUNCH_VALUES, "ord")
    manifests = accepted.select(F.col("id").alias("launch_id"), "ord", "rocket_id", "manifest")
    return Loaded(
        settled,
        {"launches": launches, "launch_cores": _flights(accepted), "manifests": manifests},
        {"launches": rng.next_high_water(high_water)},
    )


def restatements(feed: DataFrame, tables: dict[str, DataFrame], work: Work) -> Loaded:
    """New values of stored launches from later valid records of the same name, the latest one
    deciding: ``launches`` (id, values and the record's ``ord``) and their ``launch_cores``."""
    staged, _ = checked_launches(stage_launches(feed).drop("manifest"), tables, work)
    stored = tables["launches"].select("id", F.col("full_name").alias("key"), F.col("ord").alias("since"))
    later = staged.where(F.col("reason").isNull()).select("key", "ord").join(stored, "key").where("ord > since")
    latest = later.groupBy("id").agg(F.max("ord").alias("ord"))
    rows = work.materialize(staged.select("ord", *LAUNCH_VALUES, "land_intent", "flights").join(latest, "ord"), "restated")
    return Loaded(staged, {"launches": rows.drop("land_intent", "flights"), "launch_cores": _flights(rows)})


def manifest_items(manifests: DataFrame, payloads: DataFrame, rockets: DataFrame) -> DataFrame:
    """Manifest entries naming stored payloads; unknown names are skipped. An entry listed ``alone`` is always
    admitted, so only others have what decides on them: weight and the launch's rounded low-orbit capacity."""
    items = manifests.select(
        "launch_id", "ord", "rocket_id", (F.size("manifest") == 1).alias("alone"), F.posexplode("manifest").alias("pos", "name")
    )
    found = items.join(
        payloads.select("name", F.col("id").alias("payload_id"), F.col("weight").cast("double").alias("weight")),
        "name",
    ).join(
        rockets.select(F.col("id").alias("rocket_id"), round_even("leo_payload_weight").alias("capacity")),
        "rocket_id",
    )
    deciding = [F.when(~F.col("alone"), F.col(c)).alias(c) for c in ("ord", "pos", "weight", "capacity")]
    return found.select("launch_id", "payload_id", "alone", *deciding)


def attach_launch_manifests(items: DataFrame) -> DataFrame:
    """Decides every entry of manifests that list several: admitted while the rocket can carry it,
    and nothing after a launch's first refusal.

    ``load`` before an entry is the weight of distinct payloads earlier in
    the same manifest (all admitted, since the manifest stops at its first
    refusal); a null load always passes. One launch's manifest comes from
    one record, so each window partition is small.
    """
    items = items.where(~F.col("alone")).repartition("launch_id")
    by_payload = Window.partitionBy("launch_id", "payload_id")
    earlier = Window.partitionBy("launch_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("launch_id")
    decided = (
        items.withColumn(
            "contribution", F.when(F.col("pos") == F.min("pos").over(by_payload), F.col("weight")).otherwise(0.0)
        )
        .withColumn("load", F.sum("contribution").over(earlier))
        .withColumn(
            "refused",
            F.col("load").isNotNull()
            & (F.bround(F.bround(F.col("load"), 0) + F.col("weight"), 0) > F.col("capacity")),
        )
        .withColumn("first_refusal", F.min(F.when(F.col("refused"), F.col("pos"))).over(whole))
        .withColumn("admitted", F.col("first_refusal").isNull() | (F.col("pos") < F.col("first_refusal")))
    )
    return decided.select("launch_id", "ord", "payload_id", "admitted", "first_refusal")


def latest_attachment(admitted: DataFrame) -> DataFrame:
    """(payload id, launch id) of the latest launch of a load that admitted it, which has the highest id."""
    return admitted.groupBy("payload_id").agg(F.max("launch_id").alias("new_launch_id"))


def attach(payloads: DataFrame, attachments: DataFrame) -> DataFrame:
    return (
        payloads.join(attachments.withColumnRenamed("payload_id", "id"), "id", "left")
        .withColumn("launch_id", F.coalesce("new_launch_id", "launch_id"))
        .drop("new_launch_id")
    )


def launch_calls(feed: DataFrame, tables: dict[str, DataFrame], cores: int, work: Work) -> tuple[DataFrame, DataFrame]:
    """Launch records with exactly ``cores`` cores, recorded the way a
    procedure call per record would be: rocket, launch site and every core
    must name stored rows, the date and the first core's landing intent must
    be present, the static fire must precede the launch, and the cores must
    be distinct. Every core takes the first core's landing intent and keeps
    its own landing outcome and pad (null when the pad is unknown). First wins
    per name among the calls.

    Returns (settled calls, accepted core flights with names).
    """
    staged, flights = checked_launches(stage_launches(feed).where(F.size("cores") == cores), tables, work, named=True)
    settled = first_wins(staged, "key", None, "duplicate:full_name", work)
    accepted = settled.where(F.col("reason").isNull()).select(
        "ord",
        F.col("key").alias("full_name"),
        "launch_date",
        "launch_success",
        "static_fire_date",
        "rocket_name",
        "rocket_id",
        "launch_pad_name",
        "launch_pad_id",
        "land_intent",
    )
    rows = accepted.join(flights, "ord").select(
        "ord",
        "full_name",
        "launch_date",
        "launch_success",
        "static_fire_date",
        "rocket_name",
        "rocket_id",
        "launch_pad_name",
        "launch_pad_id",
        "pos",
        F.col("serial_id").alias("core_serial"),
        "core_id",
        "land_intent",
        "land_success",
        F.when(F.col("landing_pad_id").isNotNull(), F.col("landing_pad_name")).alias("landing_pad_name"),
        "landing_pad_id",
    )
    return settled, rows
