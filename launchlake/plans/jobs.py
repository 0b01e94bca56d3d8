"""Jobs: one function per query, each taking ``(spark, feeds_dir)``.

``feeds_dir`` is a folder holding the feed tables as ``<feed>.parquet``.
Report jobs run over the tables that a full load of those feeds stores; the
load runs once per Spark application and feeds folder, and its tables are
written under ``spark.checkpoint.dir`` and reused by the later jobs.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlake import AS_OF
from launchlake.operators import audits as A
from launchlake.operators import capacity as C
from launchlake.operators import changes as Ch
from launchlake.operators import customers as Cu
from launchlake.operators import loads as Lo
from launchlake.operators import normalize as N
from launchlake.operators import reports as R
from launchlake.operators import summaries as S
from launchlake.plans import load_all as LA
from launchlake.plans import updates as U
from launchlake.schemas import LOAD_ORDER
from launchlake.sources.feeds import feed_versions, read_feed, read_feeds, read_json_feed
from launchlake.functions.columns import within_dates
from launchlake.functions.keys import ord_range
from launchlake.sources.store import Store, Tables, Work, new_work_dir

ALL_FEEDS = tuple(feed for feed, _ in LOAD_ORDER)

_loaded: dict[tuple, Store] = {}
_lock = threading.Lock()


def loaded_store(spark: SparkSession, feeds_dir: str, as_of: str = AS_OF, feeds: tuple[str, ...] = ALL_FEEDS) -> Store:
    """The store of a load of ``feeds_dir``, loaded once per application and state of its files.
    Jobs over few tables name the ``feeds`` they need; no others are read."""
    key = (spark.sparkContext.applicationId, as_of, feeds, feed_versions(spark, feeds_dir, feeds))
    with _lock:
        if key not in _loaded:
            store = Store(spark, new_work_dir(spark, "store"))
            _loaded[key] = LA.load_all(spark, read_feeds(spark, feeds_dir, feeds), store, as_of=as_of)
        return _loaded[key]


def loaded_tables(spark: SparkSession, feeds_dir: str, *feeds: str) -> Tables:
    return loaded_store(spark, feeds_dir, feeds=feeds or ALL_FEEDS).tables()


# --- normalization -----------------------------------------------------------


def flatten_rockets(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rocket feed records as rocket columns, mass lifted out of its struct."""
    return N.flatten_rockets(read_feed(spark, feeds_dir, "rocket_feed"))


def rocket_capacities(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Low-orbit and Mars capacity of every rocket record."""
    return N.rocket_capacities(read_feed(spark, feeds_dir, "rocket_feed"))


def normalize_cores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Core records with recoded statuses and parsed first-launch dates."""
    return N.normalize_cores(read_feed(spark, feeds_dir, "core_feed"))


def flatten_launch_pads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launch pad records as pad and location columns."""
    return N.flatten_launch_pads(read_feed(spark, feeds_dir, "launchpad_feed"))


def flatten_landing_pads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Landing pad records as pad and location columns, landing type case-swapped."""
    return N.flatten_landing_pads(read_feed(spark, feeds_dir, "landpad_feed"))


def normalize_payloads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payload records with renamed fields and a missing mass as 0."""
    return N.normalize_payloads(read_feed(spark, feeds_dir, "payload_feed"))


def explode_mission_payloads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One row per payload listed by each mission record."""
    return N.explode_mission_payloads(read_feed(spark, feeds_dir, "mission_feed"))


def flatten_launches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launch headers with parsed dates and a three-valued outcome."""
    return N.flatten_launches(read_feed(spark, feeds_dir, "launch_feed"))


def explode_launch_cores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One row per first-stage core of each launch record."""
    return N.explode_launch_cores(read_feed(spark, feeds_dir, "launch_feed"))


def explode_launch_payloads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One row per manifest entry of each launch record."""
    return N.explode_launch_payloads(read_feed(spark, feeds_dir, "launch_feed"))


# --- audits ------------------------------------------------------------------


def _staged(spark: SparkSession, feeds_dir: str) -> A.Staged:
    return A.Staged(read_feeds(spark, feeds_dir))


def audit_required(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Staged rows with null required columns."""
    return A.audit_required(_staged(spark, feeds_dir))


def audit_lengths(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Staged text values over their column's limit."""
    return A.audit_lengths(_staged(spark, feeds_dir))


def audit_enums(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Staged statuses and landing types outside their domains."""
    return A.audit_enums(_staged(spark, feeds_dir))


def audit_unique_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Natural key values held by more than one staged row."""
    return A.audit_unique_keys(_staged(spark, feeds_dir))


def audit_foreign_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Staged references that no staged parent provides."""
    return A.audit_foreign_keys(_staged(spark, feeds_dir))


def audit_mandatory_children(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Missions, launches and payloads without their first child."""
    return A.audit_mandatory_children(_staged(spark, feeds_dir))


def audit_pad_counters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Staged pads with more successes than attempts."""
    return A.audit_pad_counters(_staged(spark, feeds_dir))


def audit_launch_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Staged launches whose static fire is not before the launch."""
    return A.audit_launch_dates(_staged(spark, feeds_dir))


def audit_all(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Writes the detailed violations of every audit, then summarizes them."""
    work = Work(spark, "audit")
    detail = work.materialize(A.all_violations(_staged(spark, feeds_dir)), "violations")
    return A.summarize(detail)


# --- loads -------------------------------------------------------------------


def load_all(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Records read and loaded per feed by a full load."""
    return LA.load_report(loaded_store(spark, feeds_dir))


def feed_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every record the full load did not load, with its reason."""
    return LA.feed_rejects(loaded_store(spark, feeds_dir))


# --- reports -----------------------------------------------------------------


def rocket_launch_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Outcome counts per rocket over launches with a known outcome."""
    return R.rocket_launch_stats(loaded_tables(spark, feeds_dir))


def rocket_launch_outcomes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Outcome counts per rocket, unknown outcomes included."""
    return R.rocket_launch_outcomes(loaded_tables(spark, feeds_dir))


def launch_pads_with_location(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored launch pads with their locations."""
    return R.launch_pads_with_location(loaded_tables(spark, feeds_dir))


def landing_pads_with_location(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored landing pads with their locations."""
    return R.landing_pads_with_location(loaded_tables(spark, feeds_dir))


def orphan_locations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored locations that no pad uses."""
    return R.orphan_locations(loaded_tables(spark, feeds_dir))


def payload_manufacturer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each payload's manufacturer, once per linked customer."""
    return R.payload_manufacturer(loaded_tables(spark, feeds_dir))


def manufacturer_payload_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payload-customer links per manufacturer."""
    return R.manufacturer_payload_counts(loaded_tables(spark, feeds_dir))


def top_manufacturers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Manufacturers with the most payload-customer links, ties included."""
    return R.top_manufacturers(loaded_tables(spark, feeds_dir))


def manufacturer_distinct_payloads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored payloads per manufacturer."""
    return R.manufacturer_distinct_payloads(loaded_tables(spark, feeds_dir))


def approx_manufacturer_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct customers per manufacturer."""
    return R.approx_manufacturer_customers(loaded_tables(spark, feeds_dir))


def mission_payloads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payloads of every mission full name."""
    return R.mission_payloads(loaded_tables(spark, feeds_dir))


def mission_launches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launches carrying each mission's payloads."""
    return R.mission_launches(loaded_tables(spark, feeds_dir))


def mission_manufacturers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct manufacturers per mission full name."""
    return R.mission_manufacturers(loaded_tables(spark, feeds_dir))


def approx_mission_manufacturers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct manufacturers per mission full name."""
    return R.approx_mission_manufacturers(loaded_tables(spark, feeds_dir))


def mission_delivered_payloads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payloads per mission that flew on a successful launch."""
    return R.mission_delivered_payloads(loaded_tables(spark, feeds_dir))


def launch_payload_mass(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total payload weight per launch carrying anything."""
    return R.launch_payload_mass(loaded_tables(spark, feeds_dir))


def launch_capacity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rounded low-orbit capacity of each launch's rocket."""
    return R.launch_capacity(loaded_tables(spark, feeds_dir))


def recent_launches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launches later than sixty days before as_of, planned ones included."""
    return R.recent_launches(loaded_tables(spark, feeds_dir), AS_OF)


def latest_launches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten latest launches before as_of."""
    return R.latest_launches(loaded_tables(spark, feeds_dir), AS_OF)


def upcoming_launches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten nearest launches at or after as_of."""
    return R.upcoming_launches(loaded_tables(spark, feeds_dir), AS_OF)


def landed_core_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cores that landed, per launch."""
    return R.landed_core_count(loaded_tables(spark, feeds_dir))


def max_core_reuse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The largest stored reuse count."""
    return R.max_core_reuse(loaded_tables(spark, feeds_dir))


def most_successful_pads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The landing and launch pads with the most successes."""
    return R.most_successful_pads(loaded_tables(spark, feeds_dir))


def core_flights(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every core's flights in date order."""
    return R.core_flights(loaded_tables(spark, feeds_dir))


def core_flight_numbers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every core flight numbered, later flights marked as reuse."""
    return R.core_flight_numbers(loaded_tables(spark, feeds_dir))


def launch_overview(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One summary row per stored launch."""
    return R.launch_overview(loaded_tables(spark, feeds_dir))


def pad_counter_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launch pad counters against the feed and the launches that count."""
    return R.pad_counter_reconciliation(
        loaded_tables(spark, feeds_dir), read_feed(spark, feeds_dir, "launchpad_feed"), AS_OF
    )


def landing_pad_counters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Landing pad counters beside the landings recounted from core flights."""
    return R.landing_pad_counters(loaded_tables(spark, feeds_dir))


def core_reuse_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored reuse counts against the reuse the flights imply."""
    return R.core_reuse_reconciliation(loaded_tables(spark, feeds_dir))


# --- loads, one table at a time ----------------------------------------------


def _feed_counts_of(t: Tables, feed: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Stored rows of ``table`` with the given columns of the feed record
    that created them (joined on the record's ``ord``)."""
    return t[table].drop(*cols).join(feed.select("ord", *cols), "ord", "left")


def load_rockets(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored rockets."""
    return loaded_tables(spark, feeds_dir, "rocket_feed")["rockets"].select(
        "id", "name", "full_name", "active", "company", "country", "weight", "leo_payload_weight", "mars_payload_weight"
    )


def load_cores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored cores."""
    return loaded_tables(spark, feeds_dir, "core_feed")["cores"].select("id", "serial_id", "status", "original_launch", "reuse_count")


def load_launch_pads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launch pads as their own load stores them: the counters of the feed,
    before launches are counted on them."""
    t = loaded_tables(spark, feeds_dir, "launchpad_feed")
    return t["launch_pads"].join(t["locations"].select("id", "lat", "lon"), "id").select(
        "id", "name", "full_name", "status", "attempted_launches", "successful_launches", "lat", "lon"
    )


def load_landing_pads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored landing pads with their coordinates."""
    t = loaded_tables(spark, feeds_dir, "launchpad_feed", "landpad_feed")
    return t["landing_pads"].join(t["locations"].select("id", "lat", "lon"), "id").select(
        "id", "name", "full_name", "status", "landing_type", "attempted_landings", "successful_landings", "lat", "lon"
    )


def load_payloads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payloads as their own load stores them, before missions and launches
    are assigned."""
    t = loaded_tables(spark, feeds_dir, "payload_feed")
    firsts = t["payload_customers"].select(F.col("id").alias("some_customer_id"), F.col("name").alias("first_customer"))
    return t["payloads"].join(firsts, "some_customer_id").select(
        "id",
        "name",
        "type",
        "weight",
        "manufacturer",
        "first_customer",
        F.lit(None).cast("bigint").alias("mission_id"),
        F.lit(None).cast("bigint").alias("launch_id"),
    )


def upsert_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored customers with the earliest accepted nationality."""
    return loaded_tables(spark, feeds_dir, "payload_feed")["payload_customers"].select("id", "name", "nationality")


def link_payload_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payload-customer links by name."""
    t = loaded_tables(spark, feeds_dir, "payload_feed")
    return (
        t["payload_belonging"]
        .join(t["payloads"].select(F.col("id").alias("payload_id"), F.col("name").alias("payload_name")), "payload_id")
        .join(
            t["payload_customers"].select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name")),
            "customer_id",
        )
        .select("payload_name", "customer_name")
    )


def load_missions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored missions with their first listed payload."""
    t = loaded_tables(spark, feeds_dir, "payload_feed", "mission_feed")
    return t["missions"].join(
        t["payloads"].select(F.col("id").alias("some_payload_id"), F.col("name").alias("first_payload")),
        "some_payload_id",
    ).select("id", "name", "full_name", "first_payload")


def assign_payload_missions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each stored payload's mission, the latest listing one winning."""
    t = loaded_tables(spark, feeds_dir, "payload_feed", "mission_feed")
    return (
        t["payloads"]
        .select(F.col("name").alias("payload_name"), F.col("mission_id").alias("id"))
        .join(t["missions"].select("id", F.col("name").alias("mission_name")), "id", "left")
        .select("payload_name", "mission_name")
    )


def _launch_names(t: Tables) -> DataFrame:
    return (
        t["launches"]
        .join(t["rockets"].select(F.col("id").alias("rocket_id"), F.col("name").alias("rocket_name")), "rocket_id")
        .join(
            t["launch_pads"].select(F.col("id").alias("launch_pad_id"), F.col("name").alias("launch_pad_name")),
            "launch_pad_id",
        )
        .join(t["cores"].select(F.col("id").alias("some_core_id"), F.col("serial_id").alias("first_core")), "some_core_id")
    )


def launch_rows(t: Tables) -> DataFrame:
    """Stored launches with rocket, pad and first core by name."""
    return _launch_names(t).select(
        "id", "full_name", "launch_date", "launch_success", "static_fire_date", "rocket_name", "launch_pad_name", "first_core"
    )


def load_launches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored launches with rocket, pad and first core by name."""
    return launch_rows(loaded_tables(spark, feeds_dir))


def incremental_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The feeds delivered again on top of their own full load: the report of
    the second load, which must accept nothing it already stored."""
    first = loaded_store(spark, feeds_dir)
    second = Store(spark, new_work_dir(spark, "incremental-store"))
    LA.load_all(spark, read_feeds(spark, feeds_dir), second, stored=first, as_of=AS_OF)
    return LA.load_report(second)


def load_landed_json(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loads the feeds from landed JSON arrays, the files of each feed being in a folder of its name,
    and returns the load report. Elements that are no records are quarantined and counted."""
    landed = dict(zip(ALL_FEEDS, LA.concurrently([lambda n=n: read_json_feed(spark, f"{landing_dir}/{n}", n) for n in ALL_FEEDS])))
    feeds = {n: df.where(F.col("_corrupt").isNull()).drop("_corrupt") for n, df in landed.items()}
    unreadable = {n: df.where(F.col("_corrupt").isNotNull()).select("ord", F.lit("unreadable").alias("reason")) for n, df in landed.items()}
    return LA.load_report(LA.load_all(spark, feeds, Store(spark, new_work_dir(spark, "json-store")), unreadable=unreadable))


def attach_launch_manifests(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payloads attached by the accepted launches' manifests."""
    return C.payload_launches(loaded_tables(spark, feeds_dir)).where(F.col("launch_name").isNotNull())


def assign_surrogate_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launch ids beside names and arrival order."""
    return loaded_tables(spark, feeds_dir)["launches"].select("full_name", "ord", "id")


def resolve_natural_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored ids of each launch record's rocket, pad and first core."""
    t = loaded_tables(spark, feeds_dir)
    feed = read_feed(spark, feeds_dir, "launch_feed").select(
        "ord",
        F.col("rocket.rocket_id").alias("rocket_name"),
        F.col("launch_site.site_id").alias("launch_pad_name"),
        F.get(F.col("rocket.first_stage.cores"), 0)["core_serial"].alias("serial_id"),
    )
    return (
        feed.join(t["rockets"].select(F.col("name").alias("rocket_name"), F.col("id").alias("rocket_id")), "rocket_name", "left")
        .join(
            t["launch_pads"].select(F.col("name").alias("launch_pad_name"), F.col("id").alias("launch_pad_id")),
            "launch_pad_name",
            "left",
        )
        .join(t["cores"].select("serial_id", F.col("id").alias("core_id")), "serial_id", "left")
        .select("ord", "rocket_id", "launch_pad_id", "core_id")
    )


def resolve_location(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The stored location of each landing pad record's coordinate."""
    t = loaded_tables(spark, feeds_dir, "launchpad_feed", "landpad_feed")
    pads = N.flatten_landing_pads(read_feed(spark, feeds_dir, "landpad_feed")).select("ord", "lat", "lon")
    return pads.join(t["locations"].select(F.col("id").alias("location_id"), "lat", "lon"), ["lat", "lon"], "left").select(
        "ord", "location_id"
    )


def _record_calls(spark: SparkSession, feeds_dir: str, cores: int) -> DataFrame:
    """Launch records with ``cores`` cores applied as procedure calls to the
    rockets, pads and cores of the loaded store. The calls get a store of
    their own: their launches and core flights, and launch-pad counters
    starting from the pads' feed counters plus the calls that count."""
    t = loaded_tables(spark, feeds_dir)
    work = Work(spark, "calls")
    feed = read_feed(spark, feeds_dir, "launch_feed")
    _, rows = Lo.launch_calls(feed, t, cores, work)
    rows = work.materialize(rows, "accepted_calls")
    offset = ord_range(feed).offset(0)
    launch_id = (F.lit(offset) + F.col("ord")).cast("bigint")
    launches = rows.where(F.col("pos") == 0).select(
        launch_id.alias("id"),
        "full_name",
        "launch_date",
        "launch_success",
        "static_fire_date",
        "rocket_id",
        "launch_pad_id",
        F.col("core_id").alias("some_core_id"),
        "ord",
    )
    launch_cores = rows.select(
        launch_id.alias("launch_id"), "core_id", "land_intent", "land_success", "landing_pad_id"
    )
    feed_pads = _feed_counts_of(
        t, read_feed(spark, feeds_dir, "launchpad_feed"), "launch_pads", ["attempted_launches", "successful_launches"]
    )
    out = Store(spark, new_work_dir(spark, "calls-store"))
    LA.concurrently(
        [
            lambda: out.write("launches", launches),
            lambda: out.write("launch_cores", launch_cores),
            lambda: out.write("launch_pads", Lo.add_pad_counts(feed_pads, Lo.counted_on_pads(launches, AS_OF))),
        ]
    )
    return rows


def insert_single_core_launches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launch records with one core recorded as calls."""
    return _record_calls(spark, feeds_dir, 1).select(
        "full_name", "launch_date", "launch_success", "static_fire_date", "rocket_name", "launch_pad_name",
        "core_serial", "land_intent", "land_success", "landing_pad_name",
    )


def insert_triple_core_launches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launch records with three cores recorded as calls, one row per core."""
    return _record_calls(spark, feeds_dir, 3).select(
        "full_name", "launch_date", "launch_success", "rocket_name", "launch_pad_name", "pos",
        "core_serial", "land_intent", "land_success", "landing_pad_name",
    )


# --- payload requests --------------------------------------------------------


def _checked_requests(spark: SparkSession, feeds_dir: str, strict: bool) -> DataFrame:
    requests = read_feed(spark, feeds_dir, "payload_requests")
    return U.attach_payloads(loaded_store(spark, feeds_dir), requests, strict).read("payload_outcomes", U.OUTCOME_SCHEMA)


def attach_payloads_checked(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Outcome of each payload request under the capacity check."""
    return _checked_requests(spark, feeds_dir, strict=False)


def attach_payloads_checked_strict(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Outcome of each payload request, the check applied to first payloads too."""
    return _checked_requests(spark, feeds_dir, strict=True)


def attach_payloads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each stored payload's launch after unchecked requests."""
    t = loaded_tables(spark, feeds_dir)
    requests = read_feed(spark, feeds_dir, "payload_requests")
    out = Store(spark, new_work_dir(spark, "attach-store"))
    moved = out.write("payloads", C.move_payloads(t["payloads"], C.latest_requests(requests, t)))
    return C.payload_launches({**t, "payloads": moved})


def plan_waiting_payloads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every payload that waits for a launch, with the planned launch it gets, if any can carry it."""
    store = loaded_store(spark, feeds_dir)
    waiting = store.read("payloads").where(F.col("launch_id").isNull())
    waiting = waiting.select(F.col("id").alias("payload_id"), F.col("name").alias("payload_name"), "weight")
    moves = U.plan_waiting_payloads(store).read("planned_payloads", U.PLANNED_SCHEMA)
    upcoming = within_dates(store.read("launches"), "launch_date", after=AS_OF, inclusive_after=True)
    launches = upcoming.select(F.col("id").alias("new_launch_id"), F.col("full_name").alias("launch_name"))
    return (
        waiting.join(moves, "payload_id", "left")
        .join(launches, "new_launch_id", "left")
        .select("payload_name", "weight", "launch_name")
    )


# --- changes -----------------------------------------------------------------


def _pad_changes(spark: SparkSession, feeds_dir: str, op: str, legacy: bool = False) -> DataFrame:
    t = loaded_tables(spark, feeds_dir)
    changes = read_feed(spark, feeds_dir, "launch_changes")
    out = Store(spark, new_work_dir(spark, "pads-store"))
    pads = out.write("launch_pads", Ch.pad_counters(t["launch_pads"], changes, op, legacy=legacy))
    return Ch.pad_counter_rows(pads)


def pad_counters_on_insert(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launch pad counters after the inserted launches."""
    return _pad_changes(spark, feeds_dir, "insert")


def pad_counters_on_delete(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launch pad counters after the deleted launches."""
    return _pad_changes(spark, feeds_dir, "delete")


def pad_counters_on_update(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launch pad counters after the updated launches."""
    return _pad_changes(spark, feeds_dir, "update")


def pad_counters_legacy_update(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launch pad counters after updates, with the legacy arithmetic."""
    return _pad_changes(spark, feeds_dir, "update", legacy=True)


def delete_launches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Outcome of each launch removal request."""
    after = U.delete_launches(loaded_store(spark, feeds_dir), read_feed(spark, feeds_dir, "removals"))
    return after.read("launch_outcomes", U.OUTCOME_SCHEMA)


def delete_locations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Outcome of each location removal request."""
    after = U.delete_locations(loaded_store(spark, feeds_dir), read_feed(spark, feeds_dir, "removals"))
    return after.read("location_outcomes", U.OUTCOME_SCHEMA)


def apply_pending_requests(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launch pads after all payload requests, launch removals and location removals, each batch
    applied to what the one before it left."""
    removals = read_feed(spark, feeds_dir, "removals")
    store = U.attach_payloads(loaded_store(spark, feeds_dir), read_feed(spark, feeds_dir, "payload_requests"))
    store = U.delete_locations(U.delete_launches(store, removals), removals)
    return S.pad_loads(Store.open(spark, store.root).tables())


def restate_launches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stored launches after the records that restate them."""
    store = U.restate_launches(loaded_store(spark, feeds_dir), read_feed(spark, feeds_dir, "launch_feed"))
    changed = store.read("restatements", U.RESTATED_SCHEMA).select("id", F.lit(True).alias("_restated"))
    return launch_rows(store.tables()).join(changed, "id", "left").select(
        "full_name", "launch_date", "launch_success", "static_fire_date", "rocket_name", "launch_pad_name", "first_core",
        F.coalesce("_restated", F.lit(False)).alias("restated"),
    )


def merge_customer_spellings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers after those stored under several spellings are merged."""
    store = U.merge_customers(loaded_store(spark, feeds_dir, feeds=("payload_feed",)))
    return Cu.merged_customers(store.tables(), store.read("customer_spellings", "id bigint, spellings bigint"))


def launch_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every version of every launch, with the time it was valid."""
    return Ch.launch_history(read_feed(spark, feeds_dir, "launch_changes"))


def launch_yearbook(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Launches, landings, cargo and customers per year and company, with totals."""
    return S.launch_yearbook(loaded_tables(spark, feeds_dir), AS_OF)


def launch_track_record(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each launch with what its rocket, pad and cores had achieved before it."""
    return S.launch_track_record(loaded_tables(spark, feeds_dir), AS_OF)


def launch_documents(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every launch published as one nested document."""
    t = loaded_tables(spark, feeds_dir)
    return S.publish_documents(S.launch_documents(t), new_work_dir(spark, "documents"), t["launches"].count())


def customer_statements(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What became of each customer's payloads."""
    return Cu.customer_statements(loaded_tables(spark, feeds_dir), AS_OF)


def core_turnaround(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Days since each core's previous flight."""
    return R.core_turnaround(loaded_tables(spark, feeds_dir))


def pad_outcomes_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Attempts and successes per launch pad and year."""
    return R.pad_outcomes_by_year(loaded_tables(spark, feeds_dir), AS_OF)


def customer_nationality_conflicts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers whose accepted payloads disagree on nationality."""
    return R.customer_nationality_conflicts(loaded_tables(spark, feeds_dir), read_feed(spark, feeds_dir, "payload_feed"))
