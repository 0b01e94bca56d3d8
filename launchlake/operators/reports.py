"""Reports over the stored tables.

All are joins and aggregates that Catalyst plans: filters reach the Parquet
scans, aggregates combine map-side, and small sides (rockets, pads, one-row
maxima) become broadcasts at run time through adaptive execution once their
real size is known, instead of through unconditional hints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlake.functions.columns import round_even, shift_days, within_dates
from launchlake.functions.keys import number_within
from launchlake.sources.store import Tables


def _locations(t: Tables) -> DataFrame:
    return t["locations"].select("id", F.col("full_name").alias("location_name"), "region", "lat", "lon")


def launch_pads_with_location(t: Tables) -> DataFrame:
    return t["launch_pads"].join(_locations(t), "id").select(
        "id", "name", "full_name", "status", "attempted_launches", "successful_launches",
        "location_name", "region", "lat", "lon",
    )


def landing_pads_with_location(t: Tables) -> DataFrame:
    return t["landing_pads"].join(_locations(t), "id").select(
        "id", "name", "full_name", "status", "landing_type", "attempted_landings", "successful_landings",
        "location_name", "region", "lat", "lon",
    )


def orphan_locations(t: Tables) -> DataFrame:
    """Locations that no launch pad and no landing pad uses."""
    return (
        t["locations"]
        .join(t["launch_pads"].select("id"), "id", "left_anti")
        .join(t["landing_pads"].select("id"), "id", "left_anti")
        .select("id", "full_name", "region", "lat", "lon")
    )


def _payload_links(t: Tables) -> DataFrame:
    """Payloads joined through their customer links (one row per link; every link has its customer)."""
    return (
        t["payloads"]
        .select(F.col("id").alias("payload_id"), F.col("name").alias("payload_name"), "manufacturer")
        .join(t["payload_belonging"], "payload_id")
    )


def payload_manufacturer(t: Tables, payload_name: str | None = None) -> DataFrame:
    """A payload's manufacturer, once per linked customer; every payload when
    no name is given."""
    links = _payload_links(t)
    if payload_name is not None:
        links = links.where(F.col("payload_name") == payload_name)
    return links.select("payload_name", "manufacturer")


def manufacturer_payload_counts(t: Tables) -> DataFrame:
    return _payload_links(t).groupBy("manufacturer").agg(F.count("*").alias("count"))


def top_manufacturers(t: Tables) -> DataFrame:
    counts = manufacturer_payload_counts(t)
    top = counts.agg(F.max("count").alias("count"))
    return counts.join(top, "count").select("manufacturer", F.col("count").alias("c"))


def manufacturer_distinct_payloads(t: Tables) -> DataFrame:
    return t["payloads"].groupBy("manufacturer").agg(F.count("*").alias("payloads"))


def approx_manufacturer_customers(t: Tables, lg_size: int = 14) -> DataFrame:
    return _payload_links(t).groupBy("manufacturer").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_size)).cast("double").alias("customers")
    )


def _mission_payloads(t: Tables) -> DataFrame:
    return t["missions"].select(F.col("id").alias("mission_id"), F.col("full_name").alias("mission_full_name")).join(
        t["payloads"], "mission_id"
    )


def mission_payloads(t: Tables, mission_full_name: str | None = None) -> DataFrame:
    rows = _mission_payloads(t)
    if mission_full_name is not None:
        rows = rows.where(F.col("mission_full_name") == mission_full_name)
    return rows.select("mission_full_name", "name", "type")


def mission_launches(t: Tables, mission_full_name: str | None = None) -> DataFrame:
    rows = _mission_payloads(t)
    if mission_full_name is not None:
        rows = rows.where(F.col("mission_full_name") == mission_full_name)
    return rows.join(
        t["launches"].select(F.col("id").alias("launch_id"), F.col("full_name").alias("launch_name")), "launch_id"
    ).select("mission_full_name", "launch_name", F.col("name").alias("payload_name"))


def mission_manufacturers(t: Tables) -> DataFrame:
    return _mission_payloads(t).select("mission_full_name", "manufacturer").distinct()


def approx_mission_manufacturers(t: Tables, lg_size: int = 14) -> DataFrame:
    return _mission_payloads(t).groupBy("mission_full_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("manufacturer", lg_size)).cast("double").alias("manufacturers")
    )


def mission_delivered_payloads(t: Tables) -> DataFrame:
    delivered = (
        t["payloads"]
        .where(F.col("mission_id").isNotNull())
        .join(t["launches"].where(F.col("launch_success")).select(F.col("id").alias("launch_id")), "launch_id")
        .groupBy("mission_id")
        .agg(F.count("*").alias("delivered"))
    )
    return (
        t["missions"]
        .select(F.col("id").alias("mission_id"), "name")
        .join(delivered, "mission_id", "left")
        .select("name", F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"))
    )


def _launch_rockets(t: Tables, known_only: bool) -> DataFrame:
    launches = t["launches"]
    if known_only:
        launches = launches.where(F.col("launch_success").isNotNull())
    return launches.select(F.col("rocket_id").alias("id"), "launch_success").join(t["rockets"].select("id", "name"), "id")


def _outcome_counts(rows: DataFrame) -> DataFrame:
    s = F.col("launch_success")
    return rows.groupBy("name").agg(
        F.count_if(s).alias("success"),
        F.count_if(~s).alias("fail"),
        F.count_if(s.isNull()).alias("unknown"),
    )


def rocket_launch_stats(t: Tables) -> DataFrame:
    """Outcome counts per rocket over launches with a known outcome; the
    unknown column is kept and is always 0."""
    return _outcome_counts(_launch_rockets(t, known_only=True))


def rocket_launch_outcomes(t: Tables) -> DataFrame:
    return _outcome_counts(_launch_rockets(t, known_only=False))


def payload_totals(t: Tables) -> DataFrame:
    return (
        t["payloads"]
        .where(F.col("launch_id").isNotNull())
        .groupBy("launch_id")
        .agg(F.count("*").alias("payloads"), F.sum(F.col("weight").cast("double")).alias("mass"))
    )


def payload_assignments(t: Tables, earlier: Tables) -> DataFrame:
    """Every stored payload with the names of its mission and launch, and whether it was ``added``
    since the ``earlier`` version. Added payloads have higher ids than all earlier ones."""
    missions = t["missions"].select(F.col("id").alias("mission_id"), F.col("name").alias("mission_name"))
    launches = t["launches"].select(F.col("id").alias("launch_id"), F.col("full_name").alias("launch_name"))
    newest = earlier["payloads"].agg(F.max("id")).first()[0]
    added = F.lit(True) if newest is None else F.col("id") > newest
    rows = t["payloads"].select(F.col("name").alias("payload_name"), "mission_id", "launch_id", added.alias("added"))
    return rows.join(missions, "mission_id", "left").join(launches, "launch_id", "left").select(
        "payload_name", "mission_name", "launch_name", "added"
    )


def launch_payload_mass(t: Tables) -> DataFrame:
    return (
        t["launches"]
        .select(F.col("id").alias("launch_id"), "full_name")
        .join(payload_totals(t), "launch_id")
        .select("full_name", "mass")
    )


def launch_capacity(t: Tables) -> DataFrame:
    return (
        t["launches"]
        .select("full_name", F.col("rocket_id").alias("id"))
        .join(t["rockets"].select("id", "leo_payload_weight"), "id")
        .select("full_name", round_even("leo_payload_weight").alias("capacity"))
    )


def recent_launches(t: Tables, as_of: str, days: int = 60) -> DataFrame:
    """Launches later than ``as_of`` minus ``days``, with no upper bound."""
    return within_dates(t["launches"], "launch_date", after=shift_days(as_of, -days)).select("full_name")


def _ranked(rows: DataFrame, k: int, *order) -> DataFrame:
    """The first k rows in ``order`` with their 1-based rank. The limit runs as
    a distributed top-k, so only k rows reach the final numbering."""
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def latest_launches(t: Tables, as_of: str, k: int = 10) -> DataFrame:
    rows = within_dates(t["launches"], "launch_date", before=as_of).select("id", "full_name", "launch_date")
    return _ranked(rows, k, F.col("launch_date").desc(), F.col("id")).select("rank", "full_name", "launch_date")


def upcoming_launches(t: Tables, as_of: str, k: int = 10) -> DataFrame:
    rows = within_dates(t["launches"], "launch_date", after=as_of, inclusive_after=True).select(
        "id", "full_name", "launch_date"
    )
    return _ranked(rows, k, F.col("launch_date"), F.col("id")).select("rank", "full_name", "launch_date")


def _core_totals(t: Tables) -> DataFrame:
    return t["launch_cores"].groupBy("launch_id").agg(
        F.count("*").alias("cores"), F.count_if(F.col("land_success")).alias("landed")
    )


def landed_core_count(t: Tables) -> DataFrame:
    return (
        t["launches"]
        .select(F.col("id").alias("launch_id"), "full_name")
        .join(_core_totals(t), "launch_id", "left")
        .select("full_name", F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"))
    )


def max_core_reuse(t: Tables) -> DataFrame:
    return t["cores"].agg(F.max("reuse_count").alias("max_reuse_count"))


def most_successful_pads(t: Tables) -> DataFrame:
    """Per kind of pad, the pads with the most successes, ties included."""
    pads = t["landing_pads"].select(
        F.lit("landing").alias("kind"),
        "name",
        F.col("successful_landings").alias("successful"),
        F.col("attempted_landings").alias("attempted"),
    ).unionByName(
        t["launch_pads"].select(
            F.lit("launch").alias("kind"),
            "name",
            F.col("successful_launches").alias("successful"),
            F.col("attempted_launches").alias("attempted"),
        )
    )
    best = pads.groupBy("kind").agg(F.max("successful").alias("successful"))
    return pads.join(best, ["kind", "successful"]).select("kind", "name", "successful", "attempted")


def numbered_flights(t: Tables) -> DataFrame:
    """Core flights with the core's serial and the launch's name and date,
    numbered per core by launch date, then by launch id (arrival order)."""
    flights = (
        t["launch_cores"]
        .select("launch_id", F.col("core_id").alias("id"), "land_success", "landing_pad_id")
        .join(t["cores"].select("id", "serial_id"), "id")
        .join(
            t["launches"].select(
                F.col("id").alias("launch_id"), F.col("full_name").alias("launch_name"), "launch_date"
            ),
            "launch_id",
        )
    )
    return number_within(flights, "id", ["launch_date", "launch_id"])


def core_flights(t: Tables) -> DataFrame:
    return numbered_flights(t).select("serial_id", "seq", "launch_name", "launch_date", "land_success")


def core_flight_numbers(t: Tables) -> DataFrame:
    return numbered_flights(t).select(
        "serial_id", "launch_name", F.col("seq").alias("flight_number"), (F.col("seq") > 1).alias("reuse")
    )


def launch_overview(t: Tables) -> DataFrame:
    launches = t["launches"].select(
        F.col("id").alias("launch_id"),
        "full_name",
        "launch_date",
        "launch_success",
        "rocket_id",
        "launch_pad_id",
    )
    rockets = t["rockets"].select(
        F.col("id").alias("rocket_id"),
        F.col("name").alias("rocket_name"),
        round_even("leo_payload_weight").alias("capacity"),
    )
    pads = t["launch_pads"].select(F.col("id").alias("launch_pad_id"), F.col("name").alias("launch_pad_name"))
    mass = F.coalesce("mass", F.lit(0.0))
    return (
        launches.join(rockets, "rocket_id", "left")
        .join(pads, "launch_pad_id", "left")
        .join(_core_totals(t), "launch_id", "left")
        .join(payload_totals(t), "launch_id", "left")
        .select(
            "full_name",
            "launch_date",
            "launch_success",
            "rocket_name",
            "launch_pad_name",
            F.coalesce("cores", F.lit(0)).cast("bigint").alias("cores"),
            F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
            F.coalesce("payloads", F.lit(0)).cast("bigint").alias("payloads"),
            mass.alias("mass"),
            "capacity",
            (round_even(mass) > F.col("capacity")).alias("over_capacity"),
        )
    )


def pad_counter_reconciliation(t: Tables, launchpad_feed: DataFrame, as_of: str) -> DataFrame:
    """Feed counters, counted stored launches and stored counters per launch
    pad; stored = feed + counted when the pad counters are consistent."""
    counted = (
        within_dates(t["launches"], "launch_date", before=as_of)
        .where(F.col("launch_success").isNotNull())
        .groupBy(F.col("launch_pad_id").alias("id"))
        .agg(F.count("*").alias("counted_attempted"), F.count_if("launch_success").alias("counted_successful"))
    )
    feed = launchpad_feed.select(
        "ord",
        F.col("attempted_launches").alias("feed_attempted"),
        F.col("successful_launches").alias("feed_successful"),
    )
    return (
        t["launch_pads"]
        .join(feed, "ord", "left")
        .join(counted, "id", "left")
        .select(
            "name",
            "feed_attempted",
            "feed_successful",
            F.coalesce("counted_attempted", F.lit(0)).cast("bigint").alias("counted_attempted"),
            F.coalesce("counted_successful", F.lit(0)).cast("bigint").alias("counted_successful"),
            "attempted_launches",
            "successful_launches",
        )
    )


def landing_pad_counters(t: Tables) -> DataFrame:
    flights = (
        t["launch_cores"]
        .where(F.col("land_success").isNotNull() & F.col("landing_pad_id").isNotNull())
        .groupBy(F.col("landing_pad_id").alias("id"))
        .agg(F.count("*").alias("flights"), F.count_if("land_success").alias("landed"))
    )
    return t["landing_pads"].join(flights, "id", "left").select(
        "name",
        "attempted_landings",
        "successful_landings",
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
    )


def core_reuse_reconciliation(t: Tables) -> DataFrame:
    flights = t["launch_cores"].groupBy(F.col("core_id").alias("id")).agg(F.count("*").alias("flights"))
    n = F.coalesce("flights", F.lit(0)).cast("bigint")
    derived = F.greatest(n - 1, F.lit(0)).cast("bigint")
    return t["cores"].join(flights, "id", "left").select(
        "serial_id",
        "reuse_count",
        n.alias("flights"),
        derived.alias("derived_reuse"),
        (F.col("reuse_count") == derived).alias("matches"),
    )


def core_turnaround(t: Tables) -> DataFrame:
    """Each core flight after a core's first, with the days since that core's
    previous flight. Flights are numbered per core without a hot-core task,
    and each is paired with its predecessor by an equi-join on (core, number)."""
    flights = numbered_flights(t).select("id", "serial_id", "seq", "launch_name", "launch_date")
    previous = flights.select(
        "id",
        (F.col("seq") + 1).alias("seq"),
        F.col("launch_name").alias("previous_launch_name"),
        F.col("launch_date").alias("previous_launch_date"),
    )
    return flights.join(previous, ["id", "seq"]).select(
        "serial_id",
        "seq",
        "launch_name",
        "previous_launch_name",
        F.datediff(F.to_date("launch_date"), F.to_date("previous_launch_date")).cast("bigint").alias("days"),
    )


def pad_outcomes_by_year(t: Tables, as_of: str) -> DataFrame:
    """Attempts and successes per launch pad and year, counted from stored
    launches as the pad counters count them (dated before ``as_of``, known
    outcome); grouped on the launch-year partition column."""
    launches = within_dates(t["launches"], "launch_date", before=as_of).where(F.col("launch_success").isNotNull())
    year = F.col("launch_year") if "launch_year" in launches.columns else F.year("launch_date")
    per_year = launches.groupBy(F.col("launch_pad_id").alias("id"), year.alias("year")).agg(
        F.count("*").alias("attempts"), F.count_if("launch_success").alias("successes")
    )
    return per_year.join(t["launch_pads"].select("id", "name"), "id").select(
        "name", F.col("year").cast("int").alias("year"), "attempts", "successes"
    )


def customer_nationality_conflicts(t: Tables, payload_feed: DataFrame) -> DataFrame:
    """Customers whose accepted payloads state more than one nationality (a
    missing one counts as a value), beside the nationality stored for them,
    which the earliest such payload decided. Grouping by customer combines
    map-side, so a customer named by many payloads costs little."""
    stated = (
        t["payloads"]
        .select(F.col("id").alias("payload_id"), "ord")
        .join(payload_feed.select("ord", "nationality"), "ord")
        .join(t["payload_belonging"], "payload_id")
    )
    variants = stated.groupBy("customer_id").agg(
        F.count_distinct(F.coalesce(F.col("nationality"), F.lit("\u0000"))).alias("variants"),
        F.count("*").alias("payloads"),
    )
    return (
        variants.where(F.col("variants") > 1)
        .join(t["payload_customers"].select(F.col("id").alias("customer_id"), "name", "nationality"), "customer_id")
        .select("name", "nationality", "variants", "payloads")
    )
