"""Feed normalization: nested feed records flattened into table-shaped rows.

Nothing here validates, trims or deduplicates: every record gives its rows,
invalid and repeated ones included, and all of them keep ``ord``. The loads
and audits build on these projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlake.functions.columns import parse_iso, swap_case


def capacity(orbit: str) -> Column:
    """kg of the first payload weight whose id is exactly ``orbit``."""
    matching = F.filter("payload_weights", lambda w: w["id"] == F.lit(orbit))
    return F.get(matching, 0)["kg"]


def rocket_columns() -> list[Column]:
    return [
        F.col("ord"),
        F.col("active"),
        F.col("company"),
        F.col("country"),
        F.col("rocket_id").alias("name"),
        F.col("rocket_name").alias("full_name"),
        F.col("mass.kg").alias("weight"),
    ]


def flatten_rockets(feed: DataFrame) -> DataFrame:
    return feed.select(*rocket_columns())


def rocket_capacities(feed: DataFrame) -> DataFrame:
    return feed.select(
        "ord",
        F.col("rocket_id").alias("name"),
        capacity("leo").alias("leo_payload_weight"),
        capacity("mars").alias("mars_payload_weight"),
    )


def staged_rockets(feed: DataFrame) -> DataFrame:
    """flatten_rockets and rocket_capacities side by side, in one pass."""
    return feed.select(
        *rocket_columns(),
        capacity("leo").alias("leo_payload_weight"),
        capacity("mars").alias("mars_payload_weight"),
    )


def recode_status(c: Column) -> Column:
    """Core statuses of the feed in the table's vocabulary."""
    return F.when(c == "inactive", F.lit("retired")).when(c == "lost", F.lit("destroyed")).otherwise(c)


def normalize_cores(feed: DataFrame) -> DataFrame:
    return feed.select(
        "ord",
        F.col("core_serial").alias("serial_id"),
        recode_status(F.col("status")).alias("status"),
        parse_iso("original_launch").alias("original_launch"),
        "reuse_count",
    )


def _location_columns() -> list[Column]:
    return [
        F.col("location.name").alias("location_name"),
        F.col("location.region").alias("region"),
        F.col("location.latitude").cast("float").alias("lat"),
        F.col("location.longitude").cast("float").alias("lon"),
    ]


def flatten_launch_pads(feed: DataFrame) -> DataFrame:
    return feed.select(
        "ord",
        F.col("site_id").alias("name"),
        F.col("name").alias("full_name"),
        "status",
        "attempted_launches",
        "successful_launches",
        *_location_columns(),
    )


def flatten_landing_pads(feed: DataFrame) -> DataFrame:
    return feed.select(
        "ord",
        F.col("id").alias("name"),
        "full_name",
        "status",
        swap_case("landing_type").alias("landing_type"),
        "attempted_landings",
        "successful_landings",
        *_location_columns(),
    )


def normalize_payloads(feed: DataFrame) -> DataFrame:
    return feed.select(
        "ord",
        F.col("payload_id").alias("name"),
        F.col("payload_type").alias("type"),
        F.coalesce(F.col("payload_mass_kg"), F.lit(0.0)).alias("weight"),
        "manufacturer",
        "nationality",
        "customers",
    )


def staged_missions(feed: DataFrame) -> DataFrame:
    return feed.select(
        "ord", F.col("mission_id").alias("name"), F.col("mission_name").alias("full_name"), "payload_ids"
    )


def explode_mission_payloads(feed: DataFrame) -> DataFrame:
    return feed.select(
        "ord",
        F.col("mission_id").alias("name"),
        F.col("mission_name").alias("full_name"),
        F.posexplode_outer("payload_ids").alias("pos", "payload_name"),
    )


def flatten_launches(feed: DataFrame) -> DataFrame:
    return feed.select(*launch_columns())


def launch_columns() -> list[Column]:
    return [
        F.col("ord"),
        F.col("mission_name").alias("full_name"),
        parse_iso("launch_date_utc").alias("launch_date"),
        F.col("launch_success"),
        parse_iso("static_fire_date_utc").alias("static_fire_date"),
        F.col("rocket.rocket_id").alias("rocket_name"),
        F.col("launch_site.site_id").alias("launch_pad_name"),
    ]


def explode_launch_cores(feed: DataFrame) -> DataFrame:
    exploded = feed.select(
        "ord",
        F.col("mission_name").alias("launch_name"),
        F.posexplode("rocket.first_stage.cores").alias("pos", "core"),
    )
    return exploded.select(
        "ord",
        "launch_name",
        "pos",
        F.col("core.core_serial").alias("serial_id"),
        F.col("core.landing_intent").alias("land_intent"),
        F.col("core.land_success").alias("land_success"),
        F.col("core.landing_vehicle").alias("landing_pad_name"),
    )


def explode_launch_payloads(feed: DataFrame) -> DataFrame:
    return feed.select(
        "ord",
        F.col("mission_name").alias("launch_name"),
        F.posexplode("rocket.second_stage.payloads").alias("pos", "p"),
    ).select("ord", "launch_name", "pos", F.col("p.payload_id").alias("payload_name"))
