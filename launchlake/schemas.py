"""Declared schemas of the raw feeds and of the stored tables.

Feeds are always read with these schemas, never inferred. Stored tables keep
the record's arrival order (``ord``) next to the relational columns so that
later jobs can trace a row back to the feed record that created it.
"""

from __future__ import annotations

LOCATION_STRUCT = "struct<name:string,region:string,latitude:double,longitude:double>"
FLIGHT_IMAGE = (
    "struct<launch_name:string,core_serial:string,landing_vehicle:string,land_success:boolean,landing_intent:boolean>"
)
CHANGE_IMAGE = "struct<launch_name:string,site_id:string,launch_date:timestamp_ntz,launch_success:boolean>"

FEED_SCHEMAS: dict[str, str] = {
    "rocket_feed": (
        "ord bigint, rocket_id string, rocket_name string, active boolean, company string,"
        " country string, mass struct<kg:double>,"
        " payload_weights array<struct<id:string,kg:double,lb:double>>"
    ),
    "core_feed": "ord bigint, core_serial string, status string, original_launch string, reuse_count int",
    "launchpad_feed": (
        "ord bigint, site_id string, name string, status string, attempted_launches int,"
        f" successful_launches int, location {LOCATION_STRUCT}"
    ),
    "landpad_feed": (
        "ord bigint, id string, full_name string, status string, landing_type string,"
        f" attempted_landings int, successful_landings int, location {LOCATION_STRUCT}"
    ),
    "payload_feed": (
        "ord bigint, payload_id string, payload_type string, customers array<string>,"
        " nationality string, payload_mass_kg double, manufacturer string"
    ),
    "mission_feed": "ord bigint, mission_id string, mission_name string, payload_ids array<string>",
    "launch_feed": (
        "ord bigint, mission_name string, launch_date_utc string, launch_success boolean,"
        " static_fire_date_utc string, launch_site struct<site_id:string>,"
        " rocket struct<rocket_id:string,"
        "first_stage:struct<cores:array<struct<core_serial:string,landing_vehicle:string,"
        "land_success:boolean,landing_intent:boolean>>>,"
        "second_stage:struct<payloads:array<struct<payload_id:string>>>>"
    ),
    "launch_changes": (
        f"change_id bigint, op string, changed_at timestamp_ntz, before {CHANGE_IMAGE}, after {CHANGE_IMAGE}"
    ),
    "core_flight_changes": (
        f"change_id bigint, op string, changed_at timestamp_ntz, before {FLIGHT_IMAGE}, after {FLIGHT_IMAGE}"
    ),
    "payload_requests": "ord bigint, launch_name string, payload_name string, requested_at timestamp_ntz",
    "removals": "ord bigint, kind string, name string, requested_at timestamp_ntz",
}

# The seven feeds of a full load, in dependency order, with the short name the
# load report uses for each.
LOAD_ORDER: tuple[tuple[str, str], ...] = (
    ("rocket_feed", "rockets"),
    ("core_feed", "cores"),
    ("launchpad_feed", "launchpads"),
    ("landpad_feed", "landpads"),
    ("payload_feed", "payloads"),
    ("mission_feed", "missions"),
    ("launch_feed", "launches"),
)

TABLE_SCHEMAS: dict[str, str] = {
    "rockets": (
        "id bigint, name string, full_name string, active boolean, company string, country string,"
        " weight float, leo_payload_weight float, mars_payload_weight float, ord bigint"
    ),
    "cores": "id bigint, serial_id string, status string, original_launch timestamp_ntz, reuse_count int, ord bigint",
    "locations": "id bigint, full_name string, region string, lat float, lon float",
    "launch_pads": (
        "id bigint, name string, full_name string, status string, attempted_launches int,"
        " successful_launches int, ord bigint"
    ),
    "landing_pads": (
        "id bigint, name string, full_name string, status string, landing_type string,"
        " attempted_landings int, successful_landings int, ord bigint"
    ),
    "payload_customers": "id bigint, name string, nationality string",
    "missions": "id bigint, name string, full_name string, some_payload_id bigint, ord bigint",
    "payloads": (
        "id bigint, name string, type string, weight float, manufacturer string,"
        " some_customer_id bigint, mission_id bigint, launch_id bigint, ord bigint"
    ),
    "payload_belonging": "payload_id bigint, customer_id bigint",
    "launches": (
        "id bigint, full_name string, launch_date timestamp_ntz, launch_success boolean,"
        " static_fire_date timestamp_ntz, rocket_id bigint, launch_pad_id bigint, some_core_id bigint, ord bigint"
    ),
    "launch_cores": (
        "launch_id bigint, core_id bigint, land_intent boolean, land_success boolean, landing_pad_id bigint"
    ),
}

STORED_TABLES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# Stored tables written in partitions: table -> (partition column, the date
# column it is the year of). Launches are partitioned by launch year, so date
# filters prune whole year folders before any row group is read.
PARTITIONED: dict[str, tuple[str, str]] = {"launches": ("launch_year", "launch_date")}

# Side tables kept beside the stored tables by a load.
MANIFEST_SCHEMA = "table_name string, place int, folder string"
HIGH_WATER_SCHEMA = "table_name string, high_water bigint"
REJECTS_SCHEMA = "feed string, ord bigint, reason string"
LOAD_REPORT_SCHEMA = "feed string, total bigint, loaded bigint"


def top_level_columns(ddl: str) -> list[str]:
    """Split a DDL column list on commas that are not inside <...>."""
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(ddl):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    return [p for p in (s.strip() for s in parts) if p]
