"""Reference SQL (DuckDB dialect) for the feed normalizations, written
independently of the DataFrame code; the feeds are views under their names."""

from __future__ import annotations

ISO_8601_RE = r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?"


def parse_iso_sql(expr: str) -> str:
    """ISO-8601 text to a timestamp without zone, null when invalid."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{ISO_8601_RE}') "
        f"THEN try_cast(regexp_replace({expr}, '(Z|[+-]\\d{{2}}:\\d{{2}})$', '') AS TIMESTAMP) END)"
    )


def swap_case_sql(expr: str) -> str:
    return (
        f"array_to_string(list_transform(string_split({expr}, ''), "
        "lambda ch: CASE WHEN ch = upper(ch) THEN lower(ch) ELSE upper(ch) END), '')"
    )


def capacity_sql(orbit: str) -> str:
    return f"list_filter(payload_weights, lambda w: w.id = '{orbit}')[1].kg"


FLATTEN_ROCKETS_SQL = """
SELECT ord, active, company, country, rocket_id AS name, rocket_name AS full_name, mass.kg AS weight
FROM rocket_feed
"""

ROCKET_CAPACITIES_SQL = f"""
SELECT ord, rocket_id AS name,
       {capacity_sql('leo')} AS leo_payload_weight,
       {capacity_sql('mars')} AS mars_payload_weight
FROM rocket_feed
"""

CORE_STATUS_SQL = "CASE status WHEN 'inactive' THEN 'retired' WHEN 'lost' THEN 'destroyed' ELSE status END"

NORMALIZE_CORES_SQL = f"""
SELECT ord, core_serial AS serial_id, {CORE_STATUS_SQL} AS status,
       {parse_iso_sql('original_launch')} AS original_launch, reuse_count
FROM core_feed
"""

LOCATION_COLUMNS_SQL = """location.name AS location_name, location.region AS region,
       CAST(location.latitude AS FLOAT) AS lat, CAST(location.longitude AS FLOAT) AS lon"""

FLATTEN_LAUNCH_PADS_SQL = f"""
SELECT ord, site_id AS name, name AS full_name, status, attempted_launches, successful_launches,
       {LOCATION_COLUMNS_SQL}
FROM launchpad_feed
"""

FLATTEN_LANDING_PADS_SQL = f"""
SELECT ord, id AS name, full_name, status, {swap_case_sql('landing_type')} AS landing_type,
       attempted_landings, successful_landings, {LOCATION_COLUMNS_SQL}
FROM landpad_feed
"""

NORMALIZE_PAYLOADS_SQL = """
SELECT ord, payload_id AS name, payload_type AS type, coalesce(payload_mass_kg, 0.0) AS weight,
       manufacturer, nationality, customers
FROM payload_feed
"""

EXPLODE_MISSION_PAYLOADS_SQL = """
SELECT ord, mission_id AS name, mission_name AS full_name,
       CAST(generate_subscripts(payload_ids, 1) - 1 AS INTEGER) AS pos, unnest(payload_ids) AS payload_name
FROM mission_feed WHERE len(payload_ids) > 0
UNION ALL
SELECT ord, mission_id, mission_name, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
FROM mission_feed WHERE payload_ids IS NULL OR len(payload_ids) = 0
"""

FLATTEN_LAUNCHES_SQL = f"""
SELECT ord, mission_name AS full_name, {parse_iso_sql('launch_date_utc')} AS launch_date, launch_success,
       {parse_iso_sql('static_fire_date_utc')} AS static_fire_date,
       rocket.rocket_id AS rocket_name, launch_site.site_id AS launch_pad_name
FROM launch_feed
"""

EXPLODE_LAUNCH_CORES_SQL = """
SELECT ord, launch_name, pos, core.core_serial AS serial_id, core.landing_intent AS land_intent,
       core.land_success AS land_success, core.landing_vehicle AS landing_pad_name
FROM (SELECT ord, mission_name AS launch_name,
             CAST(generate_subscripts(rocket.first_stage.cores, 1) - 1 AS INTEGER) AS pos,
             unnest(rocket.first_stage.cores) AS core
      FROM launch_feed WHERE len(rocket.first_stage.cores) > 0)
"""

EXPLODE_LAUNCH_PAYLOADS_SQL = """
SELECT ord, launch_name, pos, p.payload_id AS payload_name
FROM (SELECT ord, mission_name AS launch_name,
             CAST(generate_subscripts(rocket.second_stage.payloads, 1) - 1 AS INTEGER) AS pos,
             unnest(rocket.second_stage.payloads) AS p
      FROM launch_feed WHERE len(rocket.second_stage.payloads) > 0)
"""
