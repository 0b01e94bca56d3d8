"""Reference SQL (DuckDB dialect) for the integrity audits over staged feed
rows, written independently of the DataFrame code."""

from __future__ import annotations

from launchlake.operators.normalize_sql import (
    EXPLODE_LAUNCH_CORES_SQL,
    EXPLODE_LAUNCH_PAYLOADS_SQL,
    EXPLODE_MISSION_PAYLOADS_SQL,
    FLATTEN_LANDING_PADS_SQL,
    FLATTEN_LAUNCH_PADS_SQL,
    FLATTEN_LAUNCHES_SQL,
    FLATTEN_ROCKETS_SQL,
    NORMALIZE_CORES_SQL,
    NORMALIZE_PAYLOADS_SQL,
    ROCKET_CAPACITIES_SQL,
)

STAGED_SQL = f"""
WITH rockets AS (
  SELECT f.*, c.leo_payload_weight, c.mars_payload_weight
  FROM ({FLATTEN_ROCKETS_SQL}) f JOIN ({ROCKET_CAPACITIES_SQL}) c USING (ord)
), cores AS ({NORMALIZE_CORES_SQL}
), launch_pads AS ({FLATTEN_LAUNCH_PADS_SQL}
), landing_pads AS ({FLATTEN_LANDING_PADS_SQL}
), payloads AS ({NORMALIZE_PAYLOADS_SQL}
), payload_customers AS (
  SELECT ord, CAST(generate_subscripts(customers, 1) - 1 AS INTEGER) AS pos, unnest(customers) AS name
  FROM payload_feed WHERE len(customers) > 0
), missions AS (SELECT ord, mission_id AS name, mission_name AS full_name, payload_ids FROM mission_feed
), mission_payloads AS ({EXPLODE_MISSION_PAYLOADS_SQL}
), launches AS ({FLATTEN_LAUNCHES_SQL}
), launch_cores AS ({EXPLODE_LAUNCH_CORES_SQL}
), launch_payloads AS ({EXPLODE_LAUNCH_PAYLOADS_SQL}
)
"""

_RECORD = "CAST(ord AS VARCHAR)"
_ELEMENT = "CAST(ord AS VARCHAR) || ':' || CAST(pos AS VARCHAR)"
_KEYS = {"payload_customers": _ELEMENT, "launch_cores": _ELEMENT}


def _rule(table: str, rule: str, where: str) -> str:
    key = _KEYS.get(table, _RECORD)
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, {key} AS row_key FROM {table} WHERE {where}"


def _union(parts: list[str]) -> str:
    return STAGED_SQL + "\nUNION ALL\n".join(parts)


AUDIT_REQUIRED_SQL = _union(
    [
        _rule(t, f"required:{c}", f"{c} IS NULL")
        for t, cols in {
            "rockets": "active company country name full_name weight leo_payload_weight",
            "cores": "serial_id status reuse_count",
            "launch_pads": "name full_name status attempted_launches successful_launches location_name region lat lon",
            "landing_pads": "name full_name status attempted_landings successful_landings location_name region lat lon landing_type",
            "payloads": "name type manufacturer",
            "missions": "name full_name",
            "launches": "full_name launch_date rocket_name launch_pad_name",
            "launch_cores": "serial_id land_intent",
        }.items()
        for c in cols.split()
    ]
)

AUDIT_LENGTHS_SQL = _union(
    [
        _rule(t, f"length:{c}", f"length(rtrim({c}, ' ')) > {n}")
        for t, limits in {
            "rockets": {"name": 20, "full_name": 50, "company": 100, "country": 50},
            "cores": {"serial_id": 10},
            "launch_pads": {"name": 20, "full_name": 50, "location_name": 100, "region": 50},
            "landing_pads": {"name": 20, "full_name": 50, "location_name": 100, "region": 50},
            "payloads": {"name": 50, "type": 50, "manufacturer": 100},
            "payload_customers": {"name": 50},
            "missions": {"name": 20, "full_name": 100},
            "launches": {"full_name": 100},
        }.items()
        for c, n in limits.items()
    ]
)

_STATUS = "('active', 'retired', 'destroyed', 'unknown')"
AUDIT_ENUMS_SQL = _union(
    [
        _rule("cores", "enum:status", f"status NOT IN {_STATUS}"),
        _rule("launch_pads", "enum:status", f"status NOT IN {_STATUS}"),
        _rule("landing_pads", "enum:status", f"status NOT IN {_STATUS}"),
        _rule("landing_pads", "enum:landing_type", "landing_type NOT IN ('asds', 'rtls')"),
    ]
)


def _dup(table: str, rule: str, value: str, source: str | None = None) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, v AS row_key FROM "
        f"(SELECT {value} AS v FROM {source or table}) WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1"
    )


AUDIT_UNIQUE_KEYS_SQL = _union(
    [
        _dup("rockets", "unique:name", "name"),
        _dup("cores", "unique:serial_id", "serial_id"),
        _dup("launch_pads", "unique:name", "name"),
        _dup("landing_pads", "unique:name", "name"),
        _dup("payloads", "unique:name", "name"),
        _dup("missions", "unique:name", "name"),
        _dup("launches", "unique:full_name", "full_name"),
        _dup("launch_cores", "unique:serial_id", "CAST(ord AS VARCHAR) || ':' || serial_id"),
        _dup("payload_belonging", "unique:customer", "CAST(ord AS VARCHAR) || ':' || name", "payload_customers"),
    ]
)


def _fk(table: str, col: str, parent: str, parent_col: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'fk:{col}' AS rule, {key} AS row_key FROM {{src}} c "
        f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_col} = c.{col})"
    )


AUDIT_FOREIGN_KEYS_SQL = _union(
    [
        _fk("launches", "rocket_name", "rockets", "name", _RECORD).format(src="launches"),
        _fk("launches", "launch_pad_name", "launch_pads", "name", _RECORD).format(src="launches"),
        _fk("launch_cores", "serial_id", "cores", "serial_id", _ELEMENT).format(src="launch_cores"),
        _fk("launch_cores", "landing_pad_name", "landing_pads", "name", _ELEMENT).format(src="launch_cores"),
        _fk("launch_payloads", "payload_name", "payloads", "name", _ELEMENT).format(src="launch_payloads"),
        _fk("missions", "payload_name", "payloads", "name", _ELEMENT).format(src="mission_payloads"),
    ]
)

AUDIT_MANDATORY_CHILDREN_SQL = (
    STAGED_SQL
    + """
SELECT 'missions' AS table_name, 'child:first_payload' AS rule, CAST(ord AS VARCHAR) AS row_key FROM missions m
WHERE payload_ids IS NULL OR len(payload_ids) = 0 OR payload_ids[1] IS NULL
   OR NOT EXISTS (SELECT 1 FROM payloads p WHERE p.name = m.payload_ids[1])
UNION ALL
SELECT 'launches', 'child:core', CAST(ord AS VARCHAR) FROM launch_feed
WHERE rocket.first_stage.cores IS NULL OR len(rocket.first_stage.cores) = 0
UNION ALL
SELECT 'payloads', 'child:customer', CAST(ord AS VARCHAR) FROM payloads
WHERE customers IS NULL OR len(customers) = 0
"""
)

AUDIT_PAD_COUNTERS_SQL = _union(
    [
        _rule("launch_pads", "check:counters", "successful_launches > attempted_launches"),
        _rule("landing_pads", "check:counters", "successful_landings > attempted_landings"),
    ]
)

AUDIT_LAUNCH_DATES_SQL = _union([_rule("launches", "check:static_fire", "static_fire_date >= launch_date")])

_ALL_AUDITS = [
    AUDIT_REQUIRED_SQL,
    AUDIT_LENGTHS_SQL,
    AUDIT_ENUMS_SQL,
    AUDIT_UNIQUE_KEYS_SQL,
    AUDIT_FOREIGN_KEYS_SQL,
    AUDIT_MANDATORY_CHILDREN_SQL,
    AUDIT_PAD_COUNTERS_SQL,
    AUDIT_LAUNCH_DATES_SQL,
]

AUDIT_ALL_SQL = (
    "SELECT table_name, rule, count(*) AS violations FROM ("
    + "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in _ALL_AUDITS)
    + ") GROUP BY table_name, rule"
)
