"""Reference SQL (DuckDB dialect) for pad counters under launch changes and
for deletes, over the stored tables of a full load."""

from __future__ import annotations

from launchlake.plans.load_all_sql import STORED_TABLES_SQL


def _worth(image: str, sign: str) -> str:
    counts = f"{image}.launch_date < changed_at AND {image}.launch_success IS NOT NULL"
    return (
        f"SELECT {image}.site_id AS site_id, CASE WHEN {counts} THEN {sign}1 ELSE 0 END AS a, "
        f"CASE WHEN {counts} AND {image}.launch_success THEN {sign}1 ELSE 0 END AS s FROM ch WHERE {image} IS NOT NULL"
    )


def _pad_counters(op: str, deltas: str, refuse: bool) -> str:
    final = (
        "CASE WHEN EXISTS (SELECT 1 FROM res WHERE succ > att) THEN {old} ELSE {new} END"
        if refuse
        else "{new}"
    )
    return STORED_TABLES_SQL + f"""
, ch AS (SELECT DISTINCT ON (change_id) * FROM launch_changes WHERE op = '{op}' ORDER BY change_id),
d AS ({deltas}),
agg AS (SELECT site_id, sum(a) AS a, sum(s) AS s FROM d GROUP BY site_id),
res AS (
  SELECT p.name, p.attempted_launches AS att0, p.successful_launches AS succ0,
         p.attempted_launches + coalesce(agg.a, 0) AS att, p.successful_launches + coalesce(agg.s, 0) AS succ
  FROM launch_pads p LEFT JOIN agg ON agg.site_id = p.name
)
SELECT name,
       CAST({final.format(old='att0', new='att')} AS INTEGER) AS attempted_launches,
       CAST({final.format(old='succ0', new='succ')} AS INTEGER) AS successful_launches
FROM res"""


PAD_COUNTERS_ON_INSERT_SQL = _pad_counters("insert", _worth("after", "+"), refuse=True)

PAD_COUNTERS_ON_DELETE_SQL = _pad_counters("delete", _worth("before", "-"), refuse=True)

PAD_COUNTERS_ON_UPDATE_SQL = _pad_counters(
    "update", _worth("after", "+") + " UNION ALL " + _worth("before", "-"), refuse=True
)

PAD_COUNTERS_LEGACY_UPDATE_SQL = _pad_counters(
    "update",
    "SELECT after.site_id AS site_id, 0 AS a, CASE WHEN after.launch_success THEN 2 ELSE -2 END AS s FROM ch "
    "WHERE after.launch_date < changed_at AND before.launch_success IS NOT NULL "
    "AND after.launch_success IS NOT NULL AND before.launch_success <> after.launch_success",
    refuse=False,
)

STREAM_PAD_COUNTERS_SQL = STORED_TABLES_SQL + f"""
, ch AS (SELECT DISTINCT ON (change_id) * FROM launch_changes ORDER BY change_id),
d AS ({_worth('after', '+')} AND op IN ('insert', 'update') UNION ALL {_worth('before', '-')} AND op IN ('delete', 'update')),
agg AS (SELECT site_id, sum(a) AS a, sum(s) AS s FROM d GROUP BY site_id)
SELECT p.name, CAST(p.attempted_launches + coalesce(agg.a, 0) AS INTEGER) AS attempted_launches,
       CAST(p.successful_launches + coalesce(agg.s, 0) AS INTEGER) AS successful_launches
FROM launch_pads p LEFT JOIN agg ON agg.site_id = p.name"""

STREAM_LANDING_COUNTERS_SQL = STORED_TABLES_SQL + """
, ch AS (SELECT DISTINCT ON (change_id) * FROM core_flight_changes ORDER BY change_id),
d AS (
  SELECT after.landing_vehicle AS pad, 1 AS a, CAST(after.land_success AS INTEGER) AS s FROM ch
  WHERE op IN ('insert', 'update') AND after.land_success IS NOT NULL
  UNION ALL
  SELECT before.landing_vehicle, -1, -CAST(before.land_success AS INTEGER) FROM ch
  WHERE op IN ('delete', 'update') AND before.land_success IS NOT NULL
),
agg AS (SELECT pad, sum(a) AS a, sum(s) AS s FROM d GROUP BY pad)
SELECT p.name, CAST(p.attempted_landings + coalesce(agg.a, 0) AS INTEGER) AS attempted_landings,
       CAST(p.successful_landings + coalesce(agg.s, 0) AS INTEGER) AS successful_landings
FROM landing_pads p LEFT JOIN agg ON agg.pad = p.name"""

STREAM_LAUNCH_BOARD_SQL = """
WITH l AS (
  SELECT *, CASE WHEN op = 'delete' THEN before.launch_name ELSE after.launch_name END AS launch FROM launch_changes
),
f AS (
  SELECT *, CASE WHEN op = 'delete' THEN before.launch_name ELSE after.launch_name END AS launch,
         CASE WHEN op = 'delete' THEN before.core_serial ELSE after.core_serial END AS core
  FROM core_flight_changes
),
newest AS (SELECT DISTINCT ON (launch) * FROM l WHERE launch IS NOT NULL ORDER BY launch, changed_at DESC, change_id DESC),
deleted AS (SELECT launch, max(changed_at) AS at FROM l WHERE op = 'delete' GROUP BY launch),
flown AS (
  SELECT DISTINCT ON (launch, core) * FROM f WHERE launch IS NOT NULL AND core IS NOT NULL
  ORDER BY launch, core, changed_at DESC, change_id DESC
),
flights AS (
  SELECT flown.* FROM flown LEFT JOIN deleted USING (launch)
  WHERE op <> 'delete' AND (deleted.at IS NULL OR flown.changed_at > deleted.at)
)
SELECT n.launch AS launch_name, n.after.site_id AS site_id, n.after.launch_date AS launch_date,
       n.after.launch_success AS launch_success, count(c.launch) AS cores,
       count(*) FILTER (c.after.land_success) AS landed
FROM newest n LEFT JOIN flights c ON c.launch = n.launch
WHERE n.op <> 'delete'
GROUP BY ALL"""

DELETE_LAUNCHES_SQL = STORED_TABLES_SQL + """
, req AS (SELECT ord, name FROM removals WHERE kind = 'launch'),
r AS (
  SELECT req.ord, l.id AS launch_id,
         EXISTS (SELECT 1 FROM payloads p WHERE p.launch_id = l.id) AS carries,
         req.ord = min(req.ord) OVER (PARTITION BY req.name) AS first
  FROM req LEFT JOIN launches l ON l.full_name = req.name
)
SELECT ord, CASE WHEN launch_id IS NULL THEN 'not_found' WHEN carries THEN 'refused'
                 WHEN first THEN 'deleted' ELSE 'not_found' END AS outcome
FROM r"""

DELETE_LOCATIONS_SQL = STORED_TABLES_SQL + """
, req AS (SELECT ord, name FROM removals WHERE kind = 'location'),
target AS (
  SELECT req.ord, coalesce(lp.id, ld.id) AS loc
  FROM req LEFT JOIN launch_pads lp ON lp.name = req.name LEFT JOIN landing_pads ld ON ld.name = req.name
),
used AS (SELECT launch_pad_id AS loc FROM launches UNION SELECT landing_pad_id FROM launch_cores WHERE landing_pad_id IS NOT NULL)
SELECT ord, CASE WHEN loc IS NULL THEN 'not_found' WHEN loc IN (SELECT loc FROM used) THEN 'refused'
                 WHEN ord = min(ord) OVER (PARTITION BY loc) THEN 'deleted' ELSE 'not_found' END AS outcome
FROM target"""
