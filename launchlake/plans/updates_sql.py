"""Reference SQL (DuckDB dialect) for changes to the stored tables of a full load."""

from __future__ import annotations

from launchlake.operators.capacity_sql import decided_requests_sql
from launchlake.plans.load_all_sql import AS_OF_SQL, STORED_TABLES_SQL, fits

APPLY_PENDING_REQUESTS_SQL = decided_requests_sql() + f"""
, moved AS (
  SELECT v.payload_id, arg_max(v.launch_id, v.ord) AS launch_id
  FROM walk w JOIN valid v ON v.ord = w.ord WHERE w.outcome = 'admitted' GROUP BY v.payload_id
),
p2 AS (SELECT p.id, CAST(p.weight AS DOUBLE) AS weight, coalesce(m.launch_id, p.launch_id) AS launch_id FROM payloads p LEFT JOIN moved m ON m.payload_id = p.id),
gone AS (
  SELECT * FROM launches WHERE full_name IN (SELECT name FROM removals WHERE kind = 'launch')
    AND id NOT IN (SELECT launch_id FROM p2 WHERE launch_id IS NOT NULL)
),
l2 AS (SELECT * FROM launches WHERE id NOT IN (SELECT id FROM gone)),
off AS (
  SELECT launch_pad_id, count(*) AS a, count(*) FILTER (WHERE launch_success) AS s FROM gone
  WHERE launch_date < {AS_OF_SQL} AND launch_success IS NOT NULL GROUP BY launch_pad_id
),
used AS (
  SELECT launch_pad_id AS loc FROM l2
  UNION SELECT landing_pad_id FROM launch_cores WHERE landing_pad_id IS NOT NULL AND launch_id IN (SELECT id FROM l2)
),
dead AS (
  SELECT coalesce(lp.id, ld.id) AS loc FROM removals r
  LEFT JOIN launch_pads lp ON lp.name = r.name LEFT JOIN landing_pads ld ON ld.name = r.name WHERE r.kind = 'location'
)
SELECT p.name, CAST(p.attempted_launches - coalesce(off.a, 0) AS INTEGER) AS attempted_launches,
       CAST(p.successful_launches - coalesce(off.s, 0) AS INTEGER) AS successful_launches,
       (SELECT count(*) FROM l2 WHERE l2.launch_pad_id = p.id) AS launches,
       (SELECT count(*) FROM l2 JOIN p2 ON p2.launch_id = l2.id WHERE l2.launch_pad_id = p.id) AS payloads,
       coalesce((SELECT sum(p2.weight) FROM l2 JOIN p2 ON p2.launch_id = l2.id WHERE l2.launch_pad_id = p.id), 0) AS mass
FROM launch_pads p LEFT JOIN off ON off.launch_pad_id = p.id
WHERE p.id NOT IN (SELECT loc FROM dead WHERE loc IS NOT NULL AND loc NOT IN (SELECT loc FROM used))"""

RESTATE_LAUNCHES_SQL = STORED_TABLES_SQL + f"""
, records AS (SELECT *, left(full_name, 100) AS key FROM l_valid WHERE {fits('full_name', 100)}),
latest AS (SELECT l.id, l.full_name AS name, l.ord AS first, max(r.ord) AS last FROM launches l JOIN records r ON r.key = l.full_name GROUP BY ALL)
SELECT l.name AS full_name, r.launch_date, r.launch_success, r.static_fire_date, r.rocket_name, r.launch_pad_name,
       r.cores[1].core_serial AS first_core, l.last > l.first AS restated
FROM latest l JOIN records r ON r.ord = l.last"""

MERGE_CUSTOMER_SPELLINGS_SQL = STORED_TABLES_SQL + """
, named AS (
  SELECT c.id, c.name, c.nationality, lower(trim(c.name, ' ')) AS key,
         (SELECT count(*) FROM payload_belonging b WHERE b.customer_id = c.id) AS n
  FROM payload_customers c
),
best AS (SELECT *, count(*) OVER (PARTITION BY key) AS spellings FROM named QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, id) = 1)
SELECT k.name, coalesce(k.nationality, (SELECT arg_min(m.nationality, m.id) FROM named m WHERE m.key = k.key)) AS nationality, k.spellings,
       (SELECT count(DISTINCT b.payload_id) FROM payload_belonging b JOIN named m ON m.id = b.customer_id WHERE m.key = k.key) AS payloads
FROM best k"""
