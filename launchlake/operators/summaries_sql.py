"""Reference SQL (DuckDB dialect) for launch histories, summaries, documents and customer statements."""

from __future__ import annotations

from launchlake.plans.load_all_sql import AS_OF_SQL, STORED_TABLES_SQL

LAUNCH_HISTORY_SQL = """
WITH events AS (
  SELECT *, CASE WHEN op = 'delete' THEN before.launch_name ELSE after.launch_name END AS name
  FROM (SELECT DISTINCT ON (change_id) * FROM launch_changes ORDER BY change_id)
),
placed AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY name ORDER BY changed_at, change_id) AS valid_to
  FROM events WHERE name IS NOT NULL
)
SELECT change_id, after.launch_name, after.site_id, after.launch_date, after.launch_success, changed_at AS valid_from, valid_to
FROM placed WHERE op <> 'delete'"""

LAUNCH_YEARBOOK_SQL = STORED_TABLES_SQL + f"""
, past AS (
  SELECT l.id, year(l.launch_date) AS year, r.company, l.launch_success AS won,
         (SELECT count(*) FROM launch_cores c WHERE c.launch_id = l.id AND c.land_success) AS landed
  FROM launches l JOIN rockets r ON r.id = l.rocket_id WHERE l.launch_date < {AS_OF_SQL}
),
cargo AS (SELECT past.*, p.id AS payload_id, CAST(p.weight AS DOUBLE) AS weight FROM past JOIN payloads p ON p.launch_id = past.id WHERE won),
a AS (
  SELECT year, company, count(*) AS launches, count(*) FILTER (WHERE won) AS successes, count(*) FILTER (WHERE NOT won) AS failures,
         sum(landed) AS landed FROM past GROUP BY GROUPING SETS ((year, company), (year), ())
),
b AS (SELECT year, company, count(*) AS delivered, sum(weight) AS mass FROM cargo GROUP BY GROUPING SETS ((year, company), (year), ())),
c AS (
  SELECT year, company, count(DISTINCT customer_id) AS customers FROM cargo JOIN payload_belonging USING (payload_id)
  GROUP BY GROUPING SETS ((year, company), (year), ())
)
SELECT a.year, a.company, launches, successes, failures, CAST(landed AS BIGINT) AS landed, coalesce(delivered, 0) AS delivered, coalesce(mass, 0.0) AS mass,
       coalesce(customers, 0) AS customers
FROM a LEFT JOIN b ON b.year IS NOT DISTINCT FROM a.year AND b.company IS NOT DISTINCT FROM a.company
LEFT JOIN c ON c.year IS NOT DISTINCT FROM a.year AND c.company IS NOT DISTINCT FROM a.company
WHERE launches > 0"""

LAUNCH_TRACK_RECORD_SQL = STORED_TABLES_SQL + f"""
, past AS (SELECT * FROM launches WHERE launch_date < {AS_OF_SQL}),
r AS (
  SELECT l.id, count(e.launch_success) AS n, count(*) FILTER (WHERE e.launch_success) AS ok, max(e.launch_date) FILTER (WHERE NOT e.launch_success) AS failed
  FROM launches l LEFT JOIN past e ON e.rocket_id = l.rocket_id AND e.launch_date < l.launch_date GROUP BY l.id
),
p AS (
  SELECT l.id, count(e.launch_success) AS n, count(*) FILTER (WHERE e.launch_success) AS ok
  FROM launches l LEFT JOIN past e ON e.launch_pad_id = l.launch_pad_id AND e.launch_date < l.launch_date GROUP BY l.id
),
c AS (
  SELECT l.id, count(o.land_success) AS n, count(*) FILTER (WHERE o.land_success) AS ok
  FROM launches l JOIN launch_cores mine ON mine.launch_id = l.id
  JOIN launch_cores o ON o.core_id = mine.core_id JOIN past e ON e.id = o.launch_id AND e.launch_date < l.launch_date GROUP BY l.id
)
SELECT l.full_name, l.launch_date, l.launch_success, r.n AS rocket_flights, r.ok AS rocket_successes, r.failed AS rocket_last_failure,
       p.n AS pad_flights, p.ok AS pad_successes, coalesce(c.n, 0) AS core_attempts, coalesce(c.ok, 0) AS core_landings
FROM launches l JOIN r USING (id) JOIN p USING (id) LEFT JOIN c USING (id)"""

LAUNCH_DOCUMENTS_SQL = STORED_TABLES_SQL + """
, flights AS (
  SELECT lc.launch_id, c.serial_id, lc.land_success, ld.name AS landing_pad_name,
         CAST(row_number() OVER (PARTITION BY lc.core_id ORDER BY l.launch_date, l.id) AS INTEGER) AS flight_number
  FROM launch_cores lc JOIN launches l ON l.id = lc.launch_id JOIN cores c ON c.id = lc.core_id LEFT JOIN landing_pads ld ON ld.id = lc.landing_pad_id
),
core_lists AS (
  SELECT launch_id, list({'serial_id': serial_id, 'flight_number': flight_number, 'land_success': land_success, 'landing_pad_name': landing_pad_name}
                         ORDER BY serial_id) AS cores
  FROM flights GROUP BY launch_id
),
served AS (SELECT b.payload_id, list(c.name ORDER BY c.name) AS customers FROM payload_belonging b JOIN payload_customers c ON c.id = b.customer_id GROUP BY b.payload_id),
payload_lists AS (
  SELECT p.launch_id, list({'name': p.name, 'type': p.type, 'weight': p.weight, 'mission_name': m.name, 'customers': s.customers} ORDER BY p.name) AS payloads
  FROM payloads p JOIN served s ON s.payload_id = p.id LEFT JOIN missions m ON m.id = p.mission_id WHERE p.launch_id IS NOT NULL GROUP BY p.launch_id
)
SELECT l.full_name, l.launch_date, l.launch_success, r.name AS rocket_name, lp.name AS launch_pad_name, o.region, c.cores, coalesce(p.payloads, []) AS payloads
FROM launches l JOIN rockets r ON r.id = l.rocket_id JOIN launch_pads lp ON lp.id = l.launch_pad_id JOIN locations o ON o.id = lp.id
JOIN core_lists c ON c.launch_id = l.id LEFT JOIN payload_lists p ON p.launch_id = l.id"""

CUSTOMER_STATEMENTS_SQL = STORED_TABLES_SQL + f"""
, fate AS (
  SELECT b.customer_id, CAST(p.weight AS DOUBLE) AS weight, l.launch_date,
         CASE WHEN l.id IS NULL THEN 'waiting' WHEN l.launch_success THEN 'delivered' WHEN NOT l.launch_success THEN 'lost'
              WHEN l.launch_date < {AS_OF_SQL} THEN 'unreported' ELSE 'planned' END AS status
  FROM payload_belonging b JOIN payloads p ON p.id = b.payload_id LEFT JOIN launches l ON l.id = p.launch_id
)
SELECT c.name AS customer, count(*) FILTER (WHERE status = 'delivered') AS delivered, count(*) FILTER (WHERE status = 'lost') AS lost,
       count(*) FILTER (WHERE status = 'unreported') AS unreported, count(*) FILTER (WHERE status = 'planned') AS planned,
       count(*) FILTER (WHERE status = 'waiting') AS waiting, coalesce(sum(weight) FILTER (WHERE status = 'delivered'), 0.0) AS delivered_mass,
       min(launch_date) FILTER (WHERE status = 'planned') AS next_launch
FROM fate JOIN payload_customers c ON c.id = fate.customer_id GROUP BY c.name"""
