"""Reference SQL (DuckDB dialect) for the reports, over the stored tables of
a full load as :mod:`launchlake.plans.load_all_sql` defines them."""

from __future__ import annotations

from launchlake.plans.load_all_sql import AS_OF_SQL, STORED_TABLES_SQL

S = STORED_TABLES_SQL

LAUNCH_PADS_WITH_LOCATION_SQL = S + """
SELECT p.id, p.name, p.full_name, p.status, p.attempted_launches, p.successful_launches,
       l.full_name AS location_name, l.region, l.lat, l.lon
FROM launch_pads p JOIN locations l USING (id)"""

LANDING_PADS_WITH_LOCATION_SQL = S + """
SELECT p.id, p.name, p.full_name, p.status, p.landing_type, p.attempted_landings, p.successful_landings,
       l.full_name AS location_name, l.region, l.lat, l.lon
FROM landing_pads p JOIN locations l USING (id)"""

ORPHAN_LOCATIONS_SQL = S + """
SELECT id, full_name, region, lat, lon FROM locations l
WHERE NOT EXISTS (SELECT 1 FROM launch_pads p WHERE p.id = l.id)
  AND NOT EXISTS (SELECT 1 FROM landing_pads p WHERE p.id = l.id)"""

_LINKS = """
SELECT p.name AS payload_name, p.manufacturer, b.customer_id
FROM payloads p JOIN payload_belonging b ON b.payload_id = p.id JOIN payload_customers c ON c.id = b.customer_id"""

PAYLOAD_MANUFACTURER_SQL = S + f"SELECT payload_name, manufacturer FROM ({_LINKS})"

MANUFACTURER_PAYLOAD_COUNTS_SQL = S + f"SELECT manufacturer, count(*) AS count FROM ({_LINKS}) GROUP BY manufacturer"

TOP_MANUFACTURERS_SQL = S + f"""
, counts AS (SELECT manufacturer, count(*) AS c FROM ({_LINKS}) GROUP BY manufacturer)
SELECT manufacturer, c FROM counts WHERE c = (SELECT max(c) FROM counts)"""

MANUFACTURER_DISTINCT_PAYLOADS_SQL = S + "SELECT manufacturer, count(*) AS payloads FROM payloads GROUP BY manufacturer"

APPROX_MANUFACTURER_CUSTOMERS_SQL = S + f"""
SELECT manufacturer, CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers FROM ({_LINKS}) GROUP BY manufacturer"""

_MISSION_PAYLOADS = """
SELECT m.full_name AS mission_full_name, p.* FROM missions m JOIN payloads p ON p.mission_id = m.id"""

MISSION_PAYLOADS_SQL = S + f"SELECT mission_full_name, name, type FROM ({_MISSION_PAYLOADS})"

MISSION_LAUNCHES_SQL = S + f"""
SELECT mp.mission_full_name, l.full_name AS launch_name, mp.name AS payload_name
FROM ({_MISSION_PAYLOADS}) mp JOIN launches l ON l.id = mp.launch_id"""

MISSION_MANUFACTURERS_SQL = S + f"SELECT DISTINCT mission_full_name, manufacturer FROM ({_MISSION_PAYLOADS})"

APPROX_MISSION_MANUFACTURERS_SQL = S + f"""
SELECT mission_full_name, CAST(count(DISTINCT manufacturer) AS DOUBLE) AS manufacturers
FROM ({_MISSION_PAYLOADS}) GROUP BY mission_full_name"""

MISSION_DELIVERED_PAYLOADS_SQL = S + """
SELECT m.name, CAST((SELECT count(*) FROM payloads p JOIN launches l ON l.id = p.launch_id
                     WHERE p.mission_id = m.id AND l.launch_success) AS BIGINT) AS delivered
FROM missions m"""

_OUTCOMES = """
SELECT r.name,
       CAST(count(*) FILTER (WHERE l.launch_success) AS BIGINT) AS success,
       CAST(count(*) FILTER (WHERE NOT l.launch_success) AS BIGINT) AS fail,
       CAST(count(*) FILTER (WHERE l.launch_success IS NULL) AS BIGINT) AS unknown
FROM rockets r JOIN launches l ON l.rocket_id = r.id {cond}
GROUP BY r.name"""

ROCKET_LAUNCH_STATS_SQL = S + _OUTCOMES.format(cond="AND l.launch_success IS NOT NULL")

ROCKET_LAUNCH_OUTCOMES_SQL = S + _OUTCOMES.format(cond="")

LAUNCH_PAYLOAD_MASS_SQL = S + """
SELECT l.full_name, sum(CAST(p.weight AS DOUBLE)) AS mass
FROM launches l JOIN payloads p ON p.launch_id = l.id GROUP BY l.full_name"""

LAUNCH_CAPACITY_SQL = S + """
SELECT l.full_name, CAST(round_even(CAST(r.leo_payload_weight AS DOUBLE), 0) AS BIGINT) AS capacity
FROM launches l JOIN rockets r ON r.id = l.rocket_id"""

RECENT_LAUNCHES_SQL = S + f"SELECT full_name FROM launches WHERE launch_date > {AS_OF_SQL} - INTERVAL 60 DAY"

LATEST_LAUNCHES_SQL = S + f"""
SELECT CAST(row_number() OVER (ORDER BY launch_date DESC, id) AS INTEGER) AS rank, full_name, launch_date
FROM launches WHERE launch_date < {AS_OF_SQL} ORDER BY launch_date DESC, id LIMIT 10"""

UPCOMING_LAUNCHES_SQL = S + f"""
SELECT CAST(row_number() OVER (ORDER BY launch_date, id) AS INTEGER) AS rank, full_name, launch_date
FROM launches WHERE launch_date >= {AS_OF_SQL} ORDER BY launch_date, id LIMIT 10"""

LANDED_CORE_COUNT_SQL = S + """
SELECT l.full_name, CAST((SELECT count(*) FROM launch_cores c WHERE c.launch_id = l.id AND c.land_success) AS BIGINT)
       AS landed
FROM launches l"""

MAX_CORE_REUSE_SQL = S + "SELECT max(reuse_count) AS max_reuse_count FROM cores"

MOST_SUCCESSFUL_PADS_SQL = S + """
SELECT 'landing' AS kind, name, successful_landings AS successful, attempted_landings AS attempted
FROM landing_pads WHERE successful_landings = (SELECT max(successful_landings) FROM landing_pads)
UNION ALL
SELECT 'launch', name, successful_launches, attempted_launches
FROM launch_pads WHERE successful_launches = (SELECT max(successful_launches) FROM launch_pads)"""

_FLIGHTS = """
SELECT c.serial_id, l.full_name AS launch_name, l.launch_date, lc.land_success,
       CAST(row_number() OVER (PARTITION BY c.id ORDER BY l.launch_date, l.id) AS INTEGER) AS seq
FROM launch_cores lc JOIN cores c ON c.id = lc.core_id JOIN launches l ON l.id = lc.launch_id"""

CORE_FLIGHTS_SQL = S + f"SELECT serial_id, seq, launch_name, launch_date, land_success FROM ({_FLIGHTS})"

CORE_FLIGHT_NUMBERS_SQL = S + f"""
SELECT serial_id, launch_name, seq AS flight_number, seq > 1 AS reuse FROM ({_FLIGHTS})"""

LAUNCH_OVERVIEW_SQL = S + """
, cr AS (SELECT launch_id, count(*) AS cores, count(*) FILTER (WHERE land_success) AS landed
         FROM launch_cores GROUP BY launch_id),
  pl AS (SELECT launch_id, count(*) AS payloads, sum(CAST(weight AS DOUBLE)) AS mass
         FROM payloads WHERE launch_id IS NOT NULL GROUP BY launch_id)
SELECT l.full_name, l.launch_date, l.launch_success, r.name AS rocket_name, p.name AS launch_pad_name,
       CAST(coalesce(cr.cores, 0) AS BIGINT) AS cores, CAST(coalesce(cr.landed, 0) AS BIGINT) AS landed,
       CAST(coalesce(pl.payloads, 0) AS BIGINT) AS payloads, coalesce(pl.mass, 0.0) AS mass,
       CAST(round_even(CAST(r.leo_payload_weight AS DOUBLE), 0) AS BIGINT) AS capacity,
       round_even(coalesce(pl.mass, 0.0), 0) > round_even(CAST(r.leo_payload_weight AS DOUBLE), 0) AS over_capacity
FROM launches l
LEFT JOIN rockets r ON r.id = l.rocket_id
LEFT JOIN launch_pads p ON p.id = l.launch_pad_id
LEFT JOIN cr ON cr.launch_id = l.id
LEFT JOIN pl ON pl.launch_id = l.id"""

PAD_COUNTER_RECONCILIATION_SQL = S + f"""
, counted AS (SELECT launch_pad_id, count(*) AS a, count(*) FILTER (WHERE launch_success) AS s
              FROM launches WHERE launch_date < {AS_OF_SQL} AND launch_success IS NOT NULL GROUP BY launch_pad_id)
SELECT p.name, f.attempted_launches AS feed_attempted, f.successful_launches AS feed_successful,
       CAST(coalesce(c.a, 0) AS BIGINT) AS counted_attempted, CAST(coalesce(c.s, 0) AS BIGINT) AS counted_successful,
       p.attempted_launches, p.successful_launches
FROM launch_pads p JOIN launchpad_feed f ON f.ord = p.ord LEFT JOIN counted c ON c.launch_pad_id = p.id"""

LANDING_PAD_COUNTERS_SQL = S + """
, flights AS (SELECT landing_pad_id, count(*) AS n, count(*) FILTER (WHERE land_success) AS landed
              FROM launch_cores WHERE land_success IS NOT NULL GROUP BY landing_pad_id)
SELECT p.name, p.attempted_landings, p.successful_landings,
       CAST(coalesce(f.n, 0) AS BIGINT) AS flights, CAST(coalesce(f.landed, 0) AS BIGINT) AS landed
FROM landing_pads p LEFT JOIN flights f ON f.landing_pad_id = p.id"""

CORE_REUSE_RECONCILIATION_SQL = S + """
, flights AS (SELECT core_id, count(*) AS n FROM launch_cores GROUP BY core_id)
SELECT c.serial_id, c.reuse_count, CAST(coalesce(f.n, 0) AS BIGINT) AS flights,
       CAST(greatest(coalesce(f.n, 0) - 1, 0) AS BIGINT) AS derived_reuse,
       c.reuse_count = greatest(coalesce(f.n, 0) - 1, 0) AS matches
FROM cores c LEFT JOIN flights f ON f.core_id = c.id"""

CORE_TURNAROUND_SQL = S + f"""
, flights AS ({_FLIGHTS.replace("SELECT c.serial_id,", "SELECT c.id AS core_id, c.serial_id,")})
SELECT f.serial_id, f.seq, f.launch_name, p.launch_name AS previous_launch_name,
       CAST(date_diff('day', CAST(p.launch_date AS DATE), CAST(f.launch_date AS DATE)) AS BIGINT) AS days
FROM flights f JOIN flights p ON p.core_id = f.core_id AND p.seq = f.seq - 1"""

PAD_OUTCOMES_BY_YEAR_SQL = S + f"""
SELECT p.name, CAST(year(l.launch_date) AS INTEGER) AS year, count(*) AS attempts,
       count(*) FILTER (WHERE l.launch_success) AS successes
FROM launches l JOIN launch_pads p ON p.id = l.launch_pad_id
WHERE l.launch_date < {AS_OF_SQL} AND l.launch_success IS NOT NULL
GROUP BY p.name, year(l.launch_date)"""

CUSTOMER_NATIONALITY_CONFLICTS_SQL = S + """
, stated AS (
  SELECT b.customer_id, f.nationality
  FROM payloads p JOIN payload_feed f ON f.ord = p.ord JOIN payload_belonging b ON b.payload_id = p.id
)
SELECT c.name, c.nationality, v.variants, v.payloads
FROM (SELECT customer_id, count(DISTINCT coalesce(nationality, chr(0))) AS variants, count(*) AS payloads
      FROM stated GROUP BY customer_id) v
JOIN payload_customers c ON c.id = v.customer_id
WHERE v.variants > 1"""
