"""Reference SQL (DuckDB dialect) for a full load of the seven feeds,
written independently of the DataFrame code.

``STORED_TABLES_SQL`` is a ``WITH`` clause defining the eleven stored tables
from the feed views; a query appends its ``SELECT``. Sequential rules (one
landing pad per location and name, manifests stopping at the first refusal)
are written as recursive CTEs that visit records one by one, the plain model
that the distributed implementation must agree with. Ids follow the loader's
scheme: ``ord - min(ord) + 1`` per feed, above the previous high water.
"""

from __future__ import annotations

from launchlake.operators.normalize_sql import (
    CORE_STATUS_SQL,
    FLATTEN_LANDING_PADS_SQL,
    FLATTEN_LAUNCH_PADS_SQL,
    capacity_sql,
    parse_iso_sql,
)

AS_OF_SQL = "TIMESTAMP '2027-01-01 00:00:00'"
_STATUS = "('active', 'retired', 'destroyed', 'unknown')"


def fits(col: str, n: int) -> str:
    return f"length(rtrim({col}, ' ')) <= {n}"


def first_per(key: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ord) = 1"


STORED_TABLES_SQL = f"""
WITH RECURSIVE
r_staged AS (
  SELECT ord, rocket_id AS name, rocket_name AS full_name, active, company, country, mass.kg AS weight,
         {capacity_sql('leo')} AS leo, {capacity_sql('mars')} AS mars
  FROM rocket_feed
),
rockets AS (
  SELECT ord - (SELECT min(ord) FROM rocket_feed) + 1 AS id, left(name, 20) AS name, left(full_name, 50) AS full_name,
         active, left(company, 100) AS company, left(country, 50) AS country, CAST(weight AS FLOAT) AS weight,
         CAST(leo AS FLOAT) AS leo_payload_weight, CAST(mars AS FLOAT) AS mars_payload_weight, ord
  FROM r_staged
  WHERE name IS NOT NULL AND full_name IS NOT NULL AND active IS NOT NULL AND company IS NOT NULL
    AND country IS NOT NULL AND weight IS NOT NULL AND leo IS NOT NULL
    AND {fits('name', 20)} AND {fits('full_name', 50)} AND {fits('company', 100)} AND {fits('country', 50)}
  {first_per('left(name, 20)')}
),
c_staged AS (
  SELECT ord, core_serial AS serial_id, {CORE_STATUS_SQL} AS status, original_launch AS text,
         {parse_iso_sql('original_launch')} AS original_launch, reuse_count
  FROM core_feed
),
cores AS (
  SELECT ord - (SELECT min(ord) FROM core_feed) + 1 AS id, left(serial_id, 10) AS serial_id, status,
         original_launch, reuse_count, ord
  FROM c_staged
  WHERE serial_id IS NOT NULL AND status IN {_STATUS} AND reuse_count IS NOT NULL AND {fits('serial_id', 10)}
    AND (text IS NULL OR original_launch IS NOT NULL)
  {first_per('left(serial_id, 10)')}
),
lp_staged AS ({FLATTEN_LAUNCH_PADS_SQL}),
lp_creators AS (
  SELECT min(ord) AS ord FROM lp_staged
  WHERE location_name IS NOT NULL AND region IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND {fits('location_name', 100)} AND {fits('region', 50)}
  GROUP BY lat, lon
),
lp_locations AS (
  SELECT ord - (SELECT min(ord) FROM launchpad_feed) + 1 AS id, left(location_name, 100) AS full_name,
         left(region, 50) AS region, lat, lon
  FROM lp_staged WHERE ord IN (SELECT ord FROM lp_creators)
),
lp_high_water AS (SELECT coalesce(max(ord) - min(ord) + 1, 0) AS hw FROM launchpad_feed),
launch_pads_loaded AS (
  SELECT ord - (SELECT min(ord) FROM launchpad_feed) + 1 AS id, left(name, 20) AS name,
         left(full_name, 50) AS full_name, status, attempted_launches, successful_launches, ord
  FROM lp_staged
  WHERE ord IN (SELECT ord FROM lp_creators) AND name IS NOT NULL AND full_name IS NOT NULL
    AND status IN {_STATUS} AND attempted_launches IS NOT NULL AND successful_launches IS NOT NULL
    AND successful_launches <= attempted_launches AND {fits('name', 20)} AND {fits('full_name', 50)}
  {first_per('left(name, 20)')}
),
ld_staged AS ({FLATTEN_LANDING_PADS_SQL}),
ld_creators AS (
  SELECT min(ord) AS ord FROM ld_staged s
  WHERE location_name IS NOT NULL AND region IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND {fits('location_name', 100)} AND {fits('region', 50)}
    AND NOT EXISTS (SELECT 1 FROM lp_locations l WHERE l.lat = s.lat AND l.lon = s.lon)
  GROUP BY lat, lon
),
locations AS (
  SELECT * FROM lp_locations
  UNION ALL
  SELECT (SELECT hw FROM lp_high_water) + ord - (SELECT min(ord) FROM landpad_feed) + 1, left(location_name, 100),
         left(region, 50), lat, lon
  FROM ld_staged WHERE ord IN (SELECT ord FROM ld_creators)
),
ld_candidates AS (
  SELECT s.*, l.id AS location_id, left(s.name, 20) AS key, row_number() OVER (ORDER BY s.ord) AS rn
  FROM ld_staged s JOIN locations l ON l.lat = s.lat AND l.lon = s.lon
    AND l.id - (SELECT hw FROM lp_high_water) + (SELECT min(ord) FROM landpad_feed) - 1 <= s.ord
  WHERE s.name IS NOT NULL AND s.full_name IS NOT NULL AND s.status IN {_STATUS}
    AND s.landing_type IN ('asds', 'rtls') AND s.attempted_landings IS NOT NULL
    AND s.successful_landings IS NOT NULL AND s.successful_landings <= s.attempted_landings
    AND {fits('s.name', 20)} AND {fits('s.full_name', 50)}
),
ld_walk AS (
  SELECT 0 AS rn, CAST([] AS BIGINT[]) AS locs, CAST([] AS VARCHAR[]) AS names, CAST([] AS BIGINT[]) AS accepted
  UNION ALL
  SELECT c.rn,
         CASE WHEN ok THEN list_append(w.locs, c.location_id) ELSE w.locs END,
         CASE WHEN ok THEN list_append(w.names, c.key) ELSE w.names END,
         CASE WHEN ok THEN list_append(w.accepted, c.ord) ELSE w.accepted END
  FROM ld_walk w JOIN ld_candidates c ON c.rn = w.rn + 1,
       LATERAL (SELECT NOT list_contains(w.locs, c.location_id) AND NOT list_contains(w.names, c.key) AS ok)
),
landing_pads AS (
  SELECT location_id AS id, key AS name, left(full_name, 50) AS full_name, status, landing_type,
         attempted_landings, successful_landings, ord
  FROM ld_candidates
  WHERE list_contains((SELECT accepted FROM ld_walk ORDER BY rn DESC LIMIT 1), ord)
),
p_staged AS (
  SELECT ord, payload_id AS name, payload_type AS type, coalesce(payload_mass_kg, 0.0) AS weight,
         manufacturer, nationality, customers
  FROM payload_feed
),
p_accepted AS (
  SELECT ord - (SELECT min(ord) FROM payload_feed) + 1 AS id, left(name, 50) AS name, left(type, 50) AS type,
         CAST(weight AS FLOAT) AS weight, left(manufacturer, 100) AS manufacturer, left(nationality, 50) AS nationality,
         list_transform(customers, lambda c: left(c, 50)) AS customers, ord
  FROM p_staged
  WHERE name IS NOT NULL AND type IS NOT NULL AND manufacturer IS NOT NULL
    AND {fits('name', 50)} AND {fits('type', 50)} AND {fits('manufacturer', 100)}
    AND (nationality IS NULL OR {fits('nationality', 50)})
    AND customers IS NOT NULL AND len(customers) > 0
    AND len(list_filter(customers, lambda c: c IS NULL)) = 0
    AND len(list_filter(customers, lambda c: length(rtrim(c, ' ')) > 50)) = 0
    AND len(list_distinct(list_transform(customers, lambda c: left(c, 50)))) = len(customers)
  {first_per('left(name, 50)')}
),
p_listed AS (
  SELECT id AS payload_id, ord, nationality, generate_subscripts(customers, 1) - 1 AS pos, unnest(customers) AS name
  FROM p_accepted
),
payload_customers AS (
  SELECT 1 + (ord - (SELECT min(ord) FROM payload_feed))
             * (SELECT greatest(coalesce(max(len(customers)), 1), 1) FROM payload_feed) + pos AS id,
         name, nationality
  FROM p_listed
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY ord, pos) = 1
),
payload_belonging AS (
  SELECT l.payload_id, c.id AS customer_id, l.pos FROM p_listed l JOIN payload_customers c USING (name)
),
m_staged AS (
  SELECT m.ord, m.mission_id AS name, m.mission_name AS full_name, m.payload_ids, p.id AS some_payload_id
  FROM mission_feed m LEFT JOIN p_accepted p ON p.name = m.payload_ids[1]
),
missions AS (
  SELECT ord - (SELECT min(ord) FROM mission_feed) + 1 AS id, left(name, 20) AS name,
         left(full_name, 100) AS full_name, some_payload_id, ord, payload_ids
  FROM m_staged
  WHERE name IS NOT NULL AND full_name IS NOT NULL AND {fits('name', 20)} AND {fits('full_name', 100)}
    AND payload_ids IS NOT NULL AND len(payload_ids) > 0 AND some_payload_id IS NOT NULL
  {first_per('left(name, 20)')}
),
p_missions AS (
  SELECT p.id AS payload_id, arg_max(m.id, m.ord) AS mission_id
  FROM (SELECT id, ord, unnest(list_distinct(payload_ids)) AS name FROM missions) m
  JOIN p_accepted p ON p.name = m.name
  GROUP BY p.id
),
l_staged AS (
  SELECT ord, mission_name AS full_name, launch_date_utc, static_fire_date_utc,
         {parse_iso_sql('launch_date_utc')} AS launch_date, launch_success,
         {parse_iso_sql('static_fire_date_utc')} AS static_fire_date,
         rocket.rocket_id AS rocket_name, launch_site.site_id AS launch_pad_name,
         rocket.first_stage.cores AS cores,
         list_transform(rocket.second_stage.payloads, lambda p: p.payload_id) AS manifest
  FROM launch_feed
),
l_cores AS (
  SELECT ord, generate_subscripts(cores, 1) - 1 AS pos, unnest(cores) AS core FROM l_staged WHERE len(cores) > 0
),
l_core_ids AS (
  SELECT lc.ord, lc.pos, c.id AS core_id, lc.core.land_success AS land_success, lp.id AS landing_pad_id
  FROM l_cores lc
  LEFT JOIN cores c ON c.serial_id = lc.core.core_serial
  LEFT JOIN landing_pads lp ON lp.name = lc.core.landing_vehicle
),
l_valid AS (
  SELECT s.*, r.id AS rocket_id, pad.id AS launch_pad_id,
         (SELECT core_id FROM l_core_ids i WHERE i.ord = s.ord AND i.pos = 0) AS some_core_id
  FROM l_staged s
  JOIN rockets r ON r.name = s.rocket_name
  JOIN launch_pads_loaded pad ON pad.name = s.launch_pad_name
  WHERE s.full_name IS NOT NULL AND s.launch_date IS NOT NULL
    AND (s.static_fire_date_utc IS NULL OR s.static_fire_date IS NOT NULL)
    AND (s.static_fire_date IS NULL OR s.static_fire_date < s.launch_date)
    AND s.cores IS NOT NULL AND len(s.cores) > 0 AND s.cores[1].landing_intent IS NOT NULL
    AND len(list_distinct(list_transform(s.cores, lambda c: c.core_serial))) = len(s.cores)
    AND len(list_filter(s.cores, lambda c: c.core_serial IS NULL)) = 0
    AND NOT EXISTS (SELECT 1 FROM l_core_ids i WHERE i.ord = s.ord AND i.core_id IS NULL)
),
l_accepted AS (
  SELECT ord - (SELECT min(ord) FROM launch_feed) + 1 AS id, * FROM l_valid WHERE {fits('full_name', 100)} {first_per('left(full_name, 100)')}
),
launches AS (
  SELECT id, left(full_name, 100) AS full_name, launch_date, launch_success, static_fire_date,
         rocket_id, launch_pad_id, some_core_id, ord
  FROM l_accepted
),
launch_cores AS (
  SELECT a.id AS launch_id, i.core_id, a.cores[1].landing_intent AS land_intent, i.land_success, i.landing_pad_id
  FROM l_accepted a JOIN l_core_ids i USING (ord)
),
pad_counted AS (
  SELECT launch_pad_id, count(*) AS attempts, count(*) FILTER (WHERE launch_success) AS successes
  FROM launches WHERE launch_date < {AS_OF_SQL} AND launch_success IS NOT NULL
  GROUP BY launch_pad_id
),
launch_pads AS (
  SELECT p.id, p.name, p.full_name, p.status,
         CAST(p.attempted_launches + coalesce(c.attempts, 0) AS INTEGER) AS attempted_launches,
         CAST(p.successful_launches + coalesce(c.successes, 0) AS INTEGER) AS successful_launches, p.ord
  FROM launch_pads_loaded p LEFT JOIN pad_counted c ON c.launch_pad_id = p.id
),
m_items AS (
  SELECT a.id AS launch_id, a.ord, i.pos, p.id AS payload_id, CAST(p.weight AS DOUBLE) AS weight,
         CAST(round_even(CAST(r.leo_payload_weight AS DOUBLE), 0) AS BIGINT) AS capacity,
         row_number() OVER (PARTITION BY a.id ORDER BY i.pos) AS rn
  FROM (SELECT id, ord, rocket_id, generate_subscripts(manifest, 1) - 1 AS pos, unnest(manifest) AS name
        FROM l_accepted WHERE len(manifest) > 0) i
  JOIN l_accepted a ON a.id = i.id
  JOIN p_accepted p ON p.name = i.name
  JOIN rockets r ON r.id = i.rocket_id
),
m_walk AS (
  SELECT launch_id, 0 AS rn, CAST(NULL AS DOUBLE) AS load, CAST([] AS BIGINT[]) AS seen, false AS stopped,
         CAST(NULL AS BIGINT) AS payload_id, CAST(NULL AS BOOLEAN) AS admitted, CAST(NULL AS BIGINT) AS ord
  FROM (SELECT DISTINCT launch_id FROM m_items)
  UNION ALL
  SELECT i.launch_id, i.rn,
         CASE WHEN ok AND NOT list_contains(w.seen, i.payload_id) THEN coalesce(w.load, 0) + i.weight ELSE w.load END,
         CASE WHEN ok THEN list_append(w.seen, i.payload_id) ELSE w.seen END,
         NOT ok, i.payload_id, ok, i.ord
  FROM m_walk w JOIN m_items i ON i.launch_id = w.launch_id AND i.rn = w.rn + 1,
       LATERAL (SELECT w.load IS NULL
                       OR round_even(round_even(w.load, 0) + i.weight, 0) <= i.capacity AS ok)
  WHERE NOT w.stopped
),
m_refused AS (SELECT DISTINCT ord FROM m_walk WHERE admitted = false),
m_attached AS (
  SELECT payload_id, arg_max(launch_id, ord) AS launch_id FROM m_walk WHERE admitted GROUP BY payload_id
),
payloads AS (
  SELECT p.id, p.name, p.type, p.weight, p.manufacturer, b.customer_id AS some_customer_id,
         pm.mission_id, ma.launch_id, p.ord
  FROM p_accepted p
  JOIN payload_belonging b ON b.payload_id = p.id AND b.pos = 0
  LEFT JOIN p_missions pm ON pm.payload_id = p.id
  LEFT JOIN m_attached ma ON ma.payload_id = p.id
),
loaded AS (
  SELECT 'rockets' AS feed, (SELECT count(*) FROM rocket_feed) AS total, (SELECT count(*) FROM rockets) AS loaded
  UNION ALL SELECT 'cores', (SELECT count(*) FROM core_feed), (SELECT count(*) FROM cores)
  UNION ALL SELECT 'launchpads', (SELECT count(*) FROM launchpad_feed), (SELECT count(*) FROM launch_pads)
  UNION ALL SELECT 'landpads', (SELECT count(*) FROM landpad_feed), (SELECT count(*) FROM landing_pads)
  UNION ALL SELECT 'payloads', (SELECT count(*) FROM payload_feed), (SELECT count(*) FROM p_accepted)
  UNION ALL SELECT 'missions', (SELECT count(*) FROM mission_feed), (SELECT count(*) FROM missions)
  UNION ALL SELECT 'launches', (SELECT count(*) FROM launch_feed),
                   (SELECT count(*) FROM launches WHERE ord NOT IN (SELECT ord FROM m_refused))
)
"""

LOAD_ALL_SQL = STORED_TABLES_SQL + "SELECT feed, total, loaded FROM loaded"

FEED_REJECTS_COUNT_SQL = STORED_TABLES_SQL + "SELECT feed, total - loaded AS rejected FROM loaded"

LOAD_ROCKETS_SQL = STORED_TABLES_SQL + """
SELECT id, name, full_name, active, company, country, weight, leo_payload_weight, mars_payload_weight FROM rockets"""

LOAD_CORES_SQL = STORED_TABLES_SQL + "SELECT id, serial_id, status, original_launch, reuse_count FROM cores"

LOAD_LAUNCH_PADS_SQL = STORED_TABLES_SQL + """
SELECT p.id, p.name, p.full_name, p.status, p.attempted_launches, p.successful_launches, l.lat, l.lon
FROM launch_pads_loaded p JOIN locations l USING (id)"""

LOAD_LANDING_PADS_SQL = STORED_TABLES_SQL + """
SELECT p.id, p.name, p.full_name, p.status, p.landing_type, p.attempted_landings, p.successful_landings, l.lat, l.lon
FROM landing_pads p JOIN locations l USING (id)"""

LOAD_PAYLOADS_SQL = STORED_TABLES_SQL + """
SELECT p.id, p.name, p.type, p.weight, p.manufacturer, p.customers[1] AS first_customer,
       CAST(NULL AS BIGINT) AS mission_id, CAST(NULL AS BIGINT) AS launch_id
FROM p_accepted p"""

UPSERT_CUSTOMERS_SQL = STORED_TABLES_SQL + "SELECT id, name, nationality FROM payload_customers"

LINK_PAYLOAD_CUSTOMERS_SQL = STORED_TABLES_SQL + """
SELECT p.name AS payload_name, l.name AS customer_name FROM p_listed l JOIN p_accepted p ON p.id = l.payload_id"""

LOAD_MISSIONS_SQL = STORED_TABLES_SQL + "SELECT id, name, full_name, payload_ids[1] AS first_payload FROM missions"

ASSIGN_PAYLOAD_MISSIONS_SQL = STORED_TABLES_SQL + """
SELECT p.name AS payload_name, m.name AS mission_name
FROM payloads p LEFT JOIN missions m ON m.id = p.mission_id"""

LOAD_LAUNCHES_SQL = STORED_TABLES_SQL + """
SELECT l.id, l.full_name, l.launch_date, l.launch_success, l.static_fire_date, a.rocket_name, a.launch_pad_name,
       a.cores[1].core_serial AS first_core
FROM launches l JOIN l_accepted a USING (id)"""

ATTACH_LAUNCH_MANIFESTS_SQL = STORED_TABLES_SQL + """
SELECT p.name AS payload_name, l.full_name AS launch_name
FROM m_attached m JOIN payloads p ON p.id = m.payload_id JOIN launches l ON l.id = m.launch_id"""

ASSIGN_SURROGATE_KEYS_SQL = STORED_TABLES_SQL + "SELECT full_name, ord, id FROM launches"

RESOLVE_NATURAL_KEYS_SQL = STORED_TABLES_SQL + """
SELECT f.ord, r.id AS rocket_id, p.id AS launch_pad_id, c.id AS core_id
FROM launch_feed f
LEFT JOIN rockets r ON r.name = f.rocket.rocket_id
LEFT JOIN launch_pads p ON p.name = f.launch_site.site_id
LEFT JOIN cores c ON c.serial_id = f.rocket.first_stage.cores[1].core_serial"""

RESOLVE_LOCATION_SQL = STORED_TABLES_SQL + """
SELECT s.ord, l.id AS location_id FROM ld_staged s LEFT JOIN locations l ON l.lat = s.lat AND l.lon = s.lon"""

_CALLS = """
, calls AS (
  SELECT * REPLACE (left(full_name, 100) AS full_name) FROM l_valid
  WHERE len(cores) = {n} AND length(rtrim(full_name, ' ')) <= 100
  QUALIFY row_number() OVER (PARTITION BY left(full_name, 100) ORDER BY ord) = 1
),
call_cores AS (
  SELECT c.ord, i.pos, lc.core.core_serial AS core_serial, c.cores[1].landing_intent AS land_intent,
         lc.core.land_success AS land_success, lp.name AS landing_pad_name
  FROM calls c JOIN l_cores lc USING (ord) JOIN l_core_ids i ON i.ord = lc.ord AND i.pos = lc.pos
  LEFT JOIN landing_pads lp ON lp.id = i.landing_pad_id
)
"""

INSERT_SINGLE_CORE_LAUNCHES_SQL = STORED_TABLES_SQL + _CALLS.format(n=1) + """
SELECT c.full_name, c.launch_date, c.launch_success, c.static_fire_date, c.rocket_name,
       c.launch_pad_name, k.core_serial, k.land_intent, k.land_success, k.landing_pad_name
FROM calls c JOIN call_cores k USING (ord)"""

INSERT_TRIPLE_CORE_LAUNCHES_SQL = STORED_TABLES_SQL + _CALLS.format(n=3) + """
SELECT c.full_name, c.launch_date, c.launch_success, c.rocket_name, c.launch_pad_name,
       CAST(k.pos AS INTEGER) AS pos, k.core_serial, k.land_intent, k.land_success, k.landing_pad_name
FROM calls c JOIN call_cores k USING (ord)"""

STREAM_LOAD_LAUNCHES_SQL = STORED_TABLES_SQL + """
SELECT l.full_name, l.launch_date, l.launch_success, l.static_fire_date, a.rocket_name, a.launch_pad_name,
       a.cores[1].core_serial AS first_core
FROM launches l JOIN l_accepted a USING (id)"""

INCREMENTAL_LOAD_SQL = STORED_TABLES_SQL + "SELECT feed, total, CAST(0 AS BIGINT) AS loaded FROM loaded"
