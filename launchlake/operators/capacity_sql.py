"""Reference SQL (DuckDB dialect) for payload requests, over the stored
tables of a full load. The capacity check is the plain sequential model: a
recursive walk over each launch's requests in ``ord`` order."""

from __future__ import annotations

from launchlake.plans.load_all_sql import STORED_TABLES_SQL


def decided_requests_sql(strict: bool = False) -> str:
    """A ``WITH`` clause over the stored tables that ends with ``req``, ``valid`` and the ``walk`` over them."""
    initial_load = "coalesce(i.load, 0.0)" if strict else "i.load"
    return STORED_TABLES_SQL + f"""
, launch_caps AS (
  SELECT l.id AS launch_id, l.full_name,
         CAST(round_even(CAST(r.leo_payload_weight AS DOUBLE), 0) AS BIGINT) AS capacity
  FROM launches l JOIN rockets r ON r.id = l.rocket_id
),
req AS (
  SELECT q.ord, c.launch_id, c.capacity, p.id AS payload_id, CAST(p.weight AS DOUBLE) AS weight,
         CASE WHEN c.launch_id IS NULL THEN 'no_launch' WHEN p.id IS NULL THEN 'no_payload' END AS outcome
  FROM payload_requests q
  LEFT JOIN launch_caps c ON c.full_name = q.launch_name
  LEFT JOIN payloads p ON p.name = q.payload_name
),
valid AS (SELECT *, row_number() OVER (PARTITION BY launch_id ORDER BY ord) AS rn FROM req WHERE outcome IS NULL),
initial AS (
  SELECT launch_id, sum(CAST(weight AS DOUBLE)) AS load, list(id) AS seen
  FROM payloads WHERE launch_id IS NOT NULL GROUP BY launch_id
),
walk AS (
  SELECT v.launch_id, 0 AS rn, {initial_load} AS load, coalesce(i.seen, CAST([] AS BIGINT[])) AS seen,
         CAST(NULL AS BIGINT) AS ord, CAST(NULL AS VARCHAR) AS outcome
  FROM (SELECT DISTINCT launch_id FROM valid) v LEFT JOIN initial i USING (launch_id)
  UNION ALL
  SELECT w.launch_id, v.rn,
         CASE WHEN ok AND NOT list_contains(w.seen, v.payload_id) THEN coalesce(w.load, 0.0) + v.weight ELSE w.load END,
         CASE WHEN ok AND NOT list_contains(w.seen, v.payload_id) THEN list_append(w.seen, v.payload_id) ELSE w.seen END,
         v.ord, CASE WHEN ok THEN 'admitted' ELSE 'refused' END
  FROM walk w JOIN valid v ON v.launch_id = w.launch_id AND v.rn = w.rn + 1,
       LATERAL (SELECT w.load IS NULL OR round_even(round_even(w.load, 0) + v.weight, 0) <= v.capacity AS ok)
)
"""


_OUTCOMES = """
SELECT ord, outcome FROM req WHERE outcome IS NOT NULL
UNION ALL
SELECT ord, outcome FROM walk WHERE rn > 0"""

ATTACH_PAYLOADS_CHECKED_SQL = decided_requests_sql() + _OUTCOMES

ATTACH_PAYLOADS_CHECKED_STRICT_SQL = decided_requests_sql(strict=True) + _OUTCOMES

ATTACH_PAYLOADS_SQL = STORED_TABLES_SQL + """
, latest AS (
  SELECT payload_name, arg_max(launch_name, ord) AS launch_name
  FROM payload_requests WHERE payload_name IS NOT NULL GROUP BY payload_name
)
SELECT p.name AS payload_name,
       CASE WHEN lt.payload_name IS NOT NULL THEN moved.full_name ELSE kept.full_name END AS launch_name
FROM payloads p
LEFT JOIN latest lt ON lt.payload_name = p.name
LEFT JOIN launches moved ON moved.full_name = lt.launch_name
LEFT JOIN launches kept ON kept.id = p.launch_id"""
