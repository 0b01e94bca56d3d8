"""Every query with reference SQL returns the same rows as its DuckDB query."""

import pytest

from launchlake.operators import audits_sql, capacity_sql, changes_sql, normalize_sql, reports_sql, summaries_sql
from launchlake.plans import jobs, load_all_sql, updates_sql
from launchlake.streaming import jobs as stream_jobs
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import feeds_dir

CHECKED = {
    "flatten_rockets": (jobs.flatten_rockets, normalize_sql.FLATTEN_ROCKETS_SQL),
    "rocket_capacities": (jobs.rocket_capacities, normalize_sql.ROCKET_CAPACITIES_SQL),
    "normalize_cores": (jobs.normalize_cores, normalize_sql.NORMALIZE_CORES_SQL),
    "flatten_launch_pads": (jobs.flatten_launch_pads, normalize_sql.FLATTEN_LAUNCH_PADS_SQL),
    "flatten_landing_pads": (jobs.flatten_landing_pads, normalize_sql.FLATTEN_LANDING_PADS_SQL),
    "normalize_payloads": (jobs.normalize_payloads, normalize_sql.NORMALIZE_PAYLOADS_SQL),
    "explode_mission_payloads": (jobs.explode_mission_payloads, normalize_sql.EXPLODE_MISSION_PAYLOADS_SQL),
    "flatten_launches": (jobs.flatten_launches, normalize_sql.FLATTEN_LAUNCHES_SQL),
    "explode_launch_cores": (jobs.explode_launch_cores, normalize_sql.EXPLODE_LAUNCH_CORES_SQL),
    "explode_launch_payloads": (jobs.explode_launch_payloads, normalize_sql.EXPLODE_LAUNCH_PAYLOADS_SQL),
    "audit_required": (jobs.audit_required, audits_sql.AUDIT_REQUIRED_SQL),
    "audit_lengths": (jobs.audit_lengths, audits_sql.AUDIT_LENGTHS_SQL),
    "audit_enums": (jobs.audit_enums, audits_sql.AUDIT_ENUMS_SQL),
    "audit_unique_keys": (jobs.audit_unique_keys, audits_sql.AUDIT_UNIQUE_KEYS_SQL),
    "audit_foreign_keys": (jobs.audit_foreign_keys, audits_sql.AUDIT_FOREIGN_KEYS_SQL),
    "audit_mandatory_children": (jobs.audit_mandatory_children, audits_sql.AUDIT_MANDATORY_CHILDREN_SQL),
    "audit_pad_counters": (jobs.audit_pad_counters, audits_sql.AUDIT_PAD_COUNTERS_SQL),
    "audit_launch_dates": (jobs.audit_launch_dates, audits_sql.AUDIT_LAUNCH_DATES_SQL),
    "audit_all": (jobs.audit_all, audits_sql.AUDIT_ALL_SQL),
    "load_all": (jobs.load_all, load_all_sql.LOAD_ALL_SQL),
    "load_rockets": (jobs.load_rockets, load_all_sql.LOAD_ROCKETS_SQL),
    "load_cores": (jobs.load_cores, load_all_sql.LOAD_CORES_SQL),
    "load_launch_pads": (jobs.load_launch_pads, load_all_sql.LOAD_LAUNCH_PADS_SQL),
    "load_landing_pads": (jobs.load_landing_pads, load_all_sql.LOAD_LANDING_PADS_SQL),
    "load_payloads": (jobs.load_payloads, load_all_sql.LOAD_PAYLOADS_SQL),
    "upsert_customers": (jobs.upsert_customers, load_all_sql.UPSERT_CUSTOMERS_SQL),
    "link_payload_customers": (jobs.link_payload_customers, load_all_sql.LINK_PAYLOAD_CUSTOMERS_SQL),
    "load_missions": (jobs.load_missions, load_all_sql.LOAD_MISSIONS_SQL),
    "assign_payload_missions": (jobs.assign_payload_missions, load_all_sql.ASSIGN_PAYLOAD_MISSIONS_SQL),
    "load_launches": (jobs.load_launches, load_all_sql.LOAD_LAUNCHES_SQL),
    "attach_launch_manifests": (jobs.attach_launch_manifests, load_all_sql.ATTACH_LAUNCH_MANIFESTS_SQL),
    "assign_surrogate_keys": (jobs.assign_surrogate_keys, load_all_sql.ASSIGN_SURROGATE_KEYS_SQL),
    "resolve_natural_keys": (jobs.resolve_natural_keys, load_all_sql.RESOLVE_NATURAL_KEYS_SQL),
    "resolve_location": (jobs.resolve_location, load_all_sql.RESOLVE_LOCATION_SQL),
    "insert_single_core_launches": (jobs.insert_single_core_launches, load_all_sql.INSERT_SINGLE_CORE_LAUNCHES_SQL),
    "insert_triple_core_launches": (jobs.insert_triple_core_launches, load_all_sql.INSERT_TRIPLE_CORE_LAUNCHES_SQL),
    "incremental_load": (jobs.incremental_load, load_all_sql.INCREMENTAL_LOAD_SQL),
    "attach_payloads_checked": (jobs.attach_payloads_checked, capacity_sql.ATTACH_PAYLOADS_CHECKED_SQL),
    "attach_payloads_checked_strict": (
        jobs.attach_payloads_checked_strict,
        capacity_sql.ATTACH_PAYLOADS_CHECKED_STRICT_SQL,
    ),
    "attach_payloads": (jobs.attach_payloads, capacity_sql.ATTACH_PAYLOADS_SQL),
    "pad_counters_on_insert": (jobs.pad_counters_on_insert, changes_sql.PAD_COUNTERS_ON_INSERT_SQL),
    "pad_counters_on_delete": (jobs.pad_counters_on_delete, changes_sql.PAD_COUNTERS_ON_DELETE_SQL),
    "pad_counters_on_update": (jobs.pad_counters_on_update, changes_sql.PAD_COUNTERS_ON_UPDATE_SQL),
    "pad_counters_legacy_update": (jobs.pad_counters_legacy_update, changes_sql.PAD_COUNTERS_LEGACY_UPDATE_SQL),
    "delete_launches": (jobs.delete_launches, changes_sql.DELETE_LAUNCHES_SQL),
    "delete_locations": (jobs.delete_locations, changes_sql.DELETE_LOCATIONS_SQL),
    "stream_pad_counters": (stream_jobs.stream_pad_counters, changes_sql.STREAM_PAD_COUNTERS_SQL),
    "stream_landing_counters": (stream_jobs.stream_landing_counters, changes_sql.STREAM_LANDING_COUNTERS_SQL),
    "stream_launch_board": (stream_jobs.stream_launch_board, changes_sql.STREAM_LAUNCH_BOARD_SQL),
    "stream_load_launches": (stream_jobs.stream_load_launches, load_all_sql.STREAM_LOAD_LAUNCHES_SQL),
    "launch_pads_with_location": (jobs.launch_pads_with_location, reports_sql.LAUNCH_PADS_WITH_LOCATION_SQL),
    "landing_pads_with_location": (jobs.landing_pads_with_location, reports_sql.LANDING_PADS_WITH_LOCATION_SQL),
    "orphan_locations": (jobs.orphan_locations, reports_sql.ORPHAN_LOCATIONS_SQL),
    "payload_manufacturer": (jobs.payload_manufacturer, reports_sql.PAYLOAD_MANUFACTURER_SQL),
    "manufacturer_payload_counts": (jobs.manufacturer_payload_counts, reports_sql.MANUFACTURER_PAYLOAD_COUNTS_SQL),
    "top_manufacturers": (jobs.top_manufacturers, reports_sql.TOP_MANUFACTURERS_SQL),
    "manufacturer_distinct_payloads": (
        jobs.manufacturer_distinct_payloads,
        reports_sql.MANUFACTURER_DISTINCT_PAYLOADS_SQL,
    ),
    "mission_payloads": (jobs.mission_payloads, reports_sql.MISSION_PAYLOADS_SQL),
    "mission_launches": (jobs.mission_launches, reports_sql.MISSION_LAUNCHES_SQL),
    "mission_manufacturers": (jobs.mission_manufacturers, reports_sql.MISSION_MANUFACTURERS_SQL),
    "mission_delivered_payloads": (jobs.mission_delivered_payloads, reports_sql.MISSION_DELIVERED_PAYLOADS_SQL),
    "rocket_launch_stats": (jobs.rocket_launch_stats, reports_sql.ROCKET_LAUNCH_STATS_SQL),
    "rocket_launch_outcomes": (jobs.rocket_launch_outcomes, reports_sql.ROCKET_LAUNCH_OUTCOMES_SQL),
    "launch_payload_mass": (jobs.launch_payload_mass, reports_sql.LAUNCH_PAYLOAD_MASS_SQL),
    "launch_capacity": (jobs.launch_capacity, reports_sql.LAUNCH_CAPACITY_SQL),
    "recent_launches": (jobs.recent_launches, reports_sql.RECENT_LAUNCHES_SQL),
    "latest_launches": (jobs.latest_launches, reports_sql.LATEST_LAUNCHES_SQL),
    "upcoming_launches": (jobs.upcoming_launches, reports_sql.UPCOMING_LAUNCHES_SQL),
    "landed_core_count": (jobs.landed_core_count, reports_sql.LANDED_CORE_COUNT_SQL),
    "max_core_reuse": (jobs.max_core_reuse, reports_sql.MAX_CORE_REUSE_SQL),
    "most_successful_pads": (jobs.most_successful_pads, reports_sql.MOST_SUCCESSFUL_PADS_SQL),
    "core_flights": (jobs.core_flights, reports_sql.CORE_FLIGHTS_SQL),
    "core_flight_numbers": (jobs.core_flight_numbers, reports_sql.CORE_FLIGHT_NUMBERS_SQL),
    "launch_overview": (jobs.launch_overview, reports_sql.LAUNCH_OVERVIEW_SQL),
    "pad_counter_reconciliation": (jobs.pad_counter_reconciliation, reports_sql.PAD_COUNTER_RECONCILIATION_SQL),
    "landing_pad_counters": (jobs.landing_pad_counters, reports_sql.LANDING_PAD_COUNTERS_SQL),
    "core_reuse_reconciliation": (jobs.core_reuse_reconciliation, reports_sql.CORE_REUSE_RECONCILIATION_SQL),
    "core_turnaround": (jobs.core_turnaround, reports_sql.CORE_TURNAROUND_SQL),
    "pad_outcomes_by_year": (jobs.pad_outcomes_by_year, reports_sql.PAD_OUTCOMES_BY_YEAR_SQL),
    "customer_nationality_conflicts": (
        jobs.customer_nationality_conflicts,
        reports_sql.CUSTOMER_NATIONALITY_CONFLICTS_SQL,
    ),
    "apply_pending_requests": (jobs.apply_pending_requests, updates_sql.APPLY_PENDING_REQUESTS_SQL),
    "restate_launches": (jobs.restate_launches, updates_sql.RESTATE_LAUNCHES_SQL),
    "merge_customer_spellings": (jobs.merge_customer_spellings, updates_sql.MERGE_CUSTOMER_SPELLINGS_SQL),
    "launch_history": (jobs.launch_history, summaries_sql.LAUNCH_HISTORY_SQL),
    "launch_yearbook": (jobs.launch_yearbook, summaries_sql.LAUNCH_YEARBOOK_SQL),
    "launch_track_record": (jobs.launch_track_record, summaries_sql.LAUNCH_TRACK_RECORD_SQL),
    "launch_documents": (jobs.launch_documents, summaries_sql.LAUNCH_DOCUMENTS_SQL),
    "customer_statements": (jobs.customer_statements, summaries_sql.CUSTOMER_STATEMENTS_SQL),
}

# The odd tables carry nulls, repeated rows and repeated keys; the queries
# that validate, deduplicate or decide sequentially are checked on them too.
ON_ODD = [
    "load_all", "load_landing_pads", "upsert_customers", "assign_payload_missions", "load_launches",
    "attach_launch_manifests", "attach_payloads_checked", "attach_payloads", "pad_counters_on_update",
    "delete_launches", "delete_locations", "audit_all", "core_flights", "launch_overview",
    "customer_nationality_conflicts", "apply_pending_requests", "restate_launches", "merge_customer_spellings",
    "launch_history", "launch_yearbook", "launch_track_record", "launch_documents", "customer_statements",
    "stream_landing_counters", "stream_launch_board",
]

CASES = (
    [(name, "sf0.001") for name in CHECKED]
    + [(name, "odd") for name in ON_ODD]
    + [("audit_pad_counters", "sf0.1")]
)

# Small sets hold no pad with more successes than attempts.
MAY_BE_EMPTY = {("audit_pad_counters", "sf0.001")}


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("name,folder", CASES)
def test_matches_reference_sql(spark, connections, name, folder):
    job, sql = CHECKED[name]
    path = feeds_dir(folder)
    con = connections.setdefault(folder, duck(path))
    spark_rows = rows_of_spark(job(spark, path))
    if (name, folder) not in MAY_BE_EMPTY:
        assert spark_rows, f"{name} returned no rows; an empty match proves nothing"
    assert diff(spark_rows, rows_of_duck(con, sql)) == ""
