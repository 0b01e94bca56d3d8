"""Changes to stored tables, each producing the store's next version.

Every function takes a store and returns a new, committed one that later jobs and reports can open
by its folder. It shares the files of all tables and rows that did not change, so changes can be
chained: each reads what the one before it left. Outcomes of requests are stored with the version
that they led to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlake import AS_OF
from launchlake.operators import capacity as C
from launchlake.operators import changes as Ch
from launchlake.operators import customers as Cu
from launchlake.operators import loads as L
from launchlake.operators import planning as P
from launchlake.plans.load_all import concurrently, load_all
from launchlake.sources.store import Store, Work, new_work_dir

OUTCOME_SCHEMA = "ord bigint, outcome string"
PLANNED_SCHEMA = "payload_id bigint, new_launch_id bigint"
RESTATED_SCHEMA = "id bigint, ord bigint"


def next_version(store: Store, purpose: str) -> Store:
    return Store(store.spark, new_work_dir(store.spark, purpose)).based_on(store)


def refresh(store: Store, feeds: dict[str, DataFrame], as_of: str = AS_OF) -> Store:
    """A later delivery of feeds, whole or new records only, loaded on top of what is stored. Stored
    records count as earlier than all of it, so they keep their ids and names; records that were
    rejected before are stored if they are valid now."""
    return load_all(store.spark, feeds, Store(store.spark, new_work_dir(store.spark, "refreshed")), stored=store, as_of=as_of)


def attach_payloads(store: Store, requests: DataFrame, strict: bool = False) -> Store:
    """Payloads moved to the launches that requests name, within capacity; outcomes in ``payload_outcomes``."""
    t, work, out = store.tables(), Work(store.spark, "requests"), next_version(store, "attached")
    decisions = work.materialize(C.decide_requests(C.resolve_requests(requests, t), t, work, strict=strict), "decided")
    moves = C.latest_admissions(decisions)
    admitted = decisions.where(F.col("outcome") == C.ADMITTED).select(F.col("payload_id").alias("id"))
    out.revise("payloads", admitted, lambda rows: C.move_payloads(rows, moves))
    out.write("payload_outcomes", decisions, OUTCOME_SCHEMA)
    return out.commit()


def plan_waiting_payloads(store: Store, as_of: str = AS_OF) -> Store:
    """Payloads on no launch moved to planned launches that can carry them; the moves are in ``planned_payloads``."""
    work, out = Work(store.spark, "planning"), next_version(store, "planned")
    moves = out.write("planned_payloads", P.plan_waiting(store.tables(), as_of, work), PLANNED_SCHEMA)

    def planned(rows: DataFrame) -> DataFrame:
        # Payloads on a launch stay as they are, so only waiting ones meet the moves.
        waiting = F.col("launch_id").isNull()
        return rows.where(~waiting).unionByName(C.move_payloads(rows.where(waiting), moves).select(*rows.columns))

    out.revise("payloads", moves.select(F.col("payload_id").alias("id")), planned)
    return out.commit()


def delete_launches(store: Store, removals: DataFrame, as_of: str = AS_OF) -> Store:
    """Requested launches deleted with their core flights and pad counts; outcomes in ``launch_outcomes``."""
    return _delete(store, *Ch.delete_launches(store.tables(), removals, as_of, Work(store.spark, "removals")), "launch")


def delete_locations(store: Store, removals: DataFrame) -> Store:
    """Requested locations deleted with their pads; outcomes in ``location_outcomes``."""
    return _delete(store, *Ch.delete_locations(store.tables(), removals), "location")


def _delete(store: Store, outcomes: DataFrame, changed: dict[str, DataFrame], kind: str) -> Store:
    tables = {"launch": ("launches", "launch_cores", "launch_pads"), "location": ("locations", "launch_pads", "landing_pads")}
    out = next_version(store, f"without-{kind}s")
    writes = [lambda n=n: out.write(n, changed[n]) for n in tables[kind]]
    concurrently([*writes, lambda: out.write(f"{kind}_outcomes", outcomes, OUTCOME_SCHEMA)])
    return out.commit()


def restate_launches(store: Store, feed: DataFrame, as_of: str = AS_OF) -> Store:
    """Launches that later records of the feed restate take those records' values and core flights;
    their ids and payloads stay. Launch pads lose what a launch counted before and gain what it counts
    now. Which launches changed, and by which record, is in ``restatements``."""
    t, work, out = store.tables(), Work(store.spark, "restate"), next_version(store, "restated")
    found = L.restatements(feed, t, work)
    new = found.rows["launches"]

    def restated(launches: DataFrame) -> DataFrame:
        values = new.select("id", F.struct(*L.LAUNCH_VALUES).alias("_new"))
        pick = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
        return launches.join(values, "id", "left").select("id", "full_name", *map(pick, L.LAUNCH_VALUES), "ord")

    def flights() -> None:
        gone = new.select(F.col("id").alias("launch_id"))
        out.revise("launch_cores", gone, lambda rows: rows.join(gone, "launch_id", "left_anti"), key="launch_id")
        out.append("launch_cores", found.rows["launch_cores"])

    def pads() -> None:
        before = L.counted_on_pads(t["launches"].join(new.select("id"), "id", "left_semi"), as_of)
        minus = before.select("launch_pad_id", (-F.col("attempts")).alias("attempts"), (-F.col("successes")).alias("successes"))
        both = L.counted_on_pads(new, as_of).unionByName(minus).groupBy("launch_pad_id")
        out.write("launch_pads", L.add_pad_counts(t["launch_pads"], both.agg(F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes"))))

    concurrently([lambda: out.revise("launches", new, restated), flights, pads, lambda: out.write("restatements", new, RESTATED_SCHEMA)])
    return out.commit()


def merge_customers(store: Store) -> Store:
    """Customers stored under several spellings of a name become one, with all their payloads. How many
    names each kept customer had is in ``customer_spellings``."""
    t, work, out = store.tables(), Work(store.spark, "merge"), next_version(store, "merged")
    merged = work.materialize(Cu.spellings(t["payload_customers"], t["payload_belonging"]), "spellings")
    moves = merged.where("customer_id != kept_id").select("customer_id", "kept_id")
    named = merged.where("customer_id = kept_id").select(F.col("customer_id").alias("id"), F.col("nationality").alias("_known"), "spellings")
    touched = reduce(DataFrame.unionByName, [moves.select(F.col(c).alias("id")) for c in ("customer_id", "kept_id")])

    def customers(rows: DataFrame) -> DataFrame:
        return rows.join(named, "id").withColumn("nationality", F.coalesce("nationality", "_known"))

    concurrently(
        [
            lambda: out.revise("payload_customers", touched, customers),
            lambda: out.revise("payload_belonging", moves, lambda rows: Cu.move_links(rows, moves).distinct(), key="customer_id"),
            lambda: out.revise(
                "payloads",
                moves.withColumnRenamed("customer_id", "some_customer_id"),
                lambda rows: Cu.move_links(rows, moves, "some_customer_id"),
                key="some_customer_id",
            ),
            lambda: out.write("customer_spellings", named, "id bigint, spellings bigint"),
        ]
    )
    return out.commit()
