"""A planned launch for every waiting payload that still fits on one.

Packing starts with the heaviest payloads that fit anywhere and works down. Each round
takes those of more than half the heaviest one's weight, or all if there are slots for
all. A launch offers them as many slots of the heaviest one's weight as its room holds,
or one slot of what room it has left.
Payloads, lightest first, take the slots of the roomiest launches first, so a round
either places all of its payloads or halves the room they compete for. A payload that
no longer fits on the roomiest launch is out for good, since loads only grow; hence the
plan leaves out no payload that could still be added.

Ranks and running sums are computed over ranges of rows, so neither launches nor
payloads ever meet in one task. Only one row per round reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlake.functions.columns import round_even, ts_literal
from launchlake.functions.keys import number_within, running_totals
from launchlake.sources.store import Tables, Work

# Keeps slots clear of the half kilogram at which loads round up.
_MARGIN = 1e-6


def _fits(load: Column, weight: Column, capacity: Column) -> Column:
    return F.bround(load + weight, 0) <= capacity


def planned_launches(t: Tables, as_of: str) -> DataFrame:
    """(launch_id, capacity, load) of launches dated at or after ``as_of`` whose rocket has a known capacity."""
    loads = t["payloads"].groupBy("launch_id").agg(F.sum(F.col("weight").cast("double")).alias("load"))
    rockets = t["rockets"].select(F.col("id").alias("rocket_id"), round_even("leo_payload_weight").alias("capacity"))
    return (
        t["launches"]
        .where(F.col("launch_date") >= ts_literal(as_of))
        .select(F.col("id").alias("launch_id"), "rocket_id")
        .join(rockets.where(F.col("capacity").isNotNull()), "rocket_id")
        .join(loads, "launch_id", "left")
        .select("launch_id", "capacity", F.coalesce("load", F.lit(0.0)).alias("load"))
    )


def _ranked(df: DataFrame, order: list[str], work: Work) -> DataFrame:
    """``df`` with ``rank``, counted from 0 over all rows."""
    numbered = number_within(df.withColumn("_all", F.lit(0)), "_all", order, "rank", work)
    return numbered.withColumn("rank", F.col("rank") - 1).drop("_all")


def _spread_weightless(waiting: DataFrame, launches: DataFrame, work: Work) -> DataFrame:
    """Payloads without weight fit on every launch that is not overloaded, and are dealt out evenly."""
    ready = _ranked(launches.where(_fits(F.col("load"), F.lit(0.0), F.col("capacity"))), ["launch_id"], work)
    ready = work.materialize(ready.select("launch_id", "rank"), "ready")
    turn = F.pmod(F.xxhash64("payload_id"), F.lit(max(ready.count(), 1))).cast("int")
    light = waiting.where(F.col("weight") <= 0).withColumn("rank", turn)
    return light.join(ready, "rank").select("payload_id", "weight", "launch_id")


def _whole_slots(heaviest: float) -> Column:
    return F.floor((F.col("room") - _MARGIN) / heaviest)


def _place(group: DataFrame, launches: DataFrame, heaviest: float, count: int, work: Work) -> DataFrame:
    """One round: the payloads of ``group``, ``count`` of up to ``heaviest`` each, take the slots of launches."""
    offered = launches.where("room > 0").select(
        "launch_id", "capacity", "load",
        F.greatest(F.lit(1), F.least(F.lit(count), _whole_slots(heaviest))).alias("slots"),
        F.struct((-F.col("room")).alias("room"), "launch_id").alias("place"),
        F.lit(0).alias("_all"),
    )
    offered = running_totals(offered.withColumn("taken", F.col("slots")), "_all", "place", ["taken"], work=work)
    # Slots beyond the last payload are never listed, so there are at most twice as many as payloads.
    slots = offered.where(F.col("taken") < count).select(
        "launch_id", "capacity", "load", F.explode(F.expr("sequence(taken, taken + slots - 1)")).alias("rank")
    )
    ranked = _ranked(group, ["weight", "payload_id"], work)
    placed = ranked.join(slots, "rank").where(_fits(F.col("load"), F.col("weight"), F.col("capacity")))
    return placed.select("payload_id", "weight", "launch_id")


def plan_waiting(t: Tables, as_of: str, work: Work) -> DataFrame:
    """(payload_id, new_launch_id) of every payload on no launch that gets a planned one."""
    waiting = t["payloads"].where(F.col("launch_id").isNull()).select(
        F.col("id").alias("payload_id"), F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
    )
    launches = work.materialize(planned_launches(t, as_of), "planned")
    placed = work.materialize(_spread_weightless(waiting, launches, work), "weightless")
    plan = [placed]
    waiting = work.materialize(waiting.where(F.col("weight") > 0), "waiting")
    # A load of half a kilogram above an even capacity still rounds down to it, so that launch has more room.
    room = F.struct((F.col("capacity") + 0.5 - F.col("load")).alias("room"), (F.col("capacity") % 2 == 0).alias("even"))
    while True:
        added = placed.groupBy("launch_id").agg(F.sum("weight").alias("added"))
        launches = launches.join(added, "launch_id", "left").withColumn("load", F.col("load") + F.coalesce("added", F.lit(0.0)))
        launches = launches.select("launch_id", "capacity", "load", room["room"].alias("room"))
        launches = work.materialize(launches, "loaded")
        best = launches.agg(F.max_by(F.struct("load", "capacity"), room).alias("best")).first()["best"]
        if best is None:
            break
        waiting = waiting.where(_fits(F.lit(best["load"]), F.col("weight"), F.lit(best["capacity"])))
        heaviest, count = waiting.agg(F.max("weight"), F.count("*")).first()
        if heaviest is None:
            break
        group, slots = waiting, launches.where("room > 0").agg(F.sum(_whole_slots(heaviest))).first()[0]
        if (slots or 0) < count:
            group = waiting.where(F.col("weight") > heaviest / 2)
            count = group.count()
        placed = work.materialize(_place(group, launches, heaviest, count, work), "placed")
        plan.append(placed)
        waiting = work.materialize(waiting.join(placed.select("payload_id"), "payload_id", "left_anti"), "waiting")
    moves = plan[0]
    for more in plan[1:]:
        moves = moves.unionByName(more)
    return moves.select("payload_id", F.col("launch_id").alias("new_launch_id"))
