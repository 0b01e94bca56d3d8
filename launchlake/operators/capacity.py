"""Putting payloads on launches, with or without the low-orbit capacity check.

A request is refused when ``round(round(load) + weight) > round(capacity)``
(rounding halves to even), where ``load`` is the weight already on the launch,
each payload counted once. An empty launch has a null load, which never
refuses, unless the strict variant treats it as 0. Refused weights do not
accumulate, so the decisions of one launch form a sequential fold.

The fold runs as an exact distributed computation, in rounds, so that a launch
receiving a large share of all requests never lands in one task. Each round
halves the room of every launch that still has undecided requests:

* payloads of up to half the launch's room are light, the others heavy. The round
  assumes that light ones are admitted and heavy ones refused, and computes the load
  before each request as a two-level prefix sum: per (launch, ``ord`` chunk) totals,
  their running offsets per launch, and a running sum inside each chunk;
* the assumption holds up to the first light payload that no longer fits or the
  first heavy one that does. Everything up to there is decided, and either event
  leaves at most about half the room;
* load only grows, so every later request that this load refuses is refused as well;
  the rest waits for the next round.

The rounds therefore grow with the logarithm of the largest capacity, however many
requests there are and however admissions and refusals alternate.

Most launches need no round: a request that is alone on its launch meets a known load, and
where all requests fit together none is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlake.functions.columns import round_even
from launchlake.sources.store import Tables, Work

ADMITTED, REFUSED, NO_PAYLOAD, NO_LAUNCH = "admitted", "refused", "no_payload", "no_launch"


def _over(load: Column, weight: Column, capacity: Column) -> Column:
    return F.bround(F.bround(load, 0) + weight, 0) > capacity


def resolve_requests(requests: DataFrame, t: Tables) -> DataFrame:
    """Requests with the ids of the launch (and its rounded capacity) and the payload (its
    weight, and whether it is on that launch already, in ``counted``) they name; ``outcome`` is
    set for requests that name no stored launch or payload."""
    launches = t["launches"].select(
        F.col("id").alias("launch_id"), F.col("full_name").alias("launch_name"), "rocket_id"
    ).join(
        t["rockets"].select(F.col("id").alias("rocket_id"), round_even("leo_payload_weight").alias("capacity")),
        "rocket_id",
        "left",
    )
    payloads = t["payloads"].select(
        F.col("id").alias("payload_id"),
        F.col("name").alias("payload_name"),
        F.col("weight").cast("double").alias("weight"),
        F.col("launch_id").alias("current_id"),
    )
    resolved = (
        requests.select("ord", "launch_name", "payload_name")
        .join(launches, "launch_name", "left")
        .drop("launch_name", "rocket_id")
        .join(payloads, "payload_name", "left")
        .withColumn("counted", F.coalesce(F.col("current_id") == F.col("launch_id"), F.lit(False)))
        .drop("payload_name", "current_id")
    )
    return resolved.withColumn(
        "outcome",
        F.when(F.col("launch_id").isNull(), F.lit(NO_LAUNCH)).when(F.col("payload_id").isNull(), F.lit(NO_PAYLOAD)),
    )


def _round(undecided: DataFrame, chunk: int) -> DataFrame:
    """One round over undecided requests (ord, launch_id, payload_id, weight,
    capacity, load, counted). Returns them with ``status`` (null while still
    undecided) and the ``load`` and ``counted`` to carry into the next round."""
    firsts = undecided.groupBy("launch_id", "payload_id").agg(F.min("ord").alias("first_ord"))
    # Below half a kilogram, weights may vanish in the rounding; they always count as light.
    half_room = F.greatest((F.col("capacity") - F.bround("load", 0)) / 2, F.lit(0.5))
    u = (
        undecided.join(firsts, ["launch_id", "payload_id"])
        .withColumn("chunk", F.floor(F.col("ord") / chunk))
        .withColumn("light", F.col("weight") <= half_room)
        .withColumn("new", F.col("light") & ~F.col("counted") & (F.col("ord") == F.col("first_ord")))
        .withColumn("add", F.when(F.col("new"), F.col("weight")).otherwise(0.0))
    )
    per_chunk = u.groupBy("launch_id", "chunk").agg(F.sum("add").alias("chunk_add"))
    earlier_chunks = Window.partitionBy("launch_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        "launch_id", "chunk", F.coalesce(F.sum("chunk_add").over(earlier_chunks), F.lit(0.0)).alias("offset")
    )
    earlier = Window.partitionBy("launch_id", "chunk").orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    u = (
        u.join(offsets, ["launch_id", "chunk"])
        .withColumn("before", F.col("load") + F.col("offset") + F.coalesce(F.sum("add").over(earlier), F.lit(0.0)))
        .withColumn("refused", _over(F.col("before"), F.col("weight"), F.col("capacity")))
    )
    heavy_fits = ~F.col("light") & ~F.col("counted") & ~F.col("refused")
    after = F.col("before") + F.when(heavy_fits, F.col("weight")).otherwise(0.0)
    boarded = F.when(heavy_fits, F.col("payload_id"))
    stops = (
        u.where(heavy_fits | (F.col("new") & F.col("refused")))
        .groupBy("launch_id")
        .agg(F.min(F.struct("ord", after.alias("load"), boarded.alias("boarded"))).alias("stop"))
    )
    u = u.join(stops, "launch_id", "left")
    stop_ord, stop_load = F.col("stop.ord"), F.col("stop.load")
    status = F.when(
        stop_ord.isNull() | (F.col("ord") <= stop_ord), F.when(F.col("refused"), REFUSED).otherwise(ADMITTED)
    ).when(_over(stop_load, F.col("weight"), F.col("capacity")), REFUSED)
    counted = (
        F.col("counted")
        | (F.col("light") & (F.col("first_ord") < stop_ord))
        | F.col("payload_id").eqNullSafe(F.col("stop.boarded"))
    )
    return u.select(
        "ord",
        "launch_id",
        "payload_id",
        "weight",
        "capacity",
        stop_load.alias("load"),
        counted.alias("counted"),
        status.alias("status"),
    )


def _open_launches(undecided: DataFrame) -> DataFrame:
    """Seats the first request of every empty launch, which nothing refuses: its
    weight becomes the load that the launch's requests are held against."""
    first = undecided.where(F.col("load").isNull()).groupBy("launch_id").agg(
        F.min(F.struct("ord", "payload_id", "weight")).alias("first")
    )
    return undecided.join(first, "launch_id", "left").select(
        "ord",
        "launch_id",
        "payload_id",
        "weight",
        "capacity",
        F.coalesce("load", "first.weight").alias("load"),
        (F.col("counted") | F.col("payload_id").eqNullSafe(F.col("first.payload_id"))).alias("counted"),
        F.when(F.col("ord") == F.col("first.ord"), ADMITTED).alias("status"),
    )


def _weigh_launches(requests: DataFrame, t: Tables, strict: bool) -> DataFrame:
    """Adds the ``load`` of each request's launch, and the ``status`` of requests that are alone on their
    launch or on one that can carry all that is requested."""
    aboard = t["payloads"].where(F.col("launch_id").isNotNull()).select(
        "launch_id", F.col("weight").cast("double").alias("load"), F.lit(0.0).alias("asked"), F.lit(0).alias("requests")
    )
    asked = requests.select(
        "launch_id", F.lit(None).cast("double").alias("load"), F.greatest("weight", F.lit(0.0)).alias("asked"), F.lit(1).alias("requests")
    )
    totals = aboard.unionByName(asked).groupBy("launch_id").agg(*[F.sum(c).alias(c) for c in ("load", "asked", "requests")])
    load = F.coalesce("load", F.lit(0.0)) if strict else F.col("load")
    # Loads are rounded before and after a weight is added, which makes up to one kilogram.
    all_fit = F.coalesce("load", F.lit(0.0)) + F.col("asked") + 1 <= F.col("capacity")
    alone = F.when(_over(F.col("load"), F.col("weight"), F.col("capacity")), REFUSED).otherwise(ADMITTED)
    return (
        requests.join(totals, "launch_id")
        .withColumn("load", load)
        .withColumn("status", F.when(F.col("requests") == 1, alone).when(all_fit, ADMITTED))
        .drop("asked", "requests")
    )


def decide_requests(resolved: DataFrame, t: Tables, work: Work, strict: bool = False, chunk: int = 1 << 20) -> DataFrame:
    """(ord, launch_id, payload_id, outcome) for every resolved request."""
    resolved = work.materialize(resolved, "requests")
    requests = resolved.where(F.col("outcome").isNull()).select(
        "ord", "launch_id", "payload_id", F.coalesce("weight", F.lit(0.0)).alias("weight"), "capacity", "counted"
    )
    decided: list[DataFrame] = []
    settled, opened = work.materialize(_weigh_launches(requests, t, strict), "weighed"), strict
    while True:
        decided.append(settled.where(F.col("status").isNotNull()).select("ord", "launch_id", "payload_id", "status"))
        undecided = settled.where(F.col("status").isNull()).drop("status")
        if undecided.isEmpty():
            break
        if opened:
            settled = work.materialize(_round(undecided, chunk), "round")
        else:
            settled, opened = work.materialize(_open_launches(undecided), "opened"), True
    outcomes = resolved.where(F.col("outcome").isNotNull()).select("ord", "launch_id", "payload_id", "outcome")
    for d in decided:
        outcomes = outcomes.unionByName(d.withColumnRenamed("status", "outcome"))
    return outcomes


def latest_admissions(decisions: DataFrame) -> DataFrame:
    """(payload_id, new_launch_id): the admitting request with the highest ord wins."""
    return (
        decisions.where(F.col("outcome") == ADMITTED)
        .groupBy("payload_id")
        .agg(F.max_by("launch_id", "ord").alias("new_launch_id"))
    )


def move_payloads(payloads: DataFrame, moves: DataFrame) -> DataFrame:
    """Payloads with ``launch_id`` replaced where ``moves`` (payload_id,
    new_launch_id) names them; a null new launch detaches the payload."""
    return (
        payloads.join(moves.withColumnRenamed("payload_id", "id").withColumn("_moved", F.lit(True)), "id", "left")
        .withColumn("launch_id", F.when(F.col("_moved"), F.col("new_launch_id")).otherwise(F.col("launch_id")))
        .drop("new_launch_id", "_moved")
    )


def latest_requests(requests: DataFrame, t: Tables) -> DataFrame:
    """Unchecked assignment: each stored payload named by requests takes the
    launch of its highest-ord request; an unknown launch detaches it."""
    latest = (
        requests.where(F.col("payload_name").isNotNull())
        .groupBy("payload_name")
        .agg(F.max_by("launch_name", "ord").alias("launch_name"))
    )
    return (
        latest.join(t["payloads"].select(F.col("id").alias("payload_id"), F.col("name").alias("payload_name")), "payload_name")
        .join(
            t["launches"].select(F.col("full_name").alias("launch_name"), F.col("id").alias("new_launch_id")),
            "launch_name",
            "left",
        )
        .select("payload_id", "new_launch_id")
    )


def payload_launches(t: Tables) -> DataFrame:
    """Every stored payload with the name of the launch it is on (or null)."""
    return (
        t["payloads"]
        .select(F.col("name").alias("payload_name"), F.col("launch_id").alias("id"))
        .join(t["launches"].select("id", F.col("full_name").alias("launch_name")), "id", "left")
        .select("payload_name", "launch_name")
    )
