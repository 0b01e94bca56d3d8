"""Customers stored under several spellings, and what became of every customer's payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlake.functions.columns import ts_literal
from launchlake.sources.store import Tables


def spellings(customers: DataFrame, links: DataFrame) -> DataFrame:
    """For every customer, the spelling that is kept for it: ``customer_id``, ``kept_id``, how many
    ``spellings`` were merged and the ``nationality`` of the kept one (the first known if it has none).

    Names are spellings of one customer when they differ only in letter case and in spaces at their
    ends. The one linked to most payloads is kept, ties going to the one stored first."""
    linked = links.groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("payloads"))
    named = customers.join(linked, "id", "left").select(
        "id", "nationality", F.lower(F.trim("name")).alias("key"), (-F.coalesce("payloads", F.lit(0))).alias("rank")
    )
    groups = named.groupBy("key").agg(
        F.min(F.struct("rank", "id", "nationality")).alias("kept"),
        F.min(F.when(F.col("nationality").isNotNull(), F.struct("id", "nationality"))).alias("known"),
        F.count("*").alias("spellings"),
    )
    return named.select("key", F.col("id").alias("customer_id")).join(groups, "key").select(
        "customer_id",
        F.col("kept.id").alias("kept_id"),
        F.coalesce("kept.nationality", "known.nationality").alias("nationality"),
        "spellings",
    )


def move_links(rows: DataFrame, moves: DataFrame, column: str = "customer_id") -> DataFrame:
    """``rows`` with ``column`` replaced where ``moves`` (customer_id, kept_id) names its customer."""
    moved = rows.join(moves.select(F.col("customer_id").alias(column), "kept_id"), column, "left")
    return moved.withColumn(column, F.coalesce("kept_id", column)).drop("kept_id")


def merged_customers(t: Tables, spelled: DataFrame) -> DataFrame:
    """Customers after a merge, with the number of stored names and of payloads each has."""
    linked = t["payload_belonging"].groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("payloads"))
    return t["payload_customers"].join(spelled, "id").join(linked, "id").select("name", "nationality", "spellings", "payloads")


def customer_statements(t: Tables, as_of: str) -> DataFrame:
    """Per customer, its payloads by what became of them: ``delivered`` or ``lost`` with their launch,
    ``unreported`` (launched before ``as_of``, outcome unknown), ``planned`` or ``waiting`` for a launch;
    the delivered mass and the next planned launch. Links are summed per customer id first, so a customer
    with a large share of all payloads costs one row per task."""
    ended, when = F.col("launch_success"), F.col("launch_date")
    status = (
        F.when(F.col("launch_id").isNull(), "waiting").when(ended, "delivered").when(~ended, "lost")
        .when(when < ts_literal(as_of), "unreported").otherwise("planned")
    )
    launches = t["launches"].select(F.col("id").alias("launch_id"), "launch_date", "launch_success")
    payloads = t["payloads"].select(F.col("id").alias("payload_id"), "launch_id", F.col("weight").cast("double").alias("weight"))
    payloads = payloads.join(launches, "launch_id", "left").select("payload_id", "weight", "launch_date", status.alias("status"))
    counts = [F.count_if(F.col("status") == s).alias(s) for s in ("delivered", "lost", "unreported", "planned", "waiting")]
    mass = F.sum(F.when(F.col("status") == "delivered", F.col("weight")).otherwise(0.0)).alias("delivered_mass")
    upcoming = F.min(F.when(F.col("status") == "planned", F.col("launch_date"))).alias("next_launch")
    summed = t["payload_belonging"].join(payloads, "payload_id").groupBy(F.col("customer_id").alias("id")).agg(*counts, mass, upcoming)
    names = t["payload_customers"].select("id", F.col("name").alias("customer"))
    return names.join(summed, "id").drop("id")
