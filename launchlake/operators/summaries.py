"""Reports that combine launches with everything on them, and launches as nested documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlake.functions.columns import ts_literal, within_dates
from launchlake.functions.keys import running_totals
from launchlake.operators.reports import numbered_flights, payload_totals
from launchlake.sources.store import Tables


def pad_loads(t: Tables) -> DataFrame:
    """Every stored launch pad with its counters and the launches, payloads and mass it holds."""
    launches = t["launches"].select(F.col("id").alias("launch_id"), "launch_pad_id").join(payload_totals(t), "launch_id", "left")
    held = launches.groupBy(F.col("launch_pad_id").alias("id")).agg(
        F.count("*").alias("launches"), F.sum("payloads").alias("payloads"), F.sum("mass").alias("mass")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("launches", "payloads")]
    return t["launch_pads"].join(held, "id", "left").select(
        "name", "attempted_launches", "successful_launches", *counts, F.coalesce("mass", F.lit(0.0)).alias("mass")
    )


def launch_yearbook(t: Tables, as_of: str) -> DataFrame:
    """Launches before ``as_of``, landings, delivered cargo and customers served: per year and launch company,
    per year (null company) and overall (both null).

    Landings and cargo are summed per launch before they meet it, so nothing counts twice. Customers are
    counted over distinct (year, company, customer) rows, as one customer may occur in many of a total's parts."""
    landed = t["launch_cores"].where("land_success").groupBy("launch_id").agg(F.count("*").alias("landed"))
    rockets = t["rockets"].select(F.col("id").alias("rocket_id"), "company")
    launches = within_dates(t["launches"], "launch_date", before=as_of).select(
        F.col("id").alias("launch_id"), F.year("launch_date").alias("year"), "launch_success", "rocket_id"
    ).join(rockets, "rocket_id")
    flown = F.col("launch_success")
    sums = launches.join(landed, "launch_id", "left").join(payload_totals(t), "launch_id", "left").rollup("year", "company").agg(
        F.count("*").alias("launches"),
        F.count_if(flown).alias("successes"),
        F.count_if(~flown).alias("failures"),
        F.coalesce(F.sum("landed"), F.lit(0)).alias("landed"),
        F.coalesce(F.sum(F.when(flown, F.col("payloads"))), F.lit(0)).alias("delivered"),
        F.coalesce(F.sum(F.when(flown, F.col("mass"))), F.lit(0.0)).alias("mass"),
    )
    delivered = t["payloads"].select(F.col("id").alias("payload_id"), "launch_id").join(launches.where(flown), "launch_id")
    served = delivered.join(t["payload_belonging"], "payload_id").select("year", "company", "customer_id").distinct()
    served = served.rollup("year", "company").agg(F.count_distinct("customer_id").alias("customers"))
    served = served.select(F.col("year").alias("_year"), F.col("company").alias("_company"), "customers")
    same = F.col("year").eqNullSafe(F.col("_year")) & F.col("company").eqNullSafe(F.col("_company"))
    found = sums.where("launches > 0").join(served, same, "left")
    return found.select(*sums.columns, F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


def launch_track_record(t: Tables, as_of: str) -> DataFrame:
    """Every launch with the record that its rocket, pad and cores had on its date, from launches dated
    strictly before it and before ``as_of``.

    Outcomes are summed per rocket (or pad, or core) and date, and then over earlier dates, in slices:
    a rocket or pad that takes a large share of all launches never falls to one task."""
    launches = t["launches"].select("id", "full_name", "launch_date", "launch_success", "rocket_id", "launch_pad_id")
    past = F.col("launch_date") < ts_literal(as_of)

    def record(rows: DataFrame, key: str, outcome: str, names: tuple[str, str], failure: str | None = None) -> DataFrame:
        known: Column = past & F.col(outcome).isNotNull()
        sums = [F.count_if(known).alias(names[0]), F.count_if(known & F.col(outcome)).alias(names[1])]
        sums += [F.max(F.when(known & ~F.col(outcome), F.col("launch_date"))).alias(failure)] if failure else []
        per_date = rows.groupBy(key, "launch_date").agg(*sums)
        return running_totals(per_date, key, "launch_date", list(names), [failure] if failure else [])

    rockets = record(launches, "rocket_id", "launch_success", ("rocket_flights", "rocket_successes"), "rocket_last_failure")
    pads = record(launches, "launch_pad_id", "launch_success", ("pad_flights", "pad_successes"))
    flights = t["launch_cores"].select(F.col("launch_id").alias("id"), "core_id", "land_success").join(launches.select("id", "launch_date"), "id")
    cores = record(flights, "core_id", "land_success", ("core_attempts", "core_landings"))
    cores = flights.join(cores, ["core_id", "launch_date"]).groupBy("id").agg(
        F.sum("core_attempts").alias("core_attempts"), F.sum("core_landings").alias("core_landings")
    )
    return (
        launches.join(rockets, ["rocket_id", "launch_date"])
        .join(pads, ["launch_pad_id", "launch_date"])
        .join(cores, "id")
        .select(
            "full_name", "launch_date", "launch_success", "rocket_flights", "rocket_successes", "rocket_last_failure",
            "pad_flights", "pad_successes", "core_attempts", "core_landings",
        )
    )


def launch_documents(t: Tables) -> DataFrame:
    """Every launch as one nested row with its pad, core flights, payloads and their customers."""
    pads = t["launch_pads"].select(F.col("id").alias("launch_pad_id"), F.col("name").alias("launch_pad_name"))
    regions = t["locations"].select(F.col("id").alias("launch_pad_id"), "region")
    rockets = t["rockets"].select(F.col("id").alias("rocket_id"), F.col("name").alias("rocket_name"))
    landing = t["landing_pads"].select(F.col("id").alias("landing_pad_id"), F.col("name").alias("landing_pad_name"))
    flight = F.struct("serial_id", F.col("seq").alias("flight_number"), "land_success", "landing_pad_name")
    cores = numbered_flights(t).join(landing, "landing_pad_id", "left").groupBy("launch_id").agg(
        F.array_sort(F.collect_list(flight)).alias("cores")
    )
    names = t["payload_customers"].select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))
    aboard = t["payloads"].where(F.col("launch_id").isNotNull()).select(F.col("id").alias("payload_id"), "launch_id", "name", "type", "weight", "mission_id")
    customers = t["payload_belonging"].join(aboard.select("payload_id"), "payload_id", "left_semi").join(names, "customer_id")
    customers = customers.groupBy("payload_id").agg(F.array_sort(F.collect_list("customer")).alias("customers"))
    missions = t["missions"].select(F.col("id").alias("mission_id"), F.col("name").alias("mission_name"))
    payloads = aboard.join(customers, "payload_id").join(missions, "mission_id", "left").groupBy("launch_id").agg(
        F.array_sort(F.collect_list(F.struct("name", "type", "weight", "mission_name", "customers"))).alias("payloads")
    )
    launches = t["launches"].withColumnRenamed("id", "launch_id")
    found = launches.join(rockets, "rocket_id").join(pads, "launch_pad_id").join(regions, "launch_pad_id")
    found = found.join(cores, "launch_id", "left").join(payloads, "launch_id", "left")
    empty = lambda c: F.coalesce(F.col(c), F.array().cast(found.schema[c].dataType)).alias(c)
    return found.select(
        "full_name", "launch_date", "launch_success", "rocket_name", "launch_pad_name", "region", empty("cores"), empty("payloads")
    )


def _bucket(name: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(buckets)).cast("int")


def publish_documents(documents: DataFrame, path: str, launches: int, per_bucket: int = 50_000) -> DataFrame:
    """Write documents so that one can be read without the others: in a folder per hash of the name,
    sorted by name there. ``launches`` is how many there are. Returns them read back."""
    buckets = max(1, math.ceil(launches / per_bucket))
    placed = documents.withColumn("bucket", _bucket(F.col("full_name"), buckets))
    placed = placed.repartition("bucket").sortWithinPartitions("bucket", "full_name")
    placed.write.partitionBy("bucket").parquet(f"{path}/documents")
    spark = documents.sparkSession
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{path}/layout")
    return spark.read.schema(placed.schema).parquet(f"{path}/documents").drop("bucket")


def find_document(spark: SparkSession, path: str, full_name: str) -> DataFrame:
    """The published document of one launch; only files of its folder are read."""
    buckets = spark.read.parquet(f"{path}/layout").first()["buckets"]
    here = _bucket(F.lit(full_name), buckets)
    return spark.read.parquet(f"{path}/documents").where((F.col("bucket") == here) & (F.col("full_name") == full_name)).drop("bucket")
