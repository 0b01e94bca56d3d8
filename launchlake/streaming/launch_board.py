"""A board of all launches and their core flights, kept current from both change feeds.

Both feeds run through one query, so one checkpoint covers them. Its state holds the latest
change of every launch and of every core on it. Taking the latest is indifferent to order and
repeats: rows may arrive late, interleaved in any way or more than once, and no list of seen
change ids is needed. After every micro-batch the whole board is written as one epoch of an
:class:`~launchlake.streaming.epochs.EpochLog`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchlake.streaming.epochs import EpochAttempt, EpochLog, write_totals

BOARD_SCHEMA = (
    "launch_name string, site_id string, launch_date timestamp_ntz, launch_success boolean, cores bigint, landed bigint"
)


def latest_changes(launch_changes: DataFrame, flight_changes: DataFrame) -> DataFrame:
    """The ``last`` change of every launch (``core_serial`` null) and of every core on one, with
    the time of its last ``deletion``. Changes that name no launch, or no core, are left out."""
    deleted = F.col("op") == "delete"

    def image(name: str) -> Column:
        return F.when(deleted, F.col("before")[name]).otherwise(F.col("after")[name]).alias(name)

    launches = launch_changes.select(
        "changed_at", "change_id", deleted.alias("deleted"), image("launch_name"),
        F.lit(None).cast("string").alias("core_serial"),
        image("site_id"), image("launch_date"), image("launch_success"), F.lit(None).cast("boolean").alias("land_success"),
    )
    flights = flight_changes.select(
        "changed_at", "change_id", deleted.alias("deleted"), image("launch_name"), image("core_serial"),
        image("land_success"),
    ).where(F.col("core_serial").isNotNull())
    last = F.struct(
        "changed_at", "change_id", "deleted", "site_id", "launch_date", "launch_success", "land_success"
    )
    return (
        launches.unionByName(flights, allowMissingColumns=True)
        .where(F.col("launch_name").isNotNull())
        .groupBy("launch_name", "core_serial")
        .agg(F.max(last).alias("last"), F.max(F.when(F.col("deleted"), F.col("changed_at"))).alias("deletion"))
    )


def board(latest: DataFrame) -> DataFrame:
    """One row per launch whose last change is no deletion. Deleting a launch deletes its flights,
    so only those changed after the launch's last deletion count."""
    there = latest.where(~F.col("last.deleted"))
    launches = there.where(F.col("core_serial").isNull()).select("launch_name", "last", "deletion")
    flights = there.where(F.col("core_serial").isNotNull()).select("launch_name", F.col("last").alias("flight"))
    counts = (
        flights.join(launches.select("launch_name", "deletion"), "launch_name")
        .where(F.col("deletion").isNull() | (F.col("flight.changed_at") > F.col("deletion")))
        .groupBy("launch_name")
        .agg(F.count("*").alias("cores"), F.count_if("flight.land_success").alias("landed"))
    )
    return launches.join(counts, "launch_name", "left").select(
        "launch_name",
        "last.site_id",
        "last.launch_date",
        "last.launch_success",
        F.coalesce("cores", F.lit(0)).cast("bigint").alias("cores"),
        F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
    )


def start(
    launch_changes: DataFrame,
    flight_changes: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the board's stream from streaming DataFrames of both change feeds."""

    def write(latest: DataFrame, attempt: EpochAttempt) -> None:
        # The board reads the latest changes twice; stored once, the stream's state is read once.
        attempt.write("board", board(attempt.write("latest", latest)))

    totals = latest_changes(launch_changes, flight_changes)
    return write_totals(totals, root, checkpoint, write, available_now, state_partitions)


def current(spark: SparkSession, root: str) -> DataFrame:
    """The board of the latest committed micro-batch; empty when none has committed yet."""
    latest = EpochLog(spark, root).latest("board", BOARD_SCHEMA)
    return spark.createDataFrame([], BOARD_SCHEMA) if latest is None else latest
