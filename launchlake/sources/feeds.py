"""Raw feeds: Parquet tables with one row per record, or landed JSON arrays.

Every feed is read with its declared schema. ``ord`` is the record's arrival
order; conflicts between records are decided by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchlake.schemas import FEED_SCHEMAS, top_level_columns
from launchlake.sources.store import Work


def feed_path(feeds_dir: str, name: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """One feed from ``<feeds_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(feeds_dir, name))


def read_feeds(spark: SparkSession, feeds_dir: str, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    names = names or tuple(n for n in FEED_SCHEMAS if n.endswith("_feed"))
    return {n: read_feed(spark, feeds_dir, n) for n in names}


def feed_versions(spark: SparkSession, feeds_dir: str, names: tuple[str, ...]) -> tuple:
    """Name, size and time of every file of the feeds; it differs once a feed has changed."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    found = []
    for name in names:
        path = hadoop.Path(feed_path(feeds_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def read_json_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Landed JSON arrays, one array of records per file, as a feed.

    Files are taken in name order; ``ord`` is the record's position plus the
    number of elements in earlier files. Each element is parsed on its own, so one that
    is no record, or whose fields have the wrong type, spoils only itself: it keeps its
    ``ord`` and its text in ``_corrupt`` while its fields are null. A file that holds no
    array counts as one such element. One array file is read by one task, so large
    feeds should land as many files. The parsed elements are written to the shared
    folder, as a load reads them many times.
    """
    record_schema = FEED_SCHEMAS[name].split(",", 1)[1]  # every column but ord
    elements = F.coalesce(F.from_json("value", "array<string>"), F.array(F.lit("no array")))
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), elements.alias("elements"))
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    parsed = F.from_json(F.when(F.col("record").startswith("{"), F.col("record")), f"{record_schema}, _corrupt string", options)
    landed = files.select("file", F.posexplode("elements").alias("pos", "record")).select("file", "pos", "record", parsed.alias("r"))
    corrupt = F.when(F.col("r").isNull(), F.coalesce("record", F.lit("null"))).otherwise(F.col("r._corrupt"))
    fields = [F.col(f"r.{c.strip().split(' ')[0]}") for c in top_level_columns(record_schema)]
    landed = Work(spark, "landed").materialize(landed.select("file", "pos", *fields, corrupt.alias("_corrupt")), name)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = landed.groupBy("file").agg(F.count("*").alias("n")).select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    # One row per file; the driver lists the files anyway. Written, so that elements are counted only once.
    placed = landed.join(F.broadcast(Work(spark, "landed").materialize(starts, f"{name}_files")), "file")
    return placed.select((F.col("start") + F.col("pos")).cast("bigint").alias("ord"), *landed.columns[2:])


def read_json_lines_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A feed landed as JSON Lines, one record per line carrying its own
    ``ord``. Unlike array files, such files split across many tasks, so large
    feeds should land this way. A line that does not parse keeps its text in
    ``_corrupt``."""
    return (
        spark.read.schema(f"{FEED_SCHEMAS[name]}, _corrupt string")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .json(path)
    )
