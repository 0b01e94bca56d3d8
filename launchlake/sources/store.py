"""Stored tables in versions, as folders of Parquet files.

Nothing is ever overwritten; a change produces a new version, which shares the
files of the tables and rows it leaves alone. Intermediate results of a job go to a work folder that the job
creates itself under the shared folder named by ``spark.checkpoint.dir``, so
a lost executor costs a re-read of that Parquet, never a recomputation of
the whole lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from launchlake.schemas import HIGH_WATER_SCHEMA, MANIFEST_SCHEMA, PARTITIONED, TABLE_SCHEMAS, top_level_columns

Tables = dict[str, DataFrame]

# A table spread over more folders than this is written as one at the next append.
_MOST_FOLDERS = 32


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/launchlake/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


class Store:
    """One version of the stored tables, each table being one or more folders of Parquet files.

    Files are written once and never changed. A store that is ``based_on`` another is its next version:
    it keeps the files of every table it does not write, :meth:`append` adds a folder beside the old
    ones, and :meth:`revise` writes only those folders anew that hold a changed row. :meth:`commit`
    records which folders make up the version, so that :meth:`open` finds them later and a version
    that failed half way never shows. Earlier versions stay readable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folders: dict[str, list[str]] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Store":
        """A committed version, by its folder."""
        store = cls(spark, root)
        for row in spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store.root}/_manifest").sort("table_name", "place").collect():
            store.folders.setdefault(row["table_name"], []).append(row["folder"])
        return store

    def based_on(self, earlier: "Store") -> "Store":
        self.folders = {name: list(paths) for name, paths in earlier.folders.items()} | self.folders
        return self

    def commit(self) -> "Store":
        rows = [(name, place, path) for name, paths in sorted(self.folders.items()) for place, path in enumerate(paths)]
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
        manifest.write.mode("errorifexists").parquet(f"{self.root}/_manifest")
        return self

    def paths(self, name: str) -> list[str]:
        return self.folders.get(name, [f"{self.root}/{name}"])

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """A stored table; one that is missing raises an error. Partitioned
        tables carry their partition column too."""
        return self._read(name, self.paths(name), schema)

    def _read(self, name: str, paths: list[str], schema: str | None = None) -> DataFrame:
        schema = schema or TABLE_SCHEMAS.get(name)
        if name in PARTITIONED:
            reader = self.spark.read.schema(f"{schema}, {PARTITIONED[name][0]} int")
            return reduce(DataFrame.unionByName, [reader.parquet(path) for path in paths])
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*paths)

    def write(self, name: str, df: DataFrame, schema: str | None = None) -> DataFrame:
        """Write a whole table once and return it read back from Parquet."""
        self.folders[name] = [self._save(name, df, name, schema)]
        return self.read(name, schema)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a stored table and return the whole of it. A table of very many folders
        becomes one again, so that reading it stays cheap."""
        paths = self.folders.get(name, [])
        if len(paths) >= _MOST_FOLDERS:
            columns = [c.strip().split(" ")[0] for c in top_level_columns(TABLE_SCHEMAS[name])]
            rows, paths = self.read(name).select(*columns).unionByName(rows.select(*columns)), []
        self.folders[name] = [*paths, self._save(name, rows, name)]
        return self.read(name)

    def revise(self, name: str, touched: DataFrame, change: Callable[[DataFrame], DataFrame], key: str = "id") -> DataFrame:
        """Apply ``change`` to a stored table whose rows change only where ``touched`` holds their ``key``."""
        paths, touched = [], touched.select(key)
        for place, path in enumerate(self.paths(name)):
            rows = self._read(name, [path])
            # Mostly some of the first keys are there, which shows without moving the table.
            tried = (F.broadcast(touched.limit(1000)), touched)
            if any(not rows.join(keys, key, "left_semi").isEmpty() for keys in tried):
                path = self._save(name, change(rows), f"{name}-revised-{place}")
            paths.append(path)
        self.folders[name] = paths
        return self.read(name)

    def _save(self, name: str, df: DataFrame, folder: str, schema: str | None = None) -> str:
        if schema := schema or TABLE_SCHEMAS.get(name):
            df = df.select(*[c.strip().split(" ")[0] for c in top_level_columns(schema)])
        writer = df.write.mode("errorifexists")
        if name in PARTITIONED:
            # Range-partitioned on (year, date) and sorted by date: each task
            # writes into one or two year folders, and row groups cover narrow
            # date ranges, so date filters skip them by their statistics.
            part, date = PARTITIONED[name]
            ranged = df.withColumn(part, F.year(date)).repartitionByRange(part, date).sortWithinPartitions(date)
            writer = ranged.write.mode("errorifexists").partitionBy(part)
        writer.parquet(f"{self.root}/{folder}")
        return f"{self.root}/{folder}"

    def tables(self) -> Tables:
        """The stored tables that this version holds."""
        return {name: self.read(name) for name in TABLE_SCHEMAS if name in self.folders}

    def high_water(self) -> dict[str, int]:
        """Largest id ever given per table (a handful of rows)."""
        rows = self.read("_high_water", HIGH_WATER_SCHEMA).collect()
        return {r["table_name"]: int(r["high_water"]) for r in rows}

    def write_high_water(self, marks: dict[str, int]) -> None:
        self.write("_high_water", self.spark.createDataFrame(sorted(marks.items()), HIGH_WATER_SCHEMA).coalesce(1), HIGH_WATER_SCHEMA)


class Work:
    """A job's own work folder: intermediate tables written once each."""

    def __init__(self, spark: SparkSession, purpose: str, root: str | None = None):
        self.spark = spark
        self.root = root or new_work_dir(spark, purpose)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under the work folder and read it back, cutting its lineage."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def coerce_rows(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows coerced to a stored table's declared types with ``try_cast``.
    A row is refused when a non-null value does not convert; returns
    (coerced rows, refused rows with the failing column in ``reason``)."""
    cols = [c.strip().split(" ", 1) for c in top_level_columns(TABLE_SCHEMAS[name])]
    casts = {c: F.col(c).try_cast(t) if c in rows.columns else F.lit(None).cast(t) for c, t in cols}
    failures = [
        F.when(F.col(c).isNotNull() & casts[c].isNull(), F.lit(f"type:{c}")) for c, _ in cols if c in rows.columns
    ]
    checked = rows.withColumn("reason", F.coalesce(*failures) if failures else F.lit(None).cast("string"))
    coerced = checked.where(F.col("reason").isNull()).select(*[casts[c].alias(c) for c, _ in cols])
    return coerced, checked.where(F.col("reason").isNotNull())


def append_rows(stored: Store, name: str, rows: DataFrame, out: Store) -> tuple[DataFrame, DataFrame]:
    """Add the coerced ``rows`` to ``stored``'s table in ``out``, its next version; returns
    (the new table, the refused rows)."""
    coerced, refused = coerce_rows(rows, name)
    return out.based_on(stored).append(name, coerced), refused
