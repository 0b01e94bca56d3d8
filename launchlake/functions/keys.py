"""Natural-key conflicts and surrogate ids.

First wins: among records that passed validation, the lowest ``ord`` per
natural key is accepted and a key already stored rejects the record. Keys are
counted with a map-side combine, so a key repeated by a third of all records still
shuffles only one row per map task. Only the contested keys, or the new ones if most are
stored already, are joined back to the records. They are usually few, so records need not move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Up to so many keys are sent to every task; with more, records and keys are shuffled.
_FEW_KEYS = 1_000_000


def first_wins(
    staged: DataFrame, key: str | list[str], taken: DataFrame | None = None, reason: str | None = None, work: "Work | None" = None
) -> DataFrame:
    """Adds the conflict reason to ``staged`` (columns ``ord``, the key, which valid records have, and
    ``reason``, null while valid). ``taken`` holds keys already stored. With ``work``, the keys that decide
    are written first, so that records stay where they are when such keys are few: contested ones, or, when
    most records are delivered again, those not stored yet. ``staged`` is read twice or more; one that takes
    joins to compute should be written before."""
    keys = [key] if isinstance(key, str) else list(key)
    reason = reason or f"duplicate:{'+'.join(keys)}"
    claims = staged.where(F.col("reason").isNull()).select(*keys, "ord", F.lit(False).alias("_taken"))
    if taken is not None:
        claims = claims.unionByName(taken.select(*keys, F.lit(None).cast("bigint").alias("ord"), F.lit(True).alias("_taken")))
    claimed = claims.groupBy(*keys).agg(
        F.min("ord").alias("_first"), F.max("_taken").alias("_taken"), F.count("*").alias("_claims")
    )
    again = work is not None and taken is not None and not taken.isEmpty()
    if again:
        claimed = work.materialize(claimed.where(F.col("_first").isNotNull()), "claimed")
    deciding = claimed.where("_claims > 1").drop("_claims")
    if work and not again:
        deciding = work.materialize(deciding, "contested")
    few = work is not None and deciding.count() <= _FEW_KEYS
    lost = F.col("_taken") | (F.col("ord") > F.col("_first"))
    if again and not few:
        free = claimed.where(~F.col("_taken")).drop("_claims")
        if free.count() <= _FEW_KEYS:
            deciding, few, lost = free, True, F.col("_first").isNull() | (F.col("ord") > F.col("_first"))
    settled = (
        staged.join(F.broadcast(deciding) if few else deciding, keys, "left")
        .withColumn("reason", F.coalesce(F.col("reason"), F.when(lost, F.lit(reason))))
        .drop("_first", "_taken")
    )
    return settled if few or not work else work.materialize(settled, "settled")


@dataclass(frozen=True)
class OrdRange:
    """Smallest and largest ``ord`` of a feed and its longest list."""

    low: int
    high: int
    width: int = 1

    def offset(self, high_water: int) -> int:
        """Added to ``ord`` it gives ids above ``high_water``, increasing with ``ord``."""
        return high_water + 1 - self.low

    def next_high_water(self, high_water: int) -> int:
        return high_water + 1 + (self.high - self.low)

    def element_id(self, high_water: int, ord_col: Column, pos_col: Column) -> Column:
        """Ids for list elements: increasing with (ord, pos), above ``high_water``."""
        return F.lit(high_water + 1) + (ord_col - F.lit(self.low)) * F.lit(self.width) + pos_col

    def next_element_high_water(self, high_water: int) -> int:
        return high_water + 1 + (self.high - self.low + 1) * self.width


def ord_range(feed: DataFrame, list_col: str | None = None) -> OrdRange:
    """One small aggregate over the feed's ``ord`` (and list sizes)."""
    aggs = [F.min("ord"), F.max("ord")]
    if list_col:
        aggs.append(F.max(F.size(list_col)))
    row = feed.agg(*aggs).first()
    if row is None or row[0] is None:
        return OrdRange(0, -1, 1)
    width = max(int(row[2] or 1), 1) if list_col else 1
    return OrdRange(int(row[0]), int(row[1]), width)


def with_ids(df: DataFrame, offset: int, name: str = "id") -> DataFrame:
    return df.withColumn(name, (F.lit(offset) + F.col("ord")).cast("bigint"))


def number_within(
    df: DataFrame, group: str, order: list[str], name: str = "seq", work: "Work | None" = None
) -> DataFrame:
    """``row_number()`` per ``group`` in ``order``, without putting a group
    into one task.

    Rows are range-partitioned on (group, *order), so the partition
    boundaries split a group that holds a large share of all rows across
    several tasks. Each task numbers its rows locally; per (partition, group)
    counts give every slice its offset, a running sum over the few partitions
    a group spans. The result equals a window ``row_number`` over the group.

    The partition a row landed in is recorded once and written as a table
    under the job's work folder: the local numbers and the slice counts must
    see the same assignment, and two evaluations of a range shuffle may sample
    different bounds.
    """
    from launchlake.sources.store import Work

    work = work or Work(df.sparkSession, "numbering")
    ranged = work.materialize(
        df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "ranged"
    )
    local = Window.partitionBy("_part", group).orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    slices = ranged.groupBy("_part", group).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_part", group, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, ["_part", group])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def running_totals(
    df: DataFrame, group: str, order: str, sums: list[str], latest: list[str] = [], work: "Work | None" = None
) -> DataFrame:
    """``df`` with ``sums`` and ``latest`` replaced by the sums (0 if none) and maxima (null if
    none) over the earlier rows of each ``group``, without putting a group into one task.

    ``order`` must not repeat within a group. As in :func:`number_within`, rows are
    range-partitioned on (group, order); every slice of a group sums its own rows and adds the
    totals of the slices before it.
    """
    from launchlake.sources.store import Work

    work = work or Work(df.sparkSession, "running")
    ranged = work.materialize(df.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()), "ranged")
    inside = Window.partitionBy("_part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in latest]
    slices = ranged.groupBy("_part", group).agg(*totals).select(
        "_part", group, *[F.sum(c).over(before).alias(f"_{c}") for c in sums], *[F.max(c).over(before).alias(f"_{c}") for c in latest]
    )
    summed = [(F.coalesce(F.sum(c).over(inside), F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums]
    newest = [F.greatest(F.max(c).over(inside), f"_{c}").alias(c) for c in latest]
    kept = [c for c in df.columns if c not in (*sums, *latest)]
    return ranged.join(slices, ["_part", group]).select(*kept, *summed, *newest)
