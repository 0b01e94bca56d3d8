"""Shows how quality filters interact: what each would remove in every order they can run in.

Which filters a document fails is a mask of one bit per filter. In any order, the first filter
it fails removes it, so the mask alone decides every step of every order. Each mask therefore
maps to a few very wide integers with one field per step: a 1 where a document of that mask is
removed, is still kept, or fails a filter after its removal. Adding the integers of all documents
of a part counts all steps of all orders at once. Fields are 64 bits wide, more than any
table has rows, so none overflows into the next.

Spark counts documents per part, mask and label first, so integers are multiplied by counts
instead of being added document by document, and a part that holds most documents costs no more
than any other.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlake.sources.store import Work

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
_FIELD = 64
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in _COUNTS)


def failed_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at the text alone:

    A fewer than 200 words; B fewer than half of the words distinct; C more than 3 % of the
    characters in A-Z; D any of ``#$%&*|``. Words are runs without white space and differ by case.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    few = F.struct(F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"))
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": few["words"] < 200,
        "B": 100 * few["distinct"] < 50 * few["words"],
        "C": 100 * capitals > 3 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_masks(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents per ``part``, mask of failed filters and labels: ``part``, ``mask``, ``good``, ``toxic``, ``n``.

    Filter E fails a document whose text a smaller ``doc_id`` holds too. No document looks that up:
    all count as copies first, and then the first document of each text moves to the mask without
    that bit. Only hashes and masks are shuffled, and a text that very many documents hold arrives
    as one row per task.
    """
    copy = 1 << FILTERS.index("E")
    text = docs.where("doc_id is not null").select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    fails = failed_filters(F.col("text"))
    mask = sum((failed.cast("int") * (1 << FILTERS.index(name)) for name, failed in fails.items()), F.lit(copy))
    rows = text.select("doc_id", F.struct(F.unhex(F.sha2("text", 256)).alias("hash"), "part", mask.alias("mask")).alias("row"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.groupBy("doc_id").agg(F.min("row").alias("row")).join(marks, "doc_id", "left")
    known = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    rows = Work(docs.sparkSession, "filter-audit").materialize(rows.select("doc_id", "row.*", *known), "masks")

    kind = ["part", "mask", "good", "toxic"]
    everyone = rows.groupBy(*kind).agg(F.count("*").alias("n"))
    firsts = rows.groupBy("hash").agg(F.min_by(F.struct(*kind), "doc_id").alias("kind")).groupBy("kind").agg(F.count("*").alias("n")).select("kind.*", "n")
    moved = firsts.withColumn("mask", F.col("mask") - copy).unionByName(firsts.withColumn("n", -F.col("n")))
    return everyone.unionByName(moved).groupBy(*kind).agg(F.sum("n").alias("n"))


def packed_steps() -> dict[str, list[int]]:
    """For each outcome, the integer of every mask: a 1 in the field of each step that has that outcome."""
    found = {outcome: [0] * (1 << len(FILTERS)) for outcome in ("kept", "removed", "redundant", "unique_fails")}
    for mask in range(1 << len(FILTERS)):
        fails = {name for i, name in enumerate(FILTERS) if mask >> i & 1}
        for k, order in enumerate(ORDERS):
            for step, name in enumerate(order):
                gone = bool(fails & set(order[:step]))
                outcomes = {"kept": not gone and name not in fails, "removed": not gone and name in fails, "redundant": gone and name in fails, "unique_fails": fails == {name}}
                for outcome, holds in outcomes.items():
                    found[outcome][mask] |= holds << _FIELD * (len(FILTERS) * k + step)
    return found


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row per part, order of the five filters (``filter_order``) and ``step`` (from 1).

    ``kept`` documents pass this and all earlier filters, ``removed`` ones fail this filter first,
    ``redundant`` ones fail it after an earlier one removed them, ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are removed documents whose label ``quality`` or ``toxic`` is 1.
    ``shapley`` is what the step's filter removes in all orders together.

    ``docs`` has ``doc_id``, ``text`` and the ``part`` column, ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. A null text is empty, a null part is the empty string. Rows that repeat a ``doc_id`` are one
    document, the first in order of their hashes; it has a label that any of its label rows has. Rows without
    ``doc_id`` are left out. Other columns are ignored; no documents give no rows.
    """
    steps = packed_steps()

    def unpack(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        total = {outcome: sum(r["n"] * masks[r["mask"]] for r in rows) for outcome, masks in steps.items()}
        for label, outcome in (("good", "good_lost"), ("toxic", "toxic_lost")):
            total[outcome] = sum(r["n"] * steps["removed"][r["mask"]] for r in rows if r[label])
        fields = {c: np.frombuffer(n.to_bytes(_FIELD // 8 * len(FILTERS) * len(ORDERS), "little"), "<i8") for c, n in total.items()}
        names = np.array([name for order in ORDERS for name in order])
        fields["shapley"] = sum((names == name) * fields["removed"][names == name].sum() for name in FILTERS)
        columns = {"part": [rows[0]["part"]] * len(names), "filter_order": np.repeat(ORDERS, len(FILTERS)).tolist()}
        columns["step"] = pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)), pa.int32())
        return pa.table(columns | {c: fields[c] for c in _COUNTS})

    return count_masks(docs, labels, part).groupBy("part").applyInArrow(unpack, _SCHEMA)
