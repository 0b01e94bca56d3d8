"""Removes lines that several documents share, with built-in functions only.

A line's key is the line without white space at its ends, A-Z in lower case.
Keys become 128-bit hashes and only hashes travel: partial aggregates find the
hashes that several documents hold, and each document then drops the positions
it must lose and joins the other lines in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlake.llm.columns import set_aside
from launchlake.sources.store import Work

_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A line that many documents share is spread over this many join keys.
_SPREAD = 16


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case, other letters as they are."""
    bare = F.btrim(line, F.lit(_SPACE))
    # lower() has a fast path for ASCII, but would change other letters too
    return F.when(F.char_length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Drops lines whose key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents, except in the document with the smallest ``doc_id``.

    Returns the columns of ``docs`` with the remaining ``text``, plus ``n_lines`` (before)
    and ``n_dropped``; columns of these names are replaced. A null or empty text is one
    empty line, which stays. Rows that repeat a ``doc_id`` count as one document, and each
    keeps or loses its own lines. A row without ``doc_id`` keeps all its lines and does not
    count for others.
    """
    docs, restore = set_aside(docs.drop("n_lines", "n_dropped"), "doc_id", "text")
    names = docs.columns
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(*names, F.xxhash64(text).alias("_version"), F.split(text, "\n").alias("_lines"))
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64(text).alias("version"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
        .select("doc_id", "version", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    lines = Work(docs.sparkSession, "lines").materialize(lines, "hashes")
    if min_docs == 2:  # two documents hold a line exactly when its smallest and largest id differ
        holders = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        shared = holders.where("first < last")
    else:
        holders = lines.select("h1", "h2", "doc_id").distinct().groupBy("h1", "h2")
        shared = holders.agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where(F.col("n") >= min_docs)
    parts = F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("part")
    lost = (
        lines.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(_SPREAD)).cast("int"))
        .join(shared.select("h1", "h2", "first", parts), ["h1", "h2", "part"])
        .where("doc_id != first")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_of"))
        .agg(F.collect_set("pos").alias("_lost"))
    )
    n_lines = F.size("_lines")
    kept = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.coalesce("_lost", F.array().cast("array<int>")))
    remaining = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    joined = split.drop("text").join(lost, (F.col("doc_id") == F.col("_doc")) & (F.col("_version") == F.col("_of")), "left")
    return restore(joined.select(
        *[remaining.alias("text") if c == "text" else F.col(c) for c in names],
        n_lines.cast("bigint").alias("n_lines"),
        F.greatest(F.size("_lost"), F.lit(0)).cast("bigint").alias("n_dropped"),
    ))
