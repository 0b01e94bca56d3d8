"""Turns a folder of documents into packed training sequences.

The stages run in order. Each works on all that the one before it kept, and its result is
written to the shared folder and read again, so a lost executor never costs more than the
running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlake.llm import line_dedup, mixing, packing, shingle_join, toxicity
from launchlake.llm.columns import set_aside
from launchlake.llm.queries import tokenizer_file
from launchlake.sources.store import Work


def _same_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` (if there) counted again."""
    count = F.char_length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return result.select(*[count.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a classifier, trained on the folder's ``labels``, scores 0.7 or more.
    Texts without a word have nothing to score and stay."""
    model = toxicity.train_on_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    plain, restore = set_aside(docs, "doc_id", "text")
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"\S")
    return restore(toxicity.score_toxicity(plain, model).where((F.col("score") < 0.7) | wordless).drop("score"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines of ten characters or more that an earlier document holds too."""
    plain, restore = set_aside(docs, "doc_id", "text")
    return _same_columns(restore(line_dedup.drop_shared_lines(plain).drop("n_lines", "n_dropped")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that shares 80 % of its 5-word shingles.
    Rows that repeat an id are one document."""
    groups = shingle_join.link_similar(docs, words=5, percent=80)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins out each source's documents to its share of the mixture, and shuffles them."""
    return mixing.take_mixture(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the pieces of all documents, with their token ids, in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``."""
    work = Work(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = work.materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
