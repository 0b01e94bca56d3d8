"""The operators applied to a folder of tables, with production parameters.

Every function takes ``(spark, folder)`` and returns a DataFrame over the whole
table it reads. Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlake.llm import exact_search, filter_audit, graph_search, line_dedup, mixing, neighbors, packing, shingle_join, substrings, token_counts, toxicity, warc

from launchlake.sources.store import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score. Documents whose id's CRC-32 leaves 1 when divided by 3
    are held out: their labels are not learnt from, so they can measure the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train_on_sample(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, how many of them other documents hold first, and a digest of the rest."""
    return line_dedup.drop_shared_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes, repeats counted."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page, reads the archives back, and tells which captures repeat an earlier payload."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    warc.write_archives(_table(spark, folder, "pages"), path)
    captures = warc.assemble_captures(warc.read_archives(spark, path))
    answer, about = F.col("response"), F.col("metadata")
    return captures.select(
        warc.field(about, "page-id").cast("bigint").alias("page_id"),
        answer["payload_bytes"].alias("payload_bytes"),
        answer["payload_digest"].alias("payload_digest"),
        answer["type"].alias("record_type"),
        warc.field(about, "revisit-of-page").cast("bigint").alias("refers_to"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93, and which one of each to keep."""
    linked = neighbors.link_near_vectors(_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return graph_search.search_index(graph_search.build_index(vectors), vectors.where("vec_id % 20 = 0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of which 85 % of the 4-word shingles are shared."""
    return shingle_join.link_similar(_table(spark, folder, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier in the corpus."""
    return substrings.remove_repeats(_table(spark, folder, "documents"))


def exact_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 vectors of largest integer inner product for every vector whose id is divisible by 100."""
    vectors = _table(spark, folder, "embeddings")
    return exact_search.top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10, scale=1024)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per language, in every order they can run in."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
