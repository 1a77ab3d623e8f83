"""The corpus jobs over a folder of tables, with the parameters used in production.

Each takes (spark, folder); the folder holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import (
    archives,
    bytepairs,
    extract,
    licences,
    mixing,
    packing,
    rules,
    subwords,
    textjoin,
    toxicity,
    vectors,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is over 2048."""
    return subwords.count_tokens(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is kept."""
    return rules.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels")).drop("path")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return (mixing.mix(_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"),
                    "shards"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifiers in every document."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract.extract_main_text(_table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    return (archives.archive_pages(_table(spark, folder, "pages"))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies or near copies of each other."""
    return textjoin.group_similar_texts(_table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return vectors.group_similar_vectors(_table(spark, folder, "embeddings"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return (bytepairs.encode_documents(_table(spark, folder, "documents"))
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256")))
