"""Training text from raw documents: filter, deduplicate, mix and pack.

``STAGES`` lists the stages in order. Each is a function of (spark, docs, folder)
that returns a DataFrame; ``run`` writes every result as Parquet in the shared
work folder and reads it back for the next stage, so a later stage never works
out an earlier one again, also after executors were lost.

Every stage takes null texts for empty ones and gives an empty table for an empty
one; what it does with null or repeated ids stands with it or its operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.mixing import mixed_documents
from ledgermatch.llm.packing import pack_documents
from ledgermatch.llm.rules import judge_quality
from ledgermatch.llm.streams import small_batches
from ledgermatch.llm.textjoin import group_similar_texts
from ledgermatch.llm.toxicity import score_toxicity
from ledgermatch.session import sub_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    small_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_quality(docs, labels, keep=COLUMNS[1:]).where("kept").select(*COLUMNS)


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic."""
    small_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_toxicity(docs, labels, keep=COLUMNS[1:]).where("predicted = 0").select(*COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-equal texts, that with the smallest id.

    Documents without an id can't be named by a group and stay; rows that repeat an id stay or go together.
    """
    small_batches(spark)
    groups = group_similar_texts(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    first = docs.join(groups, F.col("doc_id") == F.col("_first"), "left_semi").select(*COLUMNS)
    return first.unionByName(docs.where(F.col("doc_id").isNull()).select(*COLUMNS))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of sources by weight; a document stands there as often as the mix takes it."""
    small_batches(spark)
    return mixed_documents(docs, COLUMNS)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens."""
    small_batches(spark)
    return pack_documents(docs)


STAGES = [("quality rules", quality), ("toxicity", toxicity), ("near duplicates", near_duplicates),
          ("source mix", mixture), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    place = sub_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
