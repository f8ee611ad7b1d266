"""From raw documents to token ids: each stage is written to shared storage and read again by the next.

A document without ``doc_id`` is known by its text: it is compared and judged
like all others, keeps its null id, and gives way to a near copy with an id.
Rows that repeat a document in every column are one document. Different texts
under one id count as one document too, and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm import bpe, decontaminate, near_copies, pii, rules
from tessellate.session import cut_lineage, scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the learned rules reject."""
    return docs.filter(rules.judgement(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))["kept"])


def identified(docs: DataFrame) -> DataFrame:
    """Add ``_id``: ``doc_id``, or where it is null a number above all usual ids, made from the text."""
    of_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), of_text))


def near_copies_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, once."""
    rows = identified(docs)
    groups = near_copies.near_copy_groups(rows, "_id").groupBy("_id")
    first = cut_lineage(groups.agg(F.max(F.col("_id") == F.col("component_id")).alias("first"), F.count("*").alias("rows")).filter("first"))
    # Only the few documents with several rows are compared in all columns.
    once, repeated = (rows.join(first.filter(found), "_id", "left_semi").select(docs.columns) for found in ("rows = 1", "rows > 1"))
    return once.union(repeated.distinct())


def benchmark_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    rows = identified(docs)
    found = decontaminate.overlaps(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "_id")
    return rows.join(found.filter("contaminated").select("_id"), "_id", "left_anti").select(docs.columns)


def personal_data_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact_texts(docs, pii.fit(docs)).withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as packed 32-bit integers, and their number."""
    return bpe.encode(docs).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies_out),
    ("benchmark passages", benchmark_out),
    ("personal data", personal_data_out),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
