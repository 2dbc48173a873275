"""From raw documents to packed training sequences.

Each stage gets what the one before it kept; between stages the documents are
stored as Parquet in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.llm import language_profiles, queries, secret_scan, set_links
from txscreen.operators.fence import fence
from txscreen.session import stage

# Fewer than in a job that only packs: workers still hold what the stages before left in memory.
REMEMBERED_WORDS = 50_000


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found; documents without any letters go."""
    found = fence(queries.with_language(docs)).withColumn("lang", F.col("found.lang"))
    return found.filter(F.col("lang") != language_profiles.UNDETERMINED).select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of exact and near copies."""
    linked = set_links.link_texts(docs)
    copies = stage(linked.filter("doc_id != component_id").select("doc_id"), "copies")
    return docs.join(set_links.small(copies), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts; all documents stay."""
    model = secret_scan.train(secret_scan.training_findings(spark))
    clean = secret_scan.redact(F.col("text"), secret_scan.find_secrets(F.col("text"), F.col("source"), model))
    return docs.withColumn("text", clean).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of the documents in sequences of 1024 ids."""
    return queries.pack_documents(spark, docs, remembered=REMEMBERED_WORDS)


STAGES = [
    ("language", identify_language),
    ("copies", keep_one_of_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
