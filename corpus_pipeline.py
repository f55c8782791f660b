"""Turns raw documents into training sequences, one stage after the other.

Each stage takes (spark, docs, folder of the tables) and returns the documents that go on, with the same columns;
the last one returns piece ids.  Stages keep rows with a null text or key as far as their rule allows, and an empty
table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.decontamination import is_contaminated, with_contamination
from paddock.llm.quality_rules import base_failed, learn_rules, unused_name, with_text_counts
from paddock.llm.queries import encoded
from paddock.llm.secret_scan import find_secrets, redact
from paddock.llm.simhash import near_duplicates
from paddock.plans.storage import shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the fixed limits or a rule learned from labels; a null text has no words and goes."""
    rules = learn_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    name = unused_name(docs, "counts")
    counts = F.col(name)
    return (with_text_counts(docs, name).where(~base_failed(counts) & rules.verdict(counts).isNull())
            .select(*docs.columns))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-duplicates, once.

    Rows without a doc_id go if their group has a document with one; a group of only such rows stays whole."""
    found = near_duplicates(docs)
    first = found.where("component_id is null or doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n")).checkpoint()
    once = docs.join(first.where("n = 1 and doc_id is not null").select("doc_id"), "doc_id", "left_semi")
    repeated = docs.join(first.where("n > 1 and doc_id is not null").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    nameless = docs.where("doc_id is null") if first.where("doc_id is null").count() else docs.limit(0)
    return once.unionByName(repeated).unionByName(nameless).select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark passages."""
    name = unused_name(docs, "found")
    marked = with_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), name)
    return marked.where(~is_contaminated(F.col(name))).select(*docs.columns)


def secret_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in texts by the name of their kind, and counts their characters anew."""
    name = unused_name(docs, "found")
    clean = docs.withColumn(name, find_secrets(F.col("text"))).withColumn("text", redact(F.col("text"), F.col(name)))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.size(name) > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text."""
    return encoded(docs.select("doc_id", "text")).select("doc_id", "n_pieces", "restored", "pieces")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret removal", secret_removal),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs
