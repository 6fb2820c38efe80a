"""From raw documents to token ids: each stage's result is written and read again by the next one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import jobs, line_dedup, signature_join
from tillcast.session import checkpoint_root, fresh_output_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that reach the toxicity threshold of their language go."""
    return jobs.without_toxic(spark, docs, sf_dir)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A line that repeats across documents stays in the first one only; emptied documents go."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return signature_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return jobs.without_leaks(spark, docs, sf_dir)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return jobs.tokenised(spark, docs, sf_dir)


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_repeated_lines), ("near copies", drop_near_copies),
          ("benchmark decontamination", drop_benchmark_leaks), ("byte-level BPE", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the result is the last stage's."""
    root = checkpoint_root(spark)
    folder = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}" if root else fresh_output_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
