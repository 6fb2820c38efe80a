"""Corpus jobs over a folder that holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (byte_bpe, collocations, conversation_trie, decontamination, html_text, language_mixture, line_dedup,
                          lm_scoring, passage_dedup, quality, secret_scan, signature_join, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's part out of ``parts``, by the checksum of its id: the same in every run."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality.assess_quality(_table(spark, folder, "documents")).drop("clean_text")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    return secret_scan.find_secrets(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each document; a fifth of the documents is held out of learning."""
    docs = _table(spark, folder, "documents")
    model = language_mixture.fit_languages(docs.where(_fold(5) != 0))
    return language_mixture.identify_languages(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "languages", "shares")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of each web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def _ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return byte_bpe.read_ranks(lines)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the decoded bytes."""
    return byte_bpe.encode_documents(_table(spark, folder, "documents"), _ranks(spark), with_ids=False)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a quarter of the documents is held out of learning."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs.where(_fold(4) != 2), _table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return signature_join.similar_documents(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with each repeated line kept once."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without toxic ones, by a model of the labelled documents."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels")))


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return decontamination.drop_leaked(docs, _table(spark, folder, "benchmark"))


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of ``docs``."""
    return byte_bpe.encode_documents(docs, _ranks(spark))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document; a fifth of the documents is held out of learning."""
    docs = _table(spark, folder, "documents")
    scored = lm_scoring.score_texts(docs, _fold(5) != 1, _ranks(spark))
    return scored.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations.find_collocations(_table(spark, folder, "documents"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The openings that conversations share, as a tree."""
    return conversation_trie.shared_prefixes(_table(spark, folder, "conversations"))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that earlier documents hold."""
    found = passage_dedup.drop_repeated_passages(_table(spark, folder, "documents"), with_kept=False)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
