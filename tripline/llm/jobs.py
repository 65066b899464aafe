"""One ready-made job for each corpus operator: a session and a table folder in, a result table out.

The tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripline.llm import (fill_in_middle, line_dedup, merkle, mixing, packing, personal_data, secrets, simhash, token_counts,
                          toxicity, url_filter, vectors)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that aren't held out."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, _table(spark, folder, "labels")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of any document."""
    return line_dedup.removed_lines(_table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and how much of it fits 4,096 tokens."""
    return token_counts.token_totals(_table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings within each label."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents by SimHash of three-word shingles."""
    return simhash.near_documents(_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's pieces lie in sequences of 4,096 tokens, with a checksum of their ids."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", packing.ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, plain or disguised."""
    return personal_data.personal_data(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix(_table(spark, folder, "documents")).drop("k1", "k2")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited version."""
    return merkle.fingerprints(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by their patterns or by formats learnt from those."""
    docs = _table(spark, folder, "documents")
    return secrets.secret_report(secrets.find_secrets(docs, secrets.learn_formats(docs)))


def reordered_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, as checksums of the new and the restored text."""
    return fill_in_middle.checksums(fill_in_middle.fill_in_middle(fill_in_middle.frame_texts(_table(spark, folder, "documents"))))
