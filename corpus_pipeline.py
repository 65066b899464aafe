"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``.
``run`` writes every stage's result as Parquet in the shared folder and reads it
again for the next stage, so a stopped run loses one stage at most and no plan
spans two stages.  All but the last stage return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.llm import line_dedup, mixing, packing, simhash, toxicity
from tripline.llm.jobs import tokenizer
from tripline.workspace import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    return toxicity.reject_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier one."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ in three bits or fewer."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that the mix of sources takes, as whole documents and cut ones."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of every document in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns the packed pieces."""
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        written = f"{results}/{place}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
