"""Prepare the documents for training: drop toxic ones, keep one of each group of
near-duplicates, take out secrets, mix the sources and pack the rest.

Each stage takes the documents that the stage before it kept and returns them
with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodclose.llm import mixing, packing, queries, secrets, simhash, toxicity
from periodclose.llm.common import read_table
from periodclose.sources.storage import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    clean = secrets.redact_secrets(docs, "source", F.concat_ws("/", "source", "lang"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, queries.word_tokenizer_path())


STAGES = [("toxicity", drop_toxic), ("near-duplicates", drop_near_duplicates), ("secrets", redact_secrets),
          ("mixing", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents, each result stored and read again."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
