"""The text operators applied to the stored tables, with production settings.

Each function takes the session and the folder of tables and returns the
operator's whole result.  Labels, language, source and id of a document never
enter its scores.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from periodclose.llm import (
    bit_planes, exact_copies, html_text, licenses, mixing, packing, phrases, pivot_index, quality, secrets, simhash, toxicity,
)
from periodclose.llm.common import read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def word_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def held_out(parts: int, part: int) -> Column:
    """Documents that training never sees, by a hash of their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _repository() -> Column:
    """A source owns its documents; those in one language are a repository of it."""
    return F.concat_ws("/", "source", "lang")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, with copied examples told from live ones."""
    return secrets.secret_report(read_table(spark, tables_dir, "documents"), "source", _repository())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by rules learned from the other labels."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(3, 1))
    scored = quality.score_quality(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each page."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document carries or names."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "license_id", "similarity", "licenses")


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of each embedding, within its label."""
    return pivot_index.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of each embedding and its exact distance to the centroid."""
    return bit_planes.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of all with the same text."""
    return exact_copies.copy_groups(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a temperature mix of the sources takes each document."""
    return mixing.mixing_plan(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "source", "mix_tokens", "mix_weight", "mix_copies", "mix_block")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, tables_dir, "labels").where(~held_out(5, 0))
    return toxicity.train_on(read_table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a model trained on the other labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer_path()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
