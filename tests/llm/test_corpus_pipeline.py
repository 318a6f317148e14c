"""The corpus pipeline on small tables made up here.  The insults and the password in
them are invented for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC, CLEAN = set(range(0, 600, 3)), {i for i in range(600) if i % 3}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(1)
    texts = {i: " ".join(f"{rng.choice(['grub', 'slop'])}{rng.randrange(99)}" if i in TOXIC and n % 40 == 7 else
                         f"{rng.choice(['ba', 'ke', 'lo'])}{rng.randrange(999)}" for n in range(120)) for i in range(600)}
    texts |= {1001: texts[1], 1002: texts[2].upper(), 2000: texts[4][:200] + ' password = "abcd1234efgh"'}
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in texts.items()]
    rows += [(9001, None, None, None, None), (9002, "", "en", "a", 0), (None, "no id here", None, "b", 10)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in TOXIC)) for i in range(600)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect_and_keeps_the_rest(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept, ids = docs.columns, {}, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{tables}/{name}")
        docs = kept[name] = spark.read.parquet(f"{tables}/{name}")
        ids[name] = {row.doc_id for row in docs.select("doc_id").collect()}
        assert name == "packing" or docs.columns == columns
    assert len(ids["toxicity"] & TOXIC) <= 8 and len(CLEAN - ids["toxicity"]) <= 8
    assert {9001, 9002, None} <= ids["toxicity"]
    assert ids["toxicity"] - ids["near-duplicates"] == {1001, 1002, 9002}  # a null text is like an empty one
    assert ids["near-duplicates"] == ids["secrets"] == ids["mixing"] == ids["packing"]
    text = kept["secrets"].where("doc_id = 2000").first().text
    assert text.endswith(" [SECRET]\"") and "abcd1234" not in text
    filled = kept["packing"].groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert filled.where("n > 2048 OR n != end").count() == 0


def test_empty_tables_give_an_empty_result(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
