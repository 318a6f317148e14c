"""Operators that add columns keep columns of the same names that a table already has."""

import numpy as np
from pyspark.sql import functions as F

from periodclose.llm import html_text, licenses, mixing, toxicity

TAKEN = ("score", "predicted", "mix_weight", "mix_block", "mix_copies", "whole", "last", "row", "_source", "_block",
         "licenses", "license_id", "similarity", "found", "main_text")


def test_own_columns_keep_their_values(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("Released under the MIT License.").alias("text"),
                                  F.lit("en").alias("lang"), (F.col("id") % 3).cast("string").alias("source"),
                                  F.concat(F.lit("<article>word "), "id", F.lit("</article>")).alias("html"),
                                  *[F.concat(F.lit(name), "id").alias(name) for name in TAKEN])
    model = toxicity.train(["fine words"], np.array([0]))
    added = [toxicity.score_documents(docs, model).where("score_ < 0.5 AND predicted_ = 0"),
             toxicity.drop_toxic(docs, model),
             mixing.mixing_plan(docs).where("mix_copies_ >= 1 AND mix_weight_ > 0 AND mix_tokens > 0"),
             mixing.mix_sources(docs, max_repeats=1.0),
             licenses.find_licenses(docs).where("license_id_ = 'MIT' AND similarity_ > 0.8"),
             html_text.extract_main_text(docs).where("main_text_ = concat('word ', doc_id)")]
    want = sorted(map(tuple, docs.collect()))
    for result in added:
        assert sorted(map(tuple, result.select(*docs.columns).collect())) == want
