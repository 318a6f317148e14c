"""Quality of whole texts by a sparse ensemble of rules.

A small forest over statistics of labelled texts proposes rules: the paths to
its nodes.  A logistic model with a lasso penalty weighs them, most with zero.
What remains is compiled into one column expression, so scoring needs no model
on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from periodclose.llm.common import text_or_empty
from periodclose.llm.tree_rules import Rule, rule_column, tree_paths
from periodclose.sources.storage import materialize

TREES, DEPTH, PENALTY = 12, 3, 0.0005
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SIGNS = "!#$%&*+<=>@^_|~"
STATISTICS = ("words", "distinct_words", "word_length", "distinct_lines", "signs", "capitals", "stops", "digits")


def statistics_columns(text: Column) -> dict[str, Column]:
    """Shares and counts of a whole text; an empty one has zeros."""
    chars, words, lines = F.length(text), F.split(text, " "), F.split(text, "\n")
    count = F.greatest(F.size(words), F.lit(1))
    share = lambda signs: (chars - F.length(F.translate(text, signs, ""))) / F.greatest(chars, F.lit(1))
    return {"words": F.log1p(F.when(chars > 0, count).otherwise(0)),
            "distinct_words": F.size(F.array_distinct(words)) / count, "word_length": chars / count,
            "distinct_lines": F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
            "signs": share(_SIGNS), "capitals": share(_CAPITALS), "stops": share(".,"), "digits": share("0123456789")}


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[tuple[Rule, float], ...]
    constant: float

    def score(self) -> Column:
        """Probability from 0 to 1, over columns named as the statistics."""
        total = F.lit(self.constant)
        for rule, weight in self.rules:
            total = total + F.when(rule_column(rule, lambda i: F.col(STATISTICS[i])), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit_rules(rows: DataFrame, label_col: str = "label") -> RuleEnsemble:
    """Fit on rows of statistics with a label 0 or 1.  With labels of one kind only,
    or none, the ensemble is a constant."""
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect() if r[0] in (0, 1)}
    if len(counts) < 2:
        return RuleEnsemble((), -5.0 if 0 in counts else 5.0)
    known = rows.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("double").alias("label"), *STATISTICS,
        array_to_vector(F.array(*[F.col(c).cast("double") for c in STATISTICS])).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, seed=5, featureSubsetStrategy="onethird").fit(known)
    rules = sorted({rule for tree in forest.trees for rule in tree_paths(tree.toDebugString)[0]})
    holds = F.array(*[rule_column(r, lambda i: F.col(STATISTICS[i])).cast("double") for r in rules])
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(
        materialize(known.select("label", array_to_vector(holds).alias("features"))))
    weights = [(rule, float(w)) for rule, w in zip(rules, model.coefficients.toArray(), strict=True) if abs(w) > 1e-6]
    return RuleEnsemble(tuple(weights), float(model.intercept))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """One row per row of ``docs``: id, ``score`` (higher: likelier of label 1) and
    ``predicted`` (1 from 0.5), by rules learned from ``labels``.

    The texts are read once; training and scoring use their statistics.  Null
    texts count as empty.  Rows without id are scored, but not learned from.
    """
    made = statistics_columns(text_or_empty(text_col))
    stats = materialize(docs.select(F.col(id_col), *[made[c].cast("double").alias(c) for c in STATISTICS]))
    known = labels.select(F.col(id_col), F.col(label_col).alias("label"))
    ensemble = fit_rules(materialize(stats.join(known, id_col).select("label", *STATISTICS)))
    return stats.withColumn("score", ensemble.score()).select(
        id_col, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
