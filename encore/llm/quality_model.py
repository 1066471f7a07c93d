"""Classify texts by quality with a sparse ensemble of rules over simple statistics.

The paths of a small random forest are candidate rules, each a conjunction of
limits on statistics. A logistic regression with a lasso penalty keeps the few
that matter, and these become one Spark column expression.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import may_learn_from, sample_rows

STATISTICS = ["words", "word_length", "capitals", "digits", "symbols", "exclamations", "bars", "distinct_words",
              "repeats", "repeated_lines", "line_words"]
TRAINING_DOCUMENTS = 10_000
_LIMIT = re.compile(r"(If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)")


def statistics_of(text: str) -> tuple[float, ...]:
    """The values of STATISTICS: counts, and shares of characters, words or lines; all 0 for an empty text."""
    data, words = np.frombuffer(text.encode(), np.uint8), text.split()
    size, count = max(1, len(data)), max(1, len(words))
    lines = [line for line in text.split("\n") if line.strip()]
    capitals = np.count_nonzero((data >= 65) & (data <= 90))
    digits = np.count_nonzero((data >= 48) & (data <= 57))
    return (float(len(words)), size / count if words else 0.0, capitals / size, digits / size,
            sum(map(text.count, "#*$%&<>@~^")) / size, text.count("!") / size, text.count("|") / size,
            len(set(words)) / count, sum(map(operator.eq, words, words[1:])) / count,
            1 - len(set(lines)) / len(lines) if lines else 0.0, len(words) / max(1, len(lines)))


def text_statistics(text: Column | str = "text") -> Column:
    """A struct of STATISTICS; a null text counts as empty."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics_of(text) for text in texts], columns=STATISTICS, dtype=float)

    return measure(F.coalesce(text, F.lit("")))


def tree_rules(trees: str) -> list[str]:
    """Every path from a tree's root to an inner node or leaf, as SQL over ``s``, from a forest's description."""
    rules, path = {}, []
    for line in trees.splitlines():
        if limit := _LIMIT.search(line):
            depth = len(line) - len(line.lstrip())
            while path and path[-1][0] >= depth:
                path.pop()
            path.append((depth, f"s.{STATISTICS[int(limit[2])]} {limit[3]} {float(limit[4])!r}D"))
            rules[" AND ".join(sorted({condition for _, condition in path}))] = None
        elif "Tree" in line:
            path = []
    return list(rules)


@dataclass
class RuleEnsemble:
    """Rules as SQL conditions over a statistics struct ``s``, their weights, and the intercept."""

    rules: list[tuple[str, float]]
    intercept: float

    def score(self, statistics: str) -> Column:
        """The chance of good quality, from the name of a column made by ``text_statistics``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(F.expr(rule.replace("s.", f"`{statistics}`.")), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality", seed: int = 7) -> RuleEnsemble:
    """Learn rules from up to ``documents`` labelled documents.

    Documents kept for testing (see ``may_learn_from``) are never used. With
    labels of one kind only, or none, every text gets the same score: their
    smoothed mean, near 0.9 without any.
    """
    usable = labels.where(may_learn_from(id_col) & F.col(label_col).isNotNull()).select(
        id_col, F.col(label_col).cast("double").alias("label"))
    chosen = sample_rows(usable, documents, id_col)
    sample = (docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
              .select(text_statistics("text").alias("s"), "label").select("s", "s.*", "label").repartition(4).persist())
    try:
        counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
        good, total = counts.get(1.0, 0), sum(counts.values())
        if not 0 < good < total:
            return RuleEnsemble([], float(np.log((good + 9) / (total - good + 1))))
        vectors = VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(sample)
        forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", numTrees=20, maxDepth=3,
                                        minInstancesPerNode=5, seed=seed).fit(vectors)
        rules = tree_rules(forest.toDebugString)
        if not rules:
            return RuleEnsemble([], float(np.log((good + 9) / (total - good + 1))))
        met = sample.select(F.array(*[F.expr(rule).cast("double") for rule in rules]).alias("met"), "label")
        met = met.select(array_to_vector("met").alias("met"), "label").persist()
        lasso = LogisticRegression(featuresCol="met", labelCol="label", elasticNetParam=1.0, regParam=0.002,
                                   standardization=False, maxIter=60).fit(met)
        met.unpersist()
        kept = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w]
        return RuleEnsemble(kept, float(lasso.intercept))
    finally:
        sample.unpersist()
