"""A quality classifier made of few readable rules.

Trees propose conjunctions of conditions on a text's statistics, a lasso logistic regression
keeps those that help, and the result is a plain column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model learns from at most, chosen by a hash of their id.
TRAINING_DOCS = 200_000


def statistics(text: Column) -> dict[str, Column]:
    """Shares that describe a whole text by name; all 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x != "")

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    def of(value: Column, use) -> Column:
        return F.element_at(F.transform(F.array(value), use), 1)

    return {
        "log_words": F.log1p(F.size(words)),
        "word_length": share(F.length(text), F.size(words)),
        "distinct_words": of(words, lambda x: share(F.size(F.array_distinct(x)), F.sqrt(F.size(x)))),
        "distinct_lines": of(lines, lambda x: share(F.size(F.array_distinct(x)), F.size(x))),
        "line_words": share(F.size(words), F.size(lines)),
        "capitals": share(count(r"\p{Lu}"), F.length(text)),
        "digits": share(count(r"\p{Nd}"), F.length(text)),
        "symbols": share(count(r"[#*$%&|<>]"), F.length(text)),
        "marks": share(count(r"[!?]"), F.length(text)),
        "repeats": share(count(r"(?<!\S)(\S++)\s\1(?!\S)"), F.length(text)),
    }


@dataclass
class RuleEnsemble:
    """Weights of rules; a rule is a SQL condition on statistics."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Probability of label 1, from columns with the statistics' names."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(tree: str, names: list[str]) -> set[str]:
    """The conditions on the way to each node of a tree, given as Spark ML prints it."""
    rules, path = set(), []
    for depth, feature, compared, value in re.findall(r"\n( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", tree):
        path = [x for x in path if x[0] < len(depth)]
        path.append((len(depth), f"{names[int(feature)]} {compared} {float(value)!r}D"))
        rules.add(" AND ".join(x for _, x in path))
    return rules


def fit_rules(labelled: DataFrame, names: list[str], label: str = "label", penalty: float = 0.002) -> RuleEnsemble:
    """Learn from a table with the statistics ``names`` and a 0/1 ``label``.

    With one kind of label the result is its share, without rules; without rows it is 0.5.
    """
    counts = {row[label]: row["count"] for row in labelled.groupBy(label).count().collect()}
    if len(counts) < 2:
        return RuleEnsemble({(): 0.0, (0,): -4.0, (1,): 4.0}[tuple(counts)], {})
    data = VectorAssembler(inputCols=names, outputCol="features").transform(labelled).select(*names, "features", label)
    forest = RandomForestClassifier(
        labelCol=label, numTrees=20, maxDepth=3, featureSubsetStrategy="0.5", subsamplingRate=0.5, seed=1
    ).fit(data)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString, names) for tree in forest.trees)))
    if not rules:
        return RuleEnsemble(math.log(counts[1] / counts[0]), {})
    columns = [F.expr(rule).cast("double").alias(f"rule{k}") for k, rule in enumerate(rules)]
    table = VectorAssembler(inputCols=[f"rule{k}" for k in range(len(rules))], outputCol="rules").transform(
        labelled.select(label, *columns)
    )
    lasso = LogisticRegression(
        featuresCol="rules", labelCol=label, elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100
    ).fit(table.select("rules", label).checkpoint())
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Quality of every document: ``doc_id``, its statistics, ``score`` and ``predicted``.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) names the documents to learn from, of which at most
    ``TRAINING_DOCS`` are used. ``score`` is the probability of quality 1 and ``predicted`` is 1
    from ``threshold`` on. Null and empty texts are scored by their statistics, which are all
    0; repeated rows are scored alike. Only statistics of the text enter a score. The texts are
    read once, into a checkpoint of their statistics.
    """
    columns = statistics(F.col(text))
    measured = docs.select(F.col(doc_id).alias("doc_id"), *(c.alias(n) for n, c in columns.items())).checkpoint()
    chosen = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    model = fit_rules(measured.join(chosen, "doc_id").checkpoint(), list(columns))
    scored = measured.withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
