"""Document quality by a sparse rule ensemble.

Shallow trees are grown over text statistics; every path from a root to a node is a conjunction of thresholds. A lasso
logistic regression over those rules keeps the few that matter, and they are compiled into one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panefold.llm.common import fresh_name
from panefold.session import reuse

STATISTICS = ["log_bytes", "letters", "upper", "digits", "marks", "bars", "blanks", "word_bytes", "distinct_words",
              "repeated_words", "line_words", "distinct_lines"]

_BYTE = np.arange(256)
_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122) | (_BYTE >= 128)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_BLANK = (_BYTE == 32) | (_BYTE >= 9) & (_BYTE <= 13)
_BAR = _BYTE == ord("|")
_MARK = ~(_LETTER | _DIGIT | _BLANK | _BAR) & (_BYTE != ord(".")) & (_BYTE != ord(","))


def statistics_of(raw: bytes | None) -> list[float]:
    """The statistics of a whole text, in the order of ``STATISTICS``; all but the length are shares or means."""
    raw = raw or b""
    counts, n = np.bincount(np.frombuffer(raw, np.uint8), minlength=256), max(1, len(raw))
    words, lines = raw.split(), raw.split(b"\n")
    many = max(1, len(words))
    return [float(np.log1p(len(raw))), *(float(counts[kind].sum()) / n for kind in (_LETTER, _UPPER, _DIGIT, _MARK, _BAR, _BLANK)),
            sum(map(len, words)) / many, len(set(words)) / many, sum(map(bytes.__eq__, words, words[1:])) / many,
            many / len(lines), len(set(lines)) / len(lines)]


def statistics(text: Column) -> Column:
    """Struct column of ``STATISTICS``; a null text counts as empty."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics_of(x) for x in texts], columns=STATISTICS, dtype="float64")

    return of(text.cast("binary"))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a rule is a tuple of ``(statistic, above, threshold)`` conditions that must all hold."""

    intercept: float
    rules: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...]

    def score(self, stats: Column) -> Column:
        """Probability of label 1 from a struct column of statistics."""
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            total = total + F.when(_holds(conditions, stats), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(conditions: tuple, stats: Column) -> Column:
    return reduce(and_, [stats[name] > limit if above else stats[name] <= limit for name, above, limit in conditions])


def _paths(node, names: list[str], above: tuple = ()) -> list[tuple]:
    found = [above] if above else []
    if node.subtreeDepth() > 0:
        name, limit = names[node.split().featureIndex()], node.split().threshold()
        found += _paths(node.leftChild(), names, (*above, (name, False, limit)))
        found += _paths(node.rightChild(), names, (*above, (name, True, limit)))
    return found


def fit_rules(labelled: DataFrame, label_col: str = "label", stats_col: str = "stats", id_col: str = "doc_id",
              max_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.0005) -> RuleEnsemble:
    """Learn an ensemble from rows with a 0/1 label and a statistics struct.

    At most ``max_rows`` labelled rows are used, those with the smallest hashed ids; rows with another label or none
    are ignored. With a single class, or no rows at all, the ensemble is a constant: the smoothed share of label 1.
    """
    sample = reuse(labelled.filter(F.col(label_col).isin(0, 1)).orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
                   .select(F.col(label_col).cast("double").alias("label"), f"{stats_col}.*"))
    n, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < ones < n:
        return RuleEnsemble(float(np.log((ones + 1) / (n - ones + 1))), ())
    table = VectorAssembler(inputCols=STATISTICS, outputCol="x").transform(sample).select("label", "x")
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=trees, maxDepth=depth, seed=7,
                                    featureSubsetStrategy="0.6", minInstancesPerNode=5, maxBins=64).fit(table)
    rules = sorted({path for tree in forest.trees for path in _paths(tree._java_obj.rootNode(), STATISTICS)})
    stats = F.struct(*STATISTICS)
    fired = sample.select("label", F.array(*[_holds(rule, stats).cast("double") for rule in rules]).alias("fired"))
    lasso = LogisticRegression(featuresCol="x", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60,
                               standardization=False).fit(reuse(fired.select("label", array_to_vector("fired").alias("x"))))
    kept = [(float(w), rule) for w, rule in zip(lasso.coefficients.toArray(), rules) if w]
    return RuleEnsemble(float(lasso.intercept), tuple(kept))


def learn(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          **options) -> RuleEnsemble:
    """Fit an ensemble on the texts that ``labels`` has a row for; statistics are computed before the join."""
    stats = docs.select(id_col, statistics(F.col(text_col)).alias("stats"))
    return fit_rules(stats.join(labels.select(id_col, F.col(label_col).alias("label")), id_col), id_col=id_col, **options)


def score_documents(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                    text_col: str = "text", **options) -> DataFrame:
    """``docs`` with ``score``, the probability that a text deserves label 1, from 0 to 1.

    Only the text counts; null texts score like empty ones. Learns as ``fit_rules`` does and takes its options. A
    column ``score`` that ``docs`` already has is kept, and the new one gets an underscore in front.
    """
    ensemble = learn(docs, labels, label_col, id_col, text_col, **options)
    stats = fresh_name(docs, "stats")
    scored = docs.withColumn(stats, statistics(F.col(text_col)))
    return scored.withColumn(fresh_name(docs, "score"), ensemble.score(F.col(stats))).drop(stats)
