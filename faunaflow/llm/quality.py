"""Text quality from a sparse ensemble of readable rules.

Shallow trees are grown on statistics of labelled texts.  Every path from a root is a rule,
such as ``symbols > 0.2 and words > 12``.  A logistic model with an L1 penalty then gives
most rules no weight.  What remains is one Spark expression over the statistics, so texts are
scored inside the JVM, in the scan that reads them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.common import stored

TREES, DEPTH = 12, 3
PENALTY = 0.002
SEED = 1

# one condition of a rule: statistic, whether it must be greater, threshold
Condition = tuple[str, bool, float]
STATISTICS = ("chars", "words", "word_chars", "distinct_words", "capitals", "digits", "symbols", "marks", "line_words", "distinct_lines", "sentence_words")

# ASCII only: classes of Unicode properties take ten times as long
KINDS = {"capitals": "[A-Z]", "digits": "[0-9]", "symbols": r"[#$%&*+/<=>@\\^_`{|}~\[\]]", "marks": r"[.,;:!?'\"()-]"}


def statistics(text: Column) -> Column:
    """A struct of the ``STATISTICS`` of a whole text, as doubles; null counts as empty.

    ``distinct_words`` and ``distinct_lines`` are shares of the words and lines; ``capitals``,
    ``digits``, ``symbols`` and ``marks`` (ASCII capitals, digits, signs and punctuation) are
    shares of the characters other than blanks; ``word_chars``, ``line_words`` and ``sentence_words`` are means.
    Everything is 0 for an empty text.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.array_remove(F.split(text, "\n"), "")
    n_words = F.size(words)

    def share(part: Column, whole: Column) -> Column:
        return (part / F.greatest(whole, F.lit(1))).cast("double")

    solid = F.length(F.array_join(words, ""))
    values = {
        "chars": F.length(text).cast("double"),
        "words": n_words.cast("double"),
        "word_chars": share(solid, n_words),
        "distinct_words": share(F.size(F.array_distinct(words)), n_words),
        **{kind: share(F.regexp_count(text, F.lit(pattern)), solid) for kind, pattern in KINDS.items()},
        "line_words": share(n_words, F.size(lines)),
        "distinct_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
        "sentence_words": share(n_words, F.regexp_count(text, F.lit(r"[.!?](?=\s|$)"))),
    }
    return F.struct(*(values[name].alias(name) for name in STATISTICS))


def _holds(stats: Column, conditions: tuple[Condition, ...]) -> Column:
    return reduce(Column.__and__, (stats[name] > F.lit(at) if above else stats[name] <= F.lit(at) for name, above, at in conditions))


@dataclass
class Model:
    """Weighted rules; ``score`` compiles them into a Spark expression."""

    rules: dict[tuple[Condition, ...], float]
    intercept: float

    def score(self, stats: Column) -> Column:
        """The probability of good quality, from a column of ``statistics``."""
        weights = (F.when(_holds(stats, rule), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.rules.items())
        return 1 / (1 + F.exp(-reduce(Column.__add__, weights, F.lit(self.intercept))))

    def __str__(self) -> str:
        """The rules, the weightiest first."""
        lines = [f"{w:+.3f}  " + " and ".join(f"{n} {'>' if above else '<='} {at:.4g}" for n, above, at in rule) for rule, w in sorted(self.rules.items(), key=lambda r: -abs(r[1]))]
        return "\n".join([f"{self.intercept:+.3f}  always", *lines])


def _paths(tree: str) -> Iterator[tuple[Condition, ...]]:
    """Every path from the root of a printed tree to a node, each condition once."""
    path: list[Condition] = []
    for depth, feature, sign, at in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", tree, re.M):
        del path[(len(depth) - 2) :]
        path.append((STATISTICS[int(feature)], sign == ">", float(at)))
        bounds: dict[tuple[str, bool], float] = {}
        for name, above, value in path:
            bounds[name, above] = (max if above else min)(value, bounds.get((name, above), value))
        yield tuple(sorted((name, above, value) for (name, above), value in bounds.items()))


def fit(measured: DataFrame, labels: DataFrame) -> Model:
    """Fit on all documents that have a 0/1 ``quality`` label.

    ``measured`` needs ``doc_id`` and ``stats`` (from ``statistics``), ``labels`` ``doc_id``
    and ``quality``.  Null labels and ids are left out; a document labelled twice counts with
    its smaller label.  Without labels of both kinds the score is the same for all texts:
    the share of good ones, with one vote for either side.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    rows = measured.join(labels.agg(F.min(F.col("quality").cast("double")).alias("label")), "doc_id")
    rows = stored(rows.select("stats", "label", array_to_vector(F.array(*(F.col("stats")[name] for name in STATISTICS))).alias("features")), "quality-examples")
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    rate = (good + 1) / (n + 2)
    if not 0 < good < n:
        return Model({}, _logit(rate))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, bootstrap=False, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=SEED).fit(rows)
    rules = sorted({path for tree in forest.trees for path in _paths(tree.toDebugString)})
    if not rules:
        return Model({}, _logit(rate))
    # texts that the same rules hold for are one weighted example
    held = F.array(*(_holds(F.col("stats"), rule).cast("double") for rule in rules))
    examples = rows.groupBy(held.alias("held"), "label").agg(F.count("*").cast("double").alias("n"))
    examples = stored(examples.select(array_to_vector("held").alias("features"), "label", "n"), "quality-rules")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, weightCol="n", tol=1e-4).fit(examples)
    return Model({rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w}, float(lasso.intercept))


def _logit(rate: float) -> float:
    return math.log(rate / (1 - rate))
