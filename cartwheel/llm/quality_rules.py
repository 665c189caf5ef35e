"""Text quality as a sparse ensemble of readable rules.

Shallow trees are grown on text statistics, every path through them becomes
a conjunctive rule ("symbol share > 0.2 and words > 12"), and a logistic
regression with an L1 penalty keeps the few rules that carry weight. The
kept rules are compiled into one Spark column expression, so scoring a
corpus is a plain projection without a model object or Python per row.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import labelled_texts, shared_table

# Labelled documents used for fitting, at most.
TRAINING_ROWS = 20_000


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; shares are 0 for an empty one."""
    chars = F.char_length(text)
    words = F.split(F.trim(text), r"\s+")
    n_words = F.size(words)
    letters = F.char_length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    return {
        "words": n_words.cast("double"),
        "chars_per_word": share(chars, n_words),
        "letter_share": share(letters, chars),
        "symbol_share": share(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")), chars),
        "digit_share": share(F.regexp_count(text, F.lit(r"[0-9]")), chars),
        "capitals_per_word": share(F.regexp_count(text, F.lit(r"\p{Lu}")), n_words),
        "distinct_word_share": share(F.size(F.array_distinct(words)), n_words),
        "words_per_line": share(n_words, 1 + F.regexp_count(text, F.lit(r"\n"))),
        "bars_per_word": share(F.regexp_count(text, F.lit(r"\|")), n_words),
    }


STATISTICS = tuple(
    ["words", "chars_per_word", "letter_share", "symbol_share", "digit_share"]
    + ["capitals_per_word", "distinct_word_share", "words_per_line", "bars_per_word"]
)


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def rule_column(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def tree_rules(description: str) -> set[Rule]:
    """The conjunction at every node but the root of a forest printed by Spark ML."""
    rules: set[Rule] = set()
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, Condition(STATISTICS[int(found[2])], found[3] == ">", float(found[4]))))
            rules.add(tuple(sorted({condition for _, condition in path}, key=str)))
    return rules


@dataclass(frozen=True)
class QualityRules:
    """Weighted rules; the score is the logistic function of their sum and the intercept."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, docs: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """``docs`` with a score from 0 to 1; null and empty texts are scored as empty ones.

        Existing columns stay, but for one that already has the score's name.
        """
        stats = text_statistics(F.coalesce(F.col(text), F.lit("")))
        own = {f"__stat_{k}": v for k, v in stats.items()}
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(
                rule_column(tuple(Condition(f"__stat_{c.statistic}", c.above, c.threshold) for c in rule)),
                F.lit(weight),
            ).otherwise(F.lit(0.0))
        # A generated row keeps filters on the score from repeating the statistics for every rule.
        once = F.inline(F.array(F.struct(*(v.alias(k) for k, v in own.items()))))
        return docs.select("*", once).withColumn(score, 1.0 / (1.0 + F.exp(-total))).drop(*own)

    def __str__(self) -> str:
        lines = [f"{w:+.3f}  {' and '.join(map(str, r))}" for r, w in self.weights]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    keep: Column | None = None,
    label: str = "quality",
    max_rows: int = TRAINING_ROWS,
    trees: int = 24,
    depth: int = 3,
    penalty: float = 0.002,
) -> QualityRules:
    """Fit rules on at most ``max_rows`` labelled documents.

    Only labels whose ``doc_id`` passes ``keep`` are used. With no labels, or
    labels of one kind only, there are no rules and the score is the smoothed
    share of label 1.
    """
    keep = F.lit(True) if keep is None else keep
    rows = labelled_texts(docs, labels, label, keep, max_rows)
    stats = text_statistics(F.col("text"))
    train = shared_table(rows.select("label", *(stats[k].alias(k) for k in STATISTICS)), "quality-statistics")
    total, good = train.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, total):
        return QualityRules(math.log((good + 1) / (total - good + 1)), ())
    features = train.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7, minInstancesPerNode=5
    ).fit(features)
    rules = sorted(tree_rules(forest.toDebugString), key=lambda r: (len(r), str(r)))
    if not rules:
        return QualityRules(math.log((good + 1) / (total - good + 1)), ())
    hits = shared_table(
        train.select("label", F.array(*(rule_column(r).cast("double") for r in rules)).alias("hits")), "quality-rules"
    )
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        hits.select("label", array_to_vector("hits").alias("features"))
    )
    kept = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w)
    return QualityRules(float(lasso.intercept), kept)
