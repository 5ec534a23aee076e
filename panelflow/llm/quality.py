"""An interpretable quality classifier: a sparse rule ensemble over text statistics.

Shallow gradient-boosted trees generate candidate rules, one per root-to-node path. Lasso logistic
regression selects a few of them, which are compiled into a single Spark expression (RuleFit;
Friedman and Popescu, 2008).
"""

import math
import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from panelflow.llm import arrays, training
from panelflow.llm.batches import to_struct_array
from panelflow.llm.documents import apply_arrow_udf, text_bytes, temp_column_name
from panelflow.llm.words import Words

_PROSE_MARKS = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "line_break_share": "\n",
    "punctuation_share": _PROSE_MARKS,
    "symbol_share": [char for char in string.punctuation if char not in _PROSE_MARKS],
}
STATISTICS = (
    "words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "stutter_share",
    *_BYTE_CLASSES,
)

_SHORT_WORD_LENGTH = 3
_NUM_THRESHOLDS = 128
_MIN_LEAF_SIZE = 3
_LEARNING_RATE = 0.3


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on either a struct column or a mapping of arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


type Rule = tuple[Condition, ...]


def _rule_applies(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Build an expression for the predicted probability from a struct of `STATISTICS`."""
        terms = [lit(self.intercept)] + [
            when(_rule_applies(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-reduce(operator.add, terms)))


def text_statistics() -> Column:
    """Compute a struct of `STATISTICS` over the full `text`. All are 0 for null or empty text."""
    return apply_arrow_udf(
        _compute_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
        text_bytes(),
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    lasso: float = 0.02,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `sample_rows` documents labelled 0 or 1 in `labels`.

    Only the statistics are collected to the driver, not the texts. The L1 penalty on a rule's
    weight is `lasso` times the square root of the sample size, and slightly higher for longer
    rules. With no labels the model predicts 0.5, and with a single class it has no rules. See
    `training.sample_labelled_documents` for how duplicate ids are handled.
    """
    sample = training.sample_labelled_documents(docs, labels, label, sample_rows)
    stats_df = sample.select("doc_id", "label", text_statistics().alias("statistics"))
    table = (
        stats_df.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    targets = table["label"].to_numpy()
    rules = (
        _fit_boosted_rules(statistics, targets, trees, depth)
        if len(set(targets)) > 1
        else []
    )
    features = [
        np.flatnonzero(_rule_applies(rule, statistics)).astype(np.int32)
        for rule in rules
    ]
    penalties = (
        lasso
        * math.sqrt(len(targets))
        * np.array([1 + len(rule) / 10 for rule in rules])
    )
    intercept, weights = training.fit_lasso_logistic(features, targets, penalties)
    nonzero_weights = {
        rule: weight
        for rule, weight in zip(rules, weights.tolist(), strict=True)
        if weight
    }
    return RuleEnsemble(intercept, nonzero_weights)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or replace `quality_score`, the predicted probability of label 1.

    Each row is scored independently on its full text. Null text is treated as empty.
    """
    stats_col = temp_column_name()
    stats_df = docs.withColumn(stats_col, text_statistics())
    return stats_df.withColumn("quality_score", model.score(col(stats_col))).drop(
        stats_col
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words, (data, offsets) = Words.of(texts), arrays.flatten_bytes(texts)
    hashes = words.hashes()
    rows = arrays.parent_indices(words.offsets)
    word_counts = np.maximum(words.counts, 1)
    byte_counts = np.maximum(np.diff(offsets), 1)
    _, distinct_offsets = arrays.distinct_per_row(
        rows, (hashes >> 33).view(np.int64), len(texts)
    )
    adjacent_repeat_rows = rows[1:][
        (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    ]
    short_word_rows = rows[words.lengths <= _SHORT_WORD_LENGTH]
    histograms = np.array(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in pairwise(offsets)
        ]
    )
    return to_struct_array(
        words=words.counts.astype(float),
        mean_word_length=np.bincount(rows, words.lengths, len(texts)) / word_counts,
        short_word_share=np.bincount(short_word_rows, minlength=len(texts))
        / word_counts,
        distinct_word_share=np.diff(distinct_offsets) / word_counts,
        stutter_share=np.bincount(adjacent_repeat_rows, minlength=len(texts))
        / word_counts,
        **{
            name: histograms[:, list(map(ord, chars))].sum(axis=1) / byte_counts
            for name, chars in _BYTE_CLASSES.items()
        },
    )


def _fit_boosted_rules(
    statistics: dict, targets: np.ndarray, trees: int, depth: int
) -> list[Rule]:
    """Extract rules from gradient-boosted trees, each fit on a random half of the rows and features."""
    grower = _TreeGrower(statistics)
    rng = np.random.default_rng(0)
    logits = np.full(len(targets), training.log_odds(targets))
    rules = set()
    for _ in range(trees):
        probabilities = training.sigmoid(logits)
        residuals = targets - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_rows = np.flatnonzero(rng.random(len(targets)) < 0.5)
        features = rng.permutation(STATISTICS)[: len(STATISTICS) // 2].tolist()
        for path, rows in grower.leaves((), sampled_rows, residuals, features, depth):
            rules.update(tuple(sorted(path[: end + 1])) for end in range(len(path)))
            if path:
                leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
                logits[_rule_applies(path, statistics)] += _LEARNING_RATE * leaf_value
    return sorted(rules, key=lambda rule: (len(rule), rule))


class _TreeGrower:
    """Grows regression trees, using midpoints between feature quantiles as split thresholds."""

    def __init__(self, statistics: dict):
        self.thresholds, self.bins = {}, {}
        for feature, values in statistics.items():
            quantiles = np.unique(
                np.quantile(values, np.linspace(0, 1, _NUM_THRESHOLDS))
            )
            self.thresholds[feature] = (quantiles[1:] + quantiles[:-1]) / 2
            self.bins[feature] = np.searchsorted(self.thresholds[feature], values)

    def leaves(
        self,
        path: Rule,
        rows: np.ndarray,
        residuals: np.ndarray,
        features: list[str],
        depth: int,
    ) -> Iterator[tuple[Rule, np.ndarray]]:
        splits = [
            self._best_split(feature, rows, residuals)
            for feature in features
            if len(path) < depth
        ]
        gain, feature, split_bin = max(splits, default=(0, "", 0))
        if gain <= 1e-9:
            yield path, rows
            return
        for above in (False, True):
            condition = Condition(
                feature, above, float(self.thresholds[feature][split_bin])
            )
            child_rows = rows[(self.bins[feature][rows] > split_bin) == above]
            yield from self.leaves(
                (*path, condition), child_rows, residuals, features, depth
            )

    def _best_split(
        self, feature: str, rows: np.ndarray, residuals: np.ndarray
    ) -> tuple:
        """Return (squared error reduction, feature, split bin), taking the middle bin on ties."""
        bins = self.bins[feature][rows]
        num_bins = len(self.thresholds[feature]) + 1
        left_counts = np.bincount(bins, minlength=num_bins).cumsum()
        left_sums = np.bincount(bins, residuals[rows], num_bins).cumsum()
        split_bins = np.flatnonzero(
            np.minimum(left_counts, len(rows) - left_counts) >= _MIN_LEAF_SIZE
        )
        if not len(split_bins):
            return 0, feature, 0
        gains = left_sums[split_bins] ** 2 / left_counts[split_bins] - left_sums[
            -1
        ] ** 2 / len(rows)
        gains += (left_sums[-1] - left_sums[split_bins]) ** 2 / (
            len(rows) - left_counts[split_bins]
        )
        best_bins = split_bins[gains == gains.max()]
        return gains.max(), feature, best_bins[len(best_bins) // 2]
