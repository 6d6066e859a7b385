"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994)."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every third example is held out while growing a rule and used to prune it.
_FOLDS = 3

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold test: ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a single CASE WHEN expression that returns the first matching rule as a string, or null if none match."""
    return reduce(
        lambda cases, rule: cases.when(rule.holds(features), str(rule)),
        rules,
        F.when(F.lit(False), F.lit(None).cast("string")),
    )


def learn_rules(
    features: Features,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn an ordered list of rules that cover the positive examples, given boolean ``labels``.

    Each rule is grown and pruned on the examples not covered by earlier rules. It is accepted if it covers at
    least ``min_support`` positives and its precision is at least ``min_precision``, both overall and on the
    held-out examples. Learning stops when no fold yields an acceptable rule.
    """
    rules = []
    while rule := _learn_next_rule(features, labels, min_precision, min_support):
        rules.append(rule)
        uncovered = ~rule.holds(features)
        features = _subset(features, uncovered)
        labels = labels[uncovered]
    return rules


def _learn_next_rule(
    features: Features, labels: np.ndarray, min_precision: float, min_support: int
) -> Rule | None:
    fold_ids = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _FOLDS
    for held_out in (fold_ids == fold for fold in range(_FOLDS)):
        if conditions := _grow_rule(_subset(features, ~held_out), labels[~held_out]):
            rule = _prune_rule(
                conditions, _subset(features, held_out), labels[held_out]
            )
            covered = rule.holds(features)
            is_precise = all(
                labels[mask].sum() >= min_precision * mask.sum()
                for mask in (covered, covered & held_out)
            )
            if is_precise and labels[covered].sum() >= max(min_support, 1):
                return rule
    return None


def _grow_rule(features: Features, labels: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives remain or no condition has positive gain."""
    conditions = []
    while labels.any() and not labels.all():
        splits = [
            split
            for name, values in features.items()
            for split in _best_splits(name, values, labels)
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = _subset(features, covered), labels[covered]
    return conditions


def _best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (FOIL gain, relative margin, condition). The margin breaks ties."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    n_below = np.flatnonzero(np.diff(values)) + 1
    if not len(n_below):
        return []
    pos_below = np.cumsum(labels[order])[n_below - 1]
    splits = []
    for above, n_pos, size in (
        (False, pos_below, n_below),
        (True, labels.sum() - pos_below, len(values) - n_below),
    ):
        gains = n_pos * np.log2(np.maximum(n_pos, 1) / size / labels.mean())
        low, high = values[n_below[gains.argmax()] + np.array([-1, 0])].tolist()
        splits.append(
            (
                gains.max(),
                (high - low) / (abs(high) + abs(low)),
                Condition(name, above, (low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    conditions: Sequence[Condition], features: Features, labels: np.ndarray
) -> Rule:
    """Prune trailing conditions, keeping the shortest prefix with the best score on the held-out examples."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[rule.holds(features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))),
        key=score_rule,
    )


def _subset(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}
