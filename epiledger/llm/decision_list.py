"""Ordered threshold rules, learned by sequential covering and compiled to one Spark expression.

Implements incremental reduced-error pruning as in Cohen, "Fast Effective Rule Induction" (1995):
grow a rule on two thirds of the examples, prune it on the rest, remove covered examples, repeat.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_PRUNE_SET_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column | np.ndarray]) -> Column | np.ndarray:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Column | np.ndarray]) -> Column | np.ndarray:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    if not rules:
        return F.lit(None).cast("string")
    first, *rest = rules
    case_expr = F.when(first.holds(features), str(first))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rest, case_expr
    )


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    min_cover: int = 2,
) -> list[Rule]:
    """Learn an ordered list of rules covering the positive examples, where `labels` is true.

    Examples should be in random order. A rule is accepted if, on the examples it newly covers,
    weighted precision exceeds 0.5 and true positives outnumber false positives by at least
    `min_cover` per condition. Otherwise the positives it covers are discarded as noise.
    """
    rules, active = [], np.ones(len(labels), bool)
    while (active & labels).sum() >= min_cover:
        prune_mask = np.zeros_like(active)
        for class_mask in (labels, ~labels):
            prune_mask[
                np.flatnonzero(active & class_mask)[
                    _PRUNE_SET_STRIDE - 1 :: _PRUNE_SET_STRIDE
                ]
            ] = True
        conditions = _grow_rule(features, labels, weights * (active & ~prune_mask))
        if not conditions:
            break
        rule = _prune_rule(conditions, features, labels, weights * prune_mask)
        covered = active & rule.holds(features)
        true_positives = covered & labels
        has_support = 2 * true_positives.sum() - covered.sum() >= min_cover * len(
            rule.conditions
        )
        if has_support and 2 * weights[true_positives].sum() > weights[covered].sum():
            rules.append(rule)
            active &= ~covered
        else:
            active &= ~true_positives
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, weights: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positive examples are covered."""
    conditions, covered = [], weights > 0
    while (covered & ~labels).any():
        splits = [
            _find_best_split(name, values[covered], labels[covered], weights[covered])
            for name, values in features.items()
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered &= condition.holds(features)
    return conditions


def _find_best_split(
    name: str, values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the FOIL gain, relative value gap and condition of a feature's best split."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    cum_pos, cum_total = (
        np.cumsum(np.bincount(inverse, w)) for w in (weights * labels, weights)
    )
    split_pos, split_total = (
        np.array([s[:-1], s[-1] - s[:-1]]) for s in (cum_pos, cum_total)
    )
    precision = np.maximum(split_pos / split_total, np.finfo(float).tiny)
    gains = np.round(split_pos * np.log2(precision * cum_total[-1] / cum_pos[-1]), 9)
    above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    low, high = unique_values[split_idx : split_idx + 2]
    gap = (high - low) / (unique_values[-1] - unique_values[0])
    return gains.max(), gap, Condition(name, bool(above), float((low + high) / 2))


def _prune_rule(
    conditions: Sequence[Condition],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the rule that scores best on the held-out pruning set."""

    def score(rule: Rule) -> float:
        return np.where(labels, weights, -weights)[rule.holds(features)].sum()

    return max(
        (Rule(tuple(conditions[: last + 1])) for last in range(len(conditions))),
        key=score,
    )
