"""Decision lists learnt by sequential covering and evaluated as a single ``CASE`` expression.

Each rule is grown on two thirds of the examples by adding the threshold with the highest FOIL gain
until the rule is pure. It is pruned on the held-out third and kept if its precision there is high
enough. The examples it covers are then removed (Cohen, "Fast Effective Rule Induction", 1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]

_COMPARISONS = {">": operator.gt, "<": operator.lt}


@dataclass(frozen=True)
class Condition:
    """A predicate that tests whether ``feature`` is above (``>``) or below (``<``) a threshold."""

    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a valid SQL predicate over the features."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds[T: (Column, np.ndarray)](self, features: Mapping[str, T]) -> T:
        """Check whether all conditions are met. Accepts NumPy arrays or Spark columns."""
        return reduce(
            operator.and_,
            (
                _COMPARISONS[c.comparison](features[c.feature], c.threshold)
                for c in self.conditions
            ),
        )


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Return the text of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    is_positive: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
    seed: int = 11,
) -> list[Rule]:
    """Learn rules for the positive class until held-out precision or support falls too low."""
    rng = np.random.default_rng(seed)
    rules, remaining = [], np.arange(len(is_positive))
    while is_positive[remaining].sum() >= min_support:
        shuffled = rng.permutation(remaining)
        sorted_by_class = shuffled[np.argsort(is_positive[shuffled], kind="stable")]
        prune_indices = sorted_by_class[::3]
        grow_indices = np.delete(sorted_by_class, np.s_[::3])
        conditions = _grow_rule(
            _select_examples(examples, grow_indices), is_positive[grow_indices]
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions,
            _select_examples(examples, prune_indices),
            is_positive[prune_indices],
        )
        covered = rule.holds(examples)
        held_out_labels = is_positive[prune_indices][covered[prune_indices]]
        support = (covered & is_positive)[remaining].sum()
        if (
            not len(held_out_labels)
            or held_out_labels.mean() < min_precision
            or support < min_support
        ):
            break
        rules.append(rule)
        remaining = remaining[~covered[remaining]]
    return rules


def _select_examples(examples: Examples, indexer: np.ndarray) -> Examples:
    return {name: values[indexer] for name, values in examples.items()}


def _grow_rule(examples: Examples, is_positive: np.ndarray) -> list[Condition]:
    conditions = []
    while is_positive.any() and not is_positive.all():
        candidates = [
            candidate
            for feature, values in examples.items()
            for comparison in _COMPARISONS
            if (
                candidate := _find_best_threshold(
                    feature, comparison, values, is_positive
                )
            )
        ]
        if not candidates:
            break
        conditions.append(max(candidates, key=operator.itemgetter(0))[1])
        covered = Rule(tuple(conditions)).holds(examples)
        examples, is_positive = (
            _select_examples(examples, covered),
            is_positive[covered],
        )
    return conditions


def _find_best_threshold(
    feature: str, comparison: str, values: np.ndarray, is_positive: np.ndarray
) -> tuple[tuple[float, float], Condition] | None:
    """Return ``((gain, margin), condition)`` for the best split with positive FOIL gain, or None."""
    order = np.argsort(values if comparison == "<" else -values)
    sorted_values = values[order]
    cum_positives = np.cumsum(is_positive[order])
    splits = np.flatnonzero(
        (sorted_values[:-1] != sorted_values[1:]) & (cum_positives[:-1] > 0)
    )
    gains = cum_positives[splits] * np.log2(
        cum_positives[splits] / (splits + 1) / is_positive.mean()
    )
    if not len(splits) or gains.max() <= 1e-9:
        return None
    split = splits[gains.argmax()]
    midpoint = (sorted_values[split] + sorted_values[split + 1]) / 2
    gap = abs(sorted_values[split + 1] - sorted_values[split])
    # Keep only as many digits as needed to stay near the midpoint of the gap.
    threshold = round(float(midpoint), 1 - int(np.floor(np.log10(gap))))
    condition = Condition(feature, comparison, threshold)
    if Rule((condition,)).holds({feature: values}).sum() != split + 1:
        return None
    return (round(gains.max(), 9), gap / values.std()), condition


def _prune_rule(
    conditions: list[Condition], examples: Examples, is_positive: np.ndarray
) -> Rule:
    """Drop trailing conditions, keeping the shortest rule with the fewest errors on ``examples``."""

    def score_rule(rule: Rule) -> int:
        covered_labels = is_positive[rule.holds(examples)]
        return 2 * int(covered_labels.sum()) - len(covered_labels)

    return max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=score_rule,
    )
