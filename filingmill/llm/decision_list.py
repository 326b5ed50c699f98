"""Decision lists of threshold rules, learned by sequential covering with pruning (Fürnkranz and Widmer, 1994)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

PRUNING_FRACTION = 1 / 3
# Minimum score for accepting a rule: true positives minus the cost of false positives.
MIN_RULE_SCORE = 2


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string representation is a Spark SQL predicate."""

    conditions: tuple[Condition, ...]

    def holds[Values: (Column, np.ndarray)](
        self, features: Mapping[str, Values]
    ) -> Values:
        """Return a boolean mask of the matching rows, given Spark columns or NumPy arrays keyed by feature name."""
        predicates = (
            (
                features[cond.statistic] > cond.threshold
                if cond.above
                else features[cond.statistic] <= cond.threshold
            )
            for cond in self.conditions
        )
        return reduce(and_, predicates)

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is positive if any rule matches, and the first match is given as the reason."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a single ``CASE WHEN`` that returns the first matching rule as a string, or null if none match."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr

    def __str__(self) -> str:
        return "\n".join(map(str, self.rules))


def fit_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    false_positive_cost: float = 1.0,
) -> DecisionList:
    """Fit rules that cover the positive rows. A false positive costs ``false_positive_cost`` false negatives.

    Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third, until a rule scores too
    low. Early rules tend to cover rows that later rules explain better, so each rule is then refitted on the rows
    that no other rule covers (as in RIPPER; Cohen, 1995).
    """
    rng = np.random.default_rng(0)
    weights = np.where(labels, 1.0, -false_positive_cost)

    def get_uncovered_mask(rules: Sequence[Rule | None]) -> np.ndarray:
        return reduce(
            and_,
            (~rule.holds(features) for rule in rules if rule),
            np.ones(len(labels), bool),
        )

    rules: list[Rule | None] = []
    while rule := _fit_rule(features, weights, get_uncovered_mask(rules), rng):
        rules.append(rule)
    for i, rule in enumerate(rules):
        uncovered = get_uncovered_mask(rules[:i] + rules[i + 1 :])
        candidates = (None, _fit_rule(features, weights, uncovered, rng), rule)
        rules[i] = max(
            candidates,
            key=lambda r: weights[uncovered & r.holds(features)].sum() if r else 0,
        )
    return DecisionList(tuple(filter(None, rules)))


def _fit_rule(
    features: Mapping[str, np.ndarray],
    weights: np.ndarray,
    row_mask: np.ndarray,
    rng: np.random.Generator,
) -> Rule | None:
    prune_mask = np.zeros(len(row_mask), bool)
    for class_mask in (row_mask & (weights > 0), row_mask & (weights < 0)):
        shuffled_indices = rng.permutation(np.flatnonzero(class_mask))
        prune_mask[
            shuffled_indices[: int(PRUNING_FRACTION * len(shuffled_indices))]
        ] = True
    conditions = _grow_rule(features, weights, row_mask & ~prune_mask)
    if not conditions:
        return None
    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    rule = max(
        prefixes, key=lambda prefix: weights[prefix.holds(features) & prune_mask].sum()
    )
    covered = rule.holds(features) & row_mask
    return (
        rule
        if weights[covered & prune_mask].sum() >= 0
        and weights[covered].sum() >= MIN_RULE_SCORE
        else None
    )


def _grow_rule(
    features: Mapping[str, np.ndarray], weights: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by information gain until only positive rows are covered or there is no further gain."""
    conditions = []
    while (weights[covered] < 0).any() and (weights[covered] > 0).any():
        splits = [
            _find_best_condition(name, values[covered], weights[covered])
            for name, values in features.items()
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & Rule((condition,)).holds(features)
    return conditions


def _find_best_condition(
    name: str, values: np.ndarray, weights: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Find the split of a feature with the highest FOIL gain: positives covered times the increase in log precision.

    Returns the gain, the gap at the split in standard deviations (a tiebreaker between features) and the condition.
    """
    order = np.argsort(values)
    values = values[order]
    splits = np.flatnonzero(values[1:] > values[:-1])
    if not len(splits):
        return 0.0, 0.0, None
    cum_pos = np.cumsum(weights[order] > 0)
    cum_weight = np.cumsum(np.abs(weights[order]))
    covered_pos, covered_weight = (
        np.stack([sums[splits], sums[-1] - sums[splits]])
        for sums in (cum_pos, cum_weight)
    )
    gains = (
        covered_pos
        * np.log2(
            np.maximum(covered_pos, 1) / covered_weight * cum_weight[-1] / cum_pos[-1]
        )
    ).round(9)
    side, best = np.unravel_index(gains.argmax(), gains.shape)
    low, high = values[splits[best] : splits[best] + 2]
    return (
        gains[side, best],
        (high - low) / values.std(),
        Condition(name, bool(side), _round_threshold(low, high)),
    )


def _round_threshold(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of ``[low, high]``."""
    candidates = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(2 * value - low - high) < (high - low) / 2
        ),
        float(low),
    )
