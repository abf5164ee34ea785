"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994).

Each rule is grown one threshold at a time on two thirds of the rows not covered by earlier rules, then pruned on
the held-out third. The resulting list is human-readable and runs in Spark as a single CASE expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"

    def holds(self, features):
        """Evaluate the condition on a DataFrame or on arrays indexed by feature name."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self, features):
        """Evaluate the rule on a DataFrame or on arrays indexed by feature name."""
        return reduce(
            lambda a, b: a & b,
            [condition.holds(features) for condition in self.conditions],
        )


def first_matching_rule(rules: Sequence[Rule], features: DataFrame) -> Column:
    """Return the first rule each row matches as a string, or null. A null feature satisfies no condition."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: np.ndarray,
    target: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.7,
) -> list[Rule]:
    """Learn an ordered list of rules that predict the boolean ``target`` from a structured array of numeric features.

    Learning stops at the first rule that covers fewer than ``min_support`` positives, or whose precision is below
    ``min_precision`` on either the remaining rows or the holdout set.
    """
    rules = []
    while target.sum() >= min_support:
        is_holdout = np.where(target, np.cumsum(target), np.cumsum(~target)) % 3 == 0
        conditions = _grow_rule(features[~is_holdout], target[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, features[is_holdout], target[is_holdout])
        covered = rule.holds(features)
        meets_precision = all(
            target[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & is_holdout)
        )
        if target[covered].sum() < min_support or not meets_precision:
            break
        rules.append(rule)
        features, target = features[~covered], target[~covered]
    return rules


def _grow_rule(features: np.ndarray, target: np.ndarray) -> list[Condition]:
    """Greedily add the condition with the highest information gain until only positives are covered."""
    conditions = []
    while target.any() and not target.all():
        splits = [
            _find_best_split(features, target, name, above)
            for name in features.dtype.names
            for above in (True, False)
        ]
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, target = features[covered], target[covered]
    return conditions


def _find_best_split(
    features: np.ndarray, target: np.ndarray, name: str, above: bool
) -> tuple[float, Condition | None]:
    order = np.argsort(-features[name] if above else features[name], kind="stable")
    values = features[name][order]
    true_positives = np.cumsum(target[order])
    split_points = np.flatnonzero(
        (values[:-1] != values[1:]) & (true_positives[:-1] > 0)
    )
    if not len(split_points):
        return 0.0, None
    gains = true_positives[split_points] * np.log2(
        true_positives[split_points] / (split_points + 1) / target.mean()
    )
    best_idx = split_points[gains.argmax()]
    return gains.max(), Condition(
        name, above, _round_midpoint(*sorted(values[best_idx : best_idx + 2].tolist()))
    )


def _round_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest decimal places that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = next(
        value
        for digits in count()
        if abs((value := round(midpoint, digits)) - midpoint) <= (high - low) / 4
    )
    return rounded if rounded < high else low


def _prune_rule(
    conditions: list[Condition], features: np.ndarray, target: np.ndarray
) -> Rule:
    """Return the prefix of ``conditions`` that scores best on the holdout set, preferring the shortest on ties."""

    def score_rule(rule: Rule) -> int:
        covered = rule.holds(features)
        return 2 * target[covered].sum() - covered.sum()

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
