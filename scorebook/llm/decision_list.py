"""Ordered threshold rules, learned by sequential covering (Cohen, "Fast effective rule induction", 1995)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def test(self, features):
        """Evaluate the condition on a pandas DataFrame or Spark struct column of features."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects a row. ``bad`` and ``good`` count the training rows it covered."""

    conditions: tuple[Condition, ...]
    bad: int
    good: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], features: Column) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if no rule matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        predicate = lit(True)
        for condition in rule.conditions:
            predicate &= condition.test(features)
        case_expr = case_expr.when(predicate, str(rule))
    return case_expr


def _coverage_mask(
    conditions: Sequence[Condition], features: pd.DataFrame
) -> np.ndarray:
    return np.all(
        [
            np.ones(len(features), bool),
            *[condition.test(features) for condition in conditions],
        ],
        axis=0,
    )


def _pick_rounded_threshold(low: float, high: float) -> float:
    """Pick a threshold with few significant digits in the middle half of the interval from ``low`` to ``high``."""
    margin = (high - low) / 4
    candidates = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    return next(
        (value for value in candidates if low + margin <= value < high - margin),
        float(low),
    )


def _find_best_condition(
    features: pd.DataFrame, is_bad: np.ndarray
) -> Condition | None:
    """Return the split condition with the highest FOIL gain, or None if no split has positive gain."""
    best, best_gain = None, 1e-9
    for feature in features.columns:
        order = np.argsort(features[feature].to_numpy())
        values = features[feature].to_numpy()[order]
        splits = np.flatnonzero(values[1:] > values[:-1]) + 1
        bad_below = np.cumsum(is_bad[order])[splits - 1]
        for above, n_bad, size in (
            (False, bad_below, splits),
            (True, is_bad.sum() - bad_below, len(is_bad) - splits),
        ):
            gains = n_bad * np.log2(np.maximum(n_bad, 1) / size / is_bad.mean())
            if gains.max(initial=0) > best_gain:
                split = splits[gains.argmax()]
                best_gain = gains.max()
                best = Condition(
                    feature,
                    above,
                    _pick_rounded_threshold(values[split - 1], values[split]),
                )
    return best


def _grow_rule(
    features: pd.DataFrame, is_bad: np.ndarray, first_feature: str, max_conditions: int
) -> list[Condition]:
    """Greedily add conditions while the gain is positive. The first condition must split on ``first_feature``."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and is_bad.any():
        if not (
            condition := _find_best_condition(
                features if conditions else features[[first_feature]], is_bad
            )
        ):
            break
        conditions.append(condition)
        covered = _coverage_mask([condition], features)
        features = features[covered]
        is_bad = is_bad[covered]
    return conditions


def _prune_rule(
    conditions: list[Condition], features: pd.DataFrame, is_bad: np.ndarray
) -> list[Condition]:
    """Greedily drop conditions while the error on held-out rows does not increase. Ties drop the latest condition."""

    def score(candidate: list[Condition]) -> int:
        return np.where(is_bad, 1, -1)[_coverage_mask(candidate, features)].sum()

    while len(conditions) > 1:
        pruned = max(
            (
                conditions[:i] + conditions[i + 1 :]
                for i in reversed(range(len(conditions)))
            ),
            key=score,
        )
        if score(pruned) < score(conditions):
            break
        conditions = pruned
    return conditions


def _precision_lower_bound(is_bad: np.ndarray) -> float:
    """Return the Wilson score lower bound (z = 2) on the fraction of bad rows."""
    n_bad, n_rows = is_bad.sum(), len(is_bad)
    return (n_bad + 2 - 2 * math.sqrt(n_bad * (n_rows - n_bad) / n_rows + 1)) / (
        n_rows + 4
    )


def _learn_next_rule(
    features: pd.DataFrame,
    is_bad: np.ndarray,
    grow_mask: np.ndarray,
    max_conditions: int,
) -> list[Condition]:
    """Grow and prune one candidate rule per starting feature, and return the most precise.

    Every feature is tried because the highest-gain first condition often has high coverage but low precision.
    """
    grown = (
        _grow_rule(features[grow_mask], is_bad[grow_mask], feature, max_conditions)
        for feature in features.columns
    )
    pruned = (
        _prune_rule(conditions, features[~grow_mask], is_bad[~grow_mask])
        for conditions in grown
    )
    return max(
        pruned,
        key=lambda rule: (
            _precision_lower_bound(is_bad[_coverage_mask(rule, features)]),
            -len(rule),
        ),
    )


def _label_entropy_bits(is_bad: np.ndarray) -> float:
    return -sum(
        count * math.log2(count / len(is_bad)) for count in np.bincount(is_bad) if count
    )


def learn_rules(
    features: pd.DataFrame, is_bad: np.ndarray, max_conditions: int = 4, seed: int = 0
) -> list[Rule]:
    """Learn an ordered list of rules that reject the rows flagged by ``is_bad``. Rows matching no rule are kept.

    Each rule is grown on two thirds of the rows not yet covered and pruned on the remaining third. To avoid fitting
    label noise, learning stops at the first rule whose precision is at most 0.5 or whose description length is at
    least the bits it saves on the labels. Empty or single-class input returns an empty list.
    """
    rng = np.random.default_rng(seed)
    rules: list[Rule] = []
    while is_bad.any():
        grow_mask = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            grow_mask[class_mask] = rng.permutation(class_mask.sum()) % 3 < 2
        conditions = _learn_next_rule(features, is_bad, grow_mask, max_conditions)
        covered = _coverage_mask(conditions, features)
        bits_saved = (
            _label_entropy_bits(is_bad)
            - _label_entropy_bits(is_bad[covered])
            - _label_entropy_bits(is_bad[~covered])
        )
        if (
            not conditions
            or is_bad[covered].mean() <= 0.5
            or bits_saved <= len(conditions) * math.log2(features.size)
        ):
            break
        rules.append(
            Rule(
                tuple(conditions),
                int(is_bad[covered].sum()),
                int((~is_bad[covered]).sum()),
            )
        )
        features = features[~covered]
        is_bad = is_bad[~covered]
    return rules
