"""Decision lists by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from demandcast.functions.sql import double, text
from demandcast.llm.arrays import run_start_mask

_PRUNE_EVERY = 3


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping[str, np.ndarray]) -> np.ndarray:
        return (statistics[self.statistic] > self.threshold) == self.above

    def sql(self, expressions: Mapping[str, str]) -> str:
        return f"({expressions[self.statistic]}) {self._sign} {double(self.threshold)}"

    def __str__(self) -> str:
        return f"{self.statistic} {self._sign} {self.threshold:.4g}"

    @property
    def _sign(self) -> str:
        return ">" if self.above else "<="


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctive rules. A row is rejected by the first rule it matches, and accepted if it matches none."""

    rules: tuple[Rule, ...] = ()

    def sql(self, expressions: Mapping[str, str]) -> str:
        """Build a CASE expression that describes the first matching rule, given each statistic's SQL expression."""
        branches = [
            f"WHEN {' AND '.join(cond.sql(expressions) for cond in rule)} THEN {text(' and '.join(map(str, rule)))}"
            for rule in self.rules
        ]
        return f"CASE {' '.join(branches)} END" if branches else "string(NULL)"


def learn_decision_list(
    statistics: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    weights: np.ndarray,
    min_precision: float = 0.8,
    min_rows: int = 3,
) -> DecisionList:
    """Learn rules sequentially, each from the examples not covered by earlier rules.

    Each rule is grown on two thirds of those examples and pruned on the held-out third. Learning stops at the first
    rule that is mostly wrong on the held-out set, covers fewer than ``min_rows`` bad examples, or has precision below
    ``min_precision``.
    """
    bad_weights = weights * is_bad
    good_weights = weights * ~is_bad
    remaining = np.ones(len(is_bad), bool)
    rules = []
    while np.count_nonzero(remaining & is_bad) >= min_rows:
        rank_in_class = np.where(
            is_bad, np.cumsum(remaining & is_bad), np.cumsum(remaining & ~is_bad)
        )
        held_out = remaining & (rank_in_class % _PRUNE_EVERY == 0)
        conditions = _grow_rule(
            statistics, bad_weights, good_weights, remaining & ~held_out
        )
        if not conditions:
            break
        coverage = (
            np.logical_and.accumulate(
                [condition.holds(statistics) for condition in conditions]
            )
            & remaining
        )
        scores = (coverage & held_out) @ (bad_weights - good_weights)
        is_precise = coverage @ bad_weights >= min_precision * (coverage @ weights)
        best_idx = np.argmax(np.where(is_precise, scores, -np.inf))
        if (
            not is_precise[best_idx]
            or scores[best_idx] < 0
            or np.count_nonzero(coverage[best_idx] & is_bad) < min_rows
        ):
            break
        rules.append(tuple(conditions[: best_idx + 1]))
        remaining &= ~coverage[best_idx]
    return DecisionList(tuple(rules))


def _grow_rule(
    statistics: Mapping[str, np.ndarray],
    bad_weights: np.ndarray,
    good_weights: np.ndarray,
    covered: np.ndarray,
) -> Sequence[Condition]:
    """Greedily add conditions by information gain until no good example is covered or no split has positive gain."""
    conditions = []
    while good_weights[covered].any():
        splits = [
            split
            for name, values in statistics.items()
            for split in _find_best_splits(
                name, values[covered], bad_weights[covered], good_weights[covered]
            )
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(statistics)
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, bad_weights: np.ndarray, good_weights: np.ndarray
) -> list[tuple]:
    """Return the FOIL gain, margin and condition for the best threshold in each direction.

    Thresholds are midpoints between adjacent values. The margin, used as a tie-breaker, is the gap between those
    values divided by the standard deviation of the good examples.
    """
    order = np.argsort(values)
    good_std = np.std(values[good_weights > 0]) + 1e-12
    values = values[order]
    split_idx = np.flatnonzero(run_start_mask(values))[1:]
    if not len(split_idx):
        return []
    bad_below = np.cumsum(bad_weights[order])[split_idx - 1]
    good_below = np.cumsum(good_weights[order])[split_idx - 1]
    base_rate = bad_weights.sum() / (bad_weights.sum() + good_weights.sum())
    splits = []
    for above, true_pos, false_pos in (
        (False, bad_below, good_below),
        (True, bad_weights.sum() - bad_below, good_weights.sum() - good_below),
    ):
        gains = np.round(
            true_pos
            * np.log(np.maximum(true_pos, 1e-12) / (true_pos + false_pos) / base_rate),
            6,
        )
        low, high = values[split_idx[np.argmax(gains)] - 1 :][:2]
        splits.append(
            (
                gains.max(),
                (high - low) / good_std,
                Condition(name, above, float(low + high) / 2),
            )
        )
    return splits
