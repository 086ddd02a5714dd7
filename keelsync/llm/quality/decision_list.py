"""Learn an ordered list of rejection rules by sequential covering.

Each rule is grown on two thirds of the rows not covered by earlier rules, adding one threshold at
a time by FOIL gain. It is then pruned on the remaining third, as in Cohen's "Fast Effective Rule
Induction" (1995).
"""

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_CONDITIONS = 4
_MAX_FAILED_RULES = 3
_MIN_RULE_SCORE = 2


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(
        self, statistics: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def holds(
        self, statistics: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )


def first_match(rules: Sequence[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    statistics: pd.DataFrame,
    is_bad: np.ndarray,
    false_reject_cost: float = 5,
    margin: float = 2,
) -> list[Rule]:
    """Learn rules that each reject more than `false_reject_cost` bad rows per good row rejected.

    While growing a rule, good rows are shifted `margin` standard deviations towards the threshold.
    This leaves a safety margin for good rows that are not in the training sample.
    """
    rng = np.random.default_rng(0)
    rules = []
    failures = 0
    margins = margin * statistics[~is_bad].std(ddof=0)
    while is_bad.any() and failures < _MAX_FAILED_RULES:
        is_train = rng.random(len(is_bad)) < 2 / 3
        candidates = _grow_rules(statistics[is_train], is_bad[is_train], margins)
        score_fn = partial(
            _score_rule, statistics[~is_train], is_bad[~is_train], false_reject_cost
        )
        # Prune by keeping the rule prefix that scores best on the held-out rows.
        rule = max(reversed(candidates), key=score_fn, default=None)
        if (
            rule
            and _score_rule(statistics, is_bad, false_reject_cost, rule)
            >= _MIN_RULE_SCORE
        ):
            rules.append(rule)
            uncovered = ~rule.holds(statistics).to_numpy()
            statistics = statistics[uncovered]
            is_bad = is_bad[uncovered]
        else:
            failures += 1
    return rules


def _score_rule(
    statistics: pd.DataFrame, is_bad: np.ndarray, cost: float, rule: Rule
) -> float:
    return np.where(is_bad, 1, -cost)[rule.holds(statistics).to_numpy()].sum()


def _grow_rules(
    statistics: pd.DataFrame, is_bad: np.ndarray, margins: pd.Series
) -> list[Rule]:
    """Return increasingly strict rules. A tighter threshold on a statistic replaces the old one."""
    conditions, candidates = {}, []
    while is_bad.any() and not is_bad.all() and len(candidates) < _MAX_CONDITIONS:
        splits = [
            _find_best_split(
                statistics[name] + sign * margins[name] * ~is_bad,
                is_bad,
                above=sign > 0,
            )
            for name in statistics
            for sign in (1, -1)
        ]
        best = max(filter(None, splits), key=lambda split: split.gain, default=None)
        if best is None:
            break
        conditions[best.condition.statistic, best.condition.above] = best.condition
        candidates.append(Rule(tuple(conditions.values())))
        statistics, is_bad = statistics[best.covered], is_bad[best.covered]
    return candidates


class _Split(NamedTuple):
    gain: float
    condition: Condition
    covered: np.ndarray


def _find_best_split(
    column: pd.Series, is_bad: np.ndarray, above: bool
) -> _Split | None:
    """Return the split with the highest FOIL gain, or None if no split has a positive gain.

    The threshold is the midpoint between two adjacent distinct values.
    """
    values, inverse = np.unique(column.to_numpy(), return_inverse=True)
    num_bad, num_rows = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (is_bad, None)
    )
    if above:
        num_bad = is_bad.sum() - num_bad
        num_rows = len(is_bad) - num_rows
    gains = num_bad * np.log(np.maximum(num_bad, 1) / num_rows / is_bad.mean())
    if gains.max(initial=0) <= 0:
        return None
    condition = Condition(
        str(column.name), above, float(values[gains.argmax() :][:2].mean())
    )
    return _Split(gains.max(), condition, condition.holds(column.to_frame()).to_numpy())
