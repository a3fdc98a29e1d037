"""Decision lists learned by sequential covering, based on IREP (Fürnkranz and Widmer, ICML 1994).

Each rule is grown on two thirds of the examples, one threshold at a time, and pruned to the prefix
that performs best on the held-out third. Covered examples are then removed and the next rule is
learned from the rest. Each step is one Spark aggregation that returns a small histogram.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log2,
    signum,
    when,
)

from basketcast.functions.numeric import finite_or_null
from basketcast.operators.columns import stack_entries

# Candidate thresholds lie between logarithmic bins, each about 4% wide.
BINS_PER_DOUBLING = 16


class Condition(NamedTuple):
    """A threshold test (`>` or `<=`) on a feature. Missing values fail both comparisons."""

    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        """Return a boolean column that is true where the condition holds."""
        compare = operator.gt if self.above else operator.le
        return coalesce(
            compare(finite_or_null(self.statistic), self.threshold), lit(False)
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def covers(self) -> Column:
        """Return a boolean column that is true where all conditions hold."""
        return reduce(
            operator.and_, [cond.holds() for cond in self.conditions], lit(True)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the first rule that covers each row as a string, or null if none does."""
    cases = when(lit(False), "")
    for rule in rules:
        cases = cases.when(rule.covers(), str(rule))
    return cases


def learn_rules(
    examples: DataFrame,
    feature_cols: Sequence[str],
    is_positive: Column,
    is_holdout: Column,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules that cover the positive examples, strongest first.

    Returns no rules if either class is absent. Ties between conditions are broken by the widest gap
    around the threshold.

    Args:
        examples: Training data. Should be materialized, as it is scanned once per step.
        feature_cols: Numeric columns that rules may test.
        is_positive: Predicate selecting the examples to cover.
        is_holdout: Predicate selecting the examples used to prune rules rather than grow them.
        max_rules: Maximum number of rules.
        max_conditions: Maximum number of conditions per rule.
        min_precision: Learning stops when a rule's precision falls below this.
        min_support: Learning stops when a rule covers fewer positives than this.
    """
    rules = []
    while len(rules) < max_rules:
        unpruned = _grow_rule(
            examples.filter(~is_holdout), feature_cols, is_positive, max_conditions
        )
        if not unpruned.conditions:
            break
        rule, n_positive, n_negative = _prune_rule(
            unpruned, examples, is_positive, is_holdout
        )
        if n_positive < max(min_support, min_precision * (n_positive + n_negative)):
            break
        rules.append(rule)
        examples = examples.filter(~rule.covers())
    return rules


class _CandidateSplit(NamedTuple):
    gain: float
    gap: float
    condition: Condition
    n_negative: int


def _grow_rule(
    examples: DataFrame,
    feature_cols: Sequence[str],
    is_positive: Column,
    max_conditions: int,
) -> Rule:
    """Greedily add the condition with the highest FOIL gain until the rule covers no negatives."""
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        histograms = _compute_histograms(
            examples.filter(rule.covers()), feature_cols, is_positive
        )
        best = max(
            (split for name, bins in histograms for split in _cuts(name, bins)),
            default=None,
        )
        if best is None or best.gain <= 0:
            break
        rule = Rule((*rule.conditions, best.condition))
        if not best.n_negative:
            break
    return rule


def _compute_histograms(
    examples: DataFrame, feature_cols: Sequence[str], is_positive: Column
) -> Iterator[tuple[str, list[Row]]]:
    """Count both classes per feature and bin. The range of a double bounds the number of bins."""
    values = {name: {"value": finite_or_null(name)} for name in feature_cols}
    unpivoted = examples.select(
        is_positive.alias("positive"), stack_entries("statistic", values)
    )
    bin_index = floor(log2(F.abs("value")) * BINS_PER_DOUBLING)
    bins = unpivoted.groupBy("statistic", signum("value"), bin_index).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count_if("positive").alias("p"),
        count_if(~col("positive")).alias("n"),
    )
    by_name = operator.attrgetter("statistic")
    for name, group in groupby(sorted(bins.collect(), key=by_name), by_name):
        yield name, list(group)


def _cuts(feature: str, bins: list[Row]) -> Iterator[_CandidateSplit]:
    """Yield scored candidate splits for both sides of each threshold between adjacent bins."""
    base_rate = sum(row.p for row in bins) / max(sum(row.p + row.n for row in bins), 1)
    bins = sorted((row for row in bins if row.low is not None), key=lambda row: row.low)
    cum_pos, cum_neg = (list(accumulate(row[label] for row in bins)) for label in "pn")
    for (lower, upper), p_below, n_below in zip(pairwise(bins), cum_pos, cum_neg):
        threshold = _pick_round_threshold(lower.high, upper.low)
        gap = (upper.low - lower.high) / (abs(upper.low) + abs(lower.high))
        counts_by_side = {
            False: (p_below, n_below),
            True: (cum_pos[-1] - p_below, cum_neg[-1] - n_below),
        }
        for above, (p, n) in counts_by_side.items():
            if p:
                gain = p * math.log2(p / (p + n) / base_rate)
                yield _CandidateSplit(
                    gain, gap, Condition(feature, above, threshold), n
                )


def _pick_round_threshold(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of the range."""
    midpoint = low / 2 + high / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in candidates if abs(value - midpoint) < (high - low) / 4), low
    )


def _prune_rule(
    rule: Rule, examples: DataFrame, is_positive: Column, is_holdout: Column
) -> tuple[Rule, int, int]:
    """Return the prefix with the best holdout accuracy and its total positive and negative counts.

    Ties are broken by accuracy on all examples, then by the shorter prefix.
    """
    prefixes = [Rule(rule.conditions[: end + 1]) for end in range(len(rule.conditions))]
    masks = [
        is_holdout & is_positive,
        is_holdout & ~is_positive,
        is_positive,
        ~is_positive,
    ]
    counts = [
        array(*[count_if(prefix.covers() & mask) for mask in masks])
        for prefix in prefixes
    ]
    scored = [
        ((holdout_p - holdout_n, p - n), prefix, p, n)
        for prefix, (holdout_p, holdout_n, p, n) in zip(
            prefixes, examples.agg(*counts).first()
        )
    ]
    return max(scored, key=operator.itemgetter(0))[1:]
