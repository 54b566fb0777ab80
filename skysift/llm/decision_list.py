"""Quality rules for documents: fixed base limits, then a decision list learned from labelled ones."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.llm.text import RATES, bounded_sample, rates

#: A condition: a rate, whether it must be above the threshold, and the threshold.
Condition = tuple[str, bool, float]


def _matches(table: np.ndarray, rule: list[Condition]) -> np.ndarray:
    hit = np.ones(len(table), bool)
    for name, above, threshold in rule:
        values = table[:, RATES.index(name)]
        hit &= values > threshold if above else values <= threshold
    return hit


def _grow(table: np.ndarray, bad: np.ndarray, longest: int) -> list[Condition]:
    """Add the condition of largest information gain until no good document matches."""
    rule: list[Condition] = []
    inside = np.ones(len(table), bool)
    while len(rule) < longest and (~bad & inside).any():
        p, n = int((bad & inside).sum()), int((~bad & inside).sum())
        base, best = np.log2(p / (p + n)), (0.0, None)
        for i, name in enumerate(RATES):
            values = table[inside, i]
            wrong = bad[inside]
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, 65)[:-1], method="lower")).tolist():
                for above in (True, False):
                    hit = values > threshold if above else values <= threshold
                    caught = int(wrong[hit].sum())
                    if caught:
                        gain = caught * (np.log2(caught / int(hit.sum())) - base)
                        if gain > best[0] + 1e-9:
                            best = gain, (name, above, threshold)
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= _matches(table, rule[-1:])
    return rule


def learn_rules(table: np.ndarray, bad: np.ndarray, purity: float = 0.9, fewest: int = 10, longest: int = 3,
                seed: int = 7) -> list[list[Condition]]:
    """Sequential covering: one rule after another, each learned from what the earlier ones leave.

    `table` has a column for each of RATES, `bad` marks the rows to reject. A
    rule grows on two thirds of the rows and loses its last conditions for as
    long as that helps on the other third. Learning ends when a rule rejects
    fewer than `fewest` bad rows or is right less often than `purity`.
    """
    rules: list[list[Condition]] = []
    random = np.random.default_rng(seed)
    while bad.any() and not bad.all():
        grows = random.random(len(bad)) < 2 / 3
        if not bad[grows].any():
            break
        rule = _grow(table[grows], bad[grows], longest)

        def worth(kept: int) -> float:
            hit = _matches(table[~grows], rule[:kept])
            right = int((bad[~grows] & hit).sum())
            return (2 * right - int(hit.sum())) / max(1, int(hit.sum()))

        rule = rule[:max(range(len(rule), 0, -1), key=worth, default=0)]
        hit = _matches(table, rule)
        right = int((bad & hit).sum())
        if not rule or right < fewest or right < purity * int(hit.sum()):
            break
        rules.append(rule)
        table, bad = table[~hit], bad[~hit]
    return rules


def base_failed(count=F.col) -> Column:
    """Fewer than 50 words, or more than half of them in runs that repeat."""
    return (count("n_words") < 50) | (100 * count("n_repeat_words") > 50 * count("n_words"))


def rejecting_rule(rules: list[list[Condition]], count=F.col) -> Column:
    """The number, from 1, of the first rule that a document matches; NULL for documents to keep."""
    values = rates(count)
    number = F.when(F.lit(False), F.lit(0))
    for i, rule in enumerate(rules, 1):
        number = number.when(reduce(Column.__and__, (
            values[name] > threshold if above else values[name] <= threshold for name, above, threshold in rule)), i)
    return number


def fit_rules(measured: DataFrame, statistics: str, labels: DataFrame, rows: int = 40_000) -> list[list[Condition]]:
    """Learn rules that reject documents of quality 0, from about `rows` labelled documents (all, if there are fewer)."""
    values = rates(lambda name: F.col(f"{statistics}.{name}"))
    labelled = measured.select("doc_id", *[values[name].alias(name) for name in RATES]).join(labels, "doc_id")
    sample = bounded_sample(labelled, rows, seed=9).orderBy("doc_id", *RATES).toPandas()
    return learn_rules(sample[RATES].to_numpy(np.float64), sample["quality"].to_numpy() == 0)
