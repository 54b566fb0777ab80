"""A quality classifier learned from trusted good documents and unlabelled ones."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.llm.text import RATES, bounded_sample, rates

#: Shares of the rows below the edges of bins; narrow at both ends, where bad texts stand out.
EDGES = [0.01, 0.04, 0.12, 0.3, 0.7, 0.88, 0.96, 0.99]
BINS = len(EDGES) + 1
SHRINK = 1e-3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights for the bin that each rate of a text falls into, and a constant."""
    edges: list[np.ndarray]
    weights: np.ndarray

    def bins(self, table: np.ndarray) -> np.ndarray:
        """For each row the weights that count, one per rate and the constant at the end."""
        columns = [i * BINS + np.searchsorted(edges, table[:, i], side="left") for i, edges in enumerate(self.edges)]
        return np.stack([*columns, np.full(len(table), len(self.edges) * BINS)], 1)

    def score(self, table: np.ndarray) -> np.ndarray:
        return _sigmoid(self.weights[self.bins(table)].sum(1))


def _descend(model: QualityModel, good: np.ndarray, any_: np.ndarray, risk_gradient, steps: int,
             shrink: float = SHRINK) -> None:
    """Adam on the weights; `risk_gradient` gives the slope of the risk at each row's output."""
    good_bins, any_bins = model.bins(good), model.bins(any_)
    size = len(model.weights)
    first, second = np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        slopes = risk_gradient(model.weights[good_bins].sum(1), model.weights[any_bins].sum(1))
        gradient = shrink * model.weights
        for bins, slope in zip((good_bins, any_bins), slopes):
            gradient += np.bincount(bins.ravel(), np.repeat(slope, bins.shape[1]), size)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        model.weights -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)


def estimate_prior(good: np.ndarray, any_: np.ndarray) -> float:
    """The share of good documents among `any_`, from scores that rank good ones higher.

    Above any score, unlabelled documents include at least the good ones, so
    their share there over that of the trusted ones bounds the prior from
    above. The smallest bound, with a margin for chance, is the estimate.
    """
    cuts = np.unique(np.quantile(good, np.linspace(0, 0.9, 91)))
    above = 1 - np.searchsorted(np.sort(good), cuts, side="left") / len(good)
    among = 1 - np.searchsorted(np.sort(any_), cuts, side="left") / len(any_)
    margin = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(any_) ** -0.5)
    best = int(np.argmin((among + margin) / above))
    return float(np.clip(among[best] / above[best], 0.01, 0.99))


def fit(good: np.ndarray, any_: np.ndarray, steps: int = 400) -> QualityModel:
    """Minimise the non-negative unbiased risk of telling good from bad documents.

    With prior p, bad documents' share of the risk is that of unlabelled ones
    taken as bad, less p times that of good ones taken as bad. It can't be
    negative in truth, so where it falls below zero, a step goes the other way.
    """
    both = np.concatenate([good, any_])
    edges = [np.unique(np.quantile(both[:, i], EDGES, method="lower"))
             for i in range(both.shape[1])]
    model = QualityModel(edges, np.zeros(both.shape[1] * BINS + 1))
    # Rank with one half of the rows and estimate on the other, which the ranking doesn't know by heart.
    _descend(model, good[::2], any_[::2], lambda g, u: (-_sigmoid(-g) / len(g), _sigmoid(u) / len(u)), steps // 2)
    prior = estimate_prior(model.score(good[1::2]), model.score(any_[1::2]))
    model.weights[:] = 0

    def slopes(g: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        as_bad = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
        good_as_bad, any_as_bad = -prior * _sigmoid(g) / len(g), _sigmoid(u) / len(u)
        if as_bad < 0:
            return -good_as_bad, -any_as_bad
        return -prior * _sigmoid(-g) / len(g) + good_as_bad, any_as_bad

    _descend(model, good, any_, slopes, steps)
    return model


def fit_quality_model(measured: DataFrame, statistics: str, labels: DataFrame, rows: int = 30_000) -> QualityModel | None:
    """Fit on about `rows` trusted documents (quality 1) and as many of all documents, whatever their label.

    Fewer are used where there are fewer; without any good label there is no model.
    """
    values = rates(lambda name: F.col(f"{statistics}.{name}"))
    table = measured.select("doc_id", *[values[name].alias(name) for name in RATES])
    samples = [bounded_sample(part, rows, seed).orderBy("doc_id", *RATES).toPandas()[RATES].to_numpy(np.float64)
               for part, seed in ((table.join(labels.filter("quality = 1"), "doc_id", "left_semi"), 1), (table, 2))]
    return fit(*samples) if all(map(len, samples)) else None


def quality_score(model: QualityModel | None, statistics: str) -> Column:
    """The probability that a document is good, from 0 to 1; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    def run(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([column.to_numpy(np.float64) for column in columns], 1)))

    values = rates(lambda name: F.col(f"{statistics}.{name}"))
    return F.pandas_udf(run, "double")(*[values[name] for name in RATES])
