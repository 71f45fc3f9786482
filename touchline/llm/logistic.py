"""Logistic regression on sparse yes-or-no text features, small enough for one machine."""

from __future__ import annotations

from array import array
from collections.abc import Iterable

import numpy as np


class Features:
    """Which features each of some texts has: one entry per text and feature."""

    def __init__(self, found: Iterable[set[str]]):
        self.known: dict[str, int] = {}
        self.size = 0
        rows, columns = array("i"), array("i")
        for names in found:
            columns.extend(self.known.setdefault(name, len(self.known)) for name in sorted(names))
            rows.extend([self.size] * len(names))
            self.size += 1
        self.rows, self.columns = np.array(rows, np.int32), np.array(columns, np.int32)

    def most_telling(self, wanted: np.ndarray, target: np.ndarray, limit: int) -> np.ndarray:
        """The features whose share differs most between the two classes of the wanted texts."""
        use = wanted[self.rows]
        having = np.bincount(self.columns[use], minlength=len(self.known))
        positive = np.bincount(self.columns[use], weights=target[self.rows[use]], minlength=len(self.known))
        share = target[wanted].mean()
        score = np.abs(positive - share * having) / np.sqrt(np.maximum(having, 1))
        score[having < 3] = 0
        best = np.argsort(-score, kind="stable")[:limit]
        return best[score[best] > 0]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """A row per text and a column per chosen feature."""
        place = np.full(len(self.known), -1)
        place[columns] = np.arange(len(columns))
        out = np.zeros((self.size, len(columns)))
        use = place[self.columns] >= 0
        out[self.rows[use], place[self.columns[use]]] = 1
        return out


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(x: np.ndarray, target: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of the columns and, last, the intercept, by Newton steps with a squared penalty.

    Both classes weigh the same in total. With one class only, the intercept
    alone says which.
    """
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    share = target.mean() if len(target) else 0.0
    if share in (0.0, 1.0):
        weights[-1] = 10.0 if share else -10.0
        return weights
    each = np.where(target > 0, 0.5 / share, 0.5 / (1 - share))
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-6
    for _ in range(30):
        p = probability(x @ weights)
        slope = x.T @ (each * (p - target)) + ridge * weights
        step = np.linalg.solve((x.T * (each * p * (1 - p))) @ x + np.diag(ridge), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
