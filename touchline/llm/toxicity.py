"""Toxic documents, found by a chain of classifiers.

The categories are predicted one after another. Each has a linear model over
the words of a text and their beginnings (which catch inflected forms), and
each later model also sees the probabilities of the earlier categories. For
its training these come from models that did not see the row, so that a later
model learns how far to trust the earlier ones.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.logistic import Features, fit, probability
from touchline.llm.remembered import Remembered
from touchline.session import read_table, ship_library

#: In the order of the chain.
CATEGORIES = ("low_quality", "toxic")
#: About as many labelled rows are used for training, picked by a hash of their id.
TRAINING_ROWS = 5000
FOLDS = 3
#: Features of one category's model.
FEATURES = 400
#: Lengths of the word beginnings that are features.
BEGINNINGS = (4, 5)
#: Probability from which on a document counts as toxic.
TOXIC_FROM = 0.5
#: Words whose features a task remembers.
REMEMBERED = 100_000

_WORD = re.compile(r"\w+")


def _features_of(token: str) -> set[str]:
    """The words in a run without white space, and their beginnings, which end in a star."""
    words = _WORD.findall(token.lower())
    return {*words, *(f"{word[:n]}*" for word in words for n in BEGINNINGS if len(word) >= n)}


@dataclass
class Chain:
    """Trained models: for each feature a weight per category, and what each model adds for earlier categories."""

    weights: dict[str, np.ndarray]
    intercepts: np.ndarray
    earlier: np.ndarray  # [category, earlier category]

    def probabilities(self, found: list[set[str]]) -> np.ndarray:
        """One row per text, one column per category."""
        zero = np.zeros(len(self.intercepts))
        scores = np.array([sum((self.weights[x] for x in sorted(names)), zero) for names in found]).reshape(-1, len(zero))
        scores += self.intercepts
        out = np.zeros_like(scores)
        for k in range(scores.shape[1]):
            out[:, k] = probability(scores[:, k] + out[:, :k] @ self.earlier[k, :k])
        return out


def train(texts: Sequence[str], labels: np.ndarray) -> Chain:
    """Train a chain on texts and their 0/1 labels, one column per category."""
    features = Features(set().union(*map(_features_of, set(text.split()))) for text in texts)
    n = labels.shape[1]
    fold = np.arange(len(texts)) % FOLDS
    unseen = np.zeros(labels.shape)
    everyone = np.ones(len(texts), bool)
    names = list(features.known)
    weights: dict[str, np.ndarray] = {}
    intercepts, earlier = np.zeros(n), np.zeros((n, n))
    for k in range(n):
        target = labels[:, k].astype(float)

        def fitted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            columns = features.most_telling(rows, target, FEATURES) if rows.any() else np.zeros(0, int)
            x = np.column_stack([features.dense(columns), unseen[:, :k]])
            return columns, x, fit(x[rows], target[rows])

        for part in range(FOLDS):
            _, x, w = fitted(fold != part)
            held = fold == part
            unseen[held, k] = probability(x[held] @ w[:-1] + w[-1])
        columns, _, w = fitted(everyone)
        for column, value in zip(columns, w):
            weights.setdefault(names[column], np.zeros(n))[k] = value
        intercepts[k], earlier[k, :k] = w[-1], w[len(columns):-1]
    return Chain(weights, intercepts, earlier)


def train_on(docs: DataFrame, labels: DataFrame) -> Chain:
    """Train on the documents that ``labels`` (doc_id, quality, toxic) covers.

    About TRAINING_ROWS rows are taken, whichever hash lowest, so the driver
    holds no more however many labels there are. Rows without a label or text
    are left out, and equal texts count once. Without any row, nothing is toxic.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
             .select(F.col("doc_id").alias("labelled_id"), (1 - F.col("quality")).alias("low_quality"), "toxic"))
    size = known.count()
    bound = int(2**31 * min(1.0, TRAINING_ROWS / max(size, 1)))
    known = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(2**31)) < bound)
    rows = (docs.select(docs["doc_id"].alias("labelled_id"), docs["text"].alias("text")).where("text IS NOT NULL")
            .join(known, "labelled_id").toPandas().sort_values(["labelled_id", "text"]).drop_duplicates("text"))
    return train(rows["text"].tolist(), rows[list(CATEGORIES)].to_numpy())


def probabilities(text: Column, chain: Chain) -> Column:
    """The probability of each category, as a struct. A null text counts as empty."""
    schema = ", ".join(f"{name} double" for name in CATEGORIES)

    vocabulary = set(chain.weights)

    @F.pandas_udf(schema)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features = Remembered(lambda token: tuple(_features_of(token) & vocabulary), REMEMBERED)
        for texts in batches:
            found = [set(itertools.chain.from_iterable(map(features.__getitem__, text.split())))
                     for text in texts.fillna("")]
            yield pd.DataFrame(chain.probabilities(found), columns=list(CATEGORIES))

    return score(text)


def toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """Judge each document: doc_id, the probability of each category, and toxic as a decision.

    One row per input row, whatever its id. Null and empty texts are judged by
    the intercepts alone, which lean to neither side unless words speak.
    """
    ship_library(docs.sparkSession)
    judged = docs.select(docs["doc_id"].alias("doc_id"), probabilities(docs["text"], chain).alias("p"))
    return judged.select("doc_id", *(F.col(f"p.{name}").alias(f"p_{name}") for name in CATEGORIES),
                         (F.col("p.toxic") >= TOXIC_FROM).alias("toxic"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity(docs, train_on(docs, read_table(spark, tables_dir, "labels")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, as judged by a chain trained on those with labels."""
    ship_library(docs.sparkSession)
    return docs.where(probabilities(docs["text"], train_on(docs, labels))["toxic"] < TOXIC_FROM)
