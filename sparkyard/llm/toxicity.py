"""Toxicity by a chain of linear classifiers over the words of a text.

The categories are predicted one after the other. Each model sees which words occur and, on
top, the probabilities of the earlier categories. While training, those come from models that
did not see the row (out-of-fold), so later models learn how far to trust them.

The models are fitted on a bounded sample of labelled documents and applied to every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.common import once_per_worker, table

TRAINING_ROWS = 8_000
LEAST_DOCUMENTS = 5     # a feature must occur in so many training documents
KEPT_FEATURES = 1_000   # features kept per category, by how surely their rates differ
FOLDS = 4
PENALTY = 0.3
THRESHOLD = 0.4
_WORD = re.compile(r"\w+")
_STEMS = (4, 5)         # lengths of the word beginnings that count as features too


def text_features(text: str) -> set[str]:
    """The words of a text and their beginnings, which inflected and coined forms share."""
    words = set(_WORD.findall(text.lower()))
    return words.union(*({word[:n] + "*" for word in words} for n in _STEMS))


class WordRows:
    """Documents as lists of feature numbers, each feature being a word that occurs or not."""

    def __init__(self, features: list[np.ndarray], width: int):
        self.width = width
        self.sizes = np.fromiter(map(len, features), np.int64, len(features))
        self.flat = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(features)), self.sizes)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.flat], minlength=len(self.sizes))

    def summed(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.flat, values[self.row], minlength=self.width)


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -35, 35)))


def fit_logistic(words: WordRows, extra: np.ndarray, label: np.ndarray, weight: np.ndarray,
                 steps: int = 12) -> np.ndarray:
    """Penalised logistic regression by Newton steps, each solved by conjugate gradients.

    ``extra`` holds dense columns, the constant first. Rows of weight 0 are left out.
    """
    times = lambda w: words.times(w[:words.width]) + extra @ w[words.width:]
    summed = lambda v: np.concatenate([words.summed(v), extra.T @ v])
    solution = np.zeros(words.width + extra.shape[1])
    penalty = np.full(len(solution), PENALTY)
    penalty[words.width] = 1e-6
    for _ in range(steps):
        chance = _sigmoid(times(solution))
        slope = summed(weight * (label - chance)) - penalty * solution
        curve = weight * np.maximum(chance * (1 - chance), 1e-6)
        step, rest = np.zeros_like(solution), slope.copy()
        way, size = rest.copy(), rest @ rest
        for _ in range(25):
            if size < 1e-10:
                break
            bent = summed(curve * times(way)) + penalty * way
            length = size / (way @ bent)
            step += length * way
            rest -= length * bent
            way, size = rest + (rest @ rest) / size * way, rest @ rest
        solution += step
        if np.abs(step).max() < 1e-4:
            break
    return solution


def telling_features(rows: WordRows, labels: np.ndarray) -> np.ndarray:
    """Numbers of the features whose rates differ most surely between a category's two sides."""
    counts = np.bincount(rows.flat, minlength=rows.width)
    kept = []
    for label in labels.T.astype(float):
        share = label.mean() if len(label) else 0.0
        surprise = (rows.summed(label) - share * counts) \
            / (np.sqrt(counts * share * (1 - share)) + 0.5)
        surprise[counts < LEAST_DOCUMENTS] = 0
        best = np.argsort(-np.abs(surprise), kind="stable")[:KEPT_FEATURES]
        kept.append(best[surprise[best] != 0])
    return np.unique(np.concatenate(kept))


class Chain:
    """The fitted models in order, and the words they know."""

    def __init__(self, words: list[str], models: list[np.ndarray]):
        self.words = dict(zip(words, range(len(words)), strict=True))
        self.models = models

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """One column per category."""
        known = self.words.keys()
        rows = WordRows([np.array([self.words[w] for w in known & text_features(t)],
                                  np.int64) for t in texts], len(self.words))
        extra = np.ones((len(texts), 1))
        for model in self.models:
            chance = _sigmoid(rows.times(model[:rows.width]) + extra @ model[rows.width:])
            extra = np.column_stack([extra, chance])
        return extra[:, 1:]


def fit_chain(texts: list[str], labels: np.ndarray) -> Chain:
    """Fit one model per label column, in column order.

    The models behind out-of-fold probabilities choose their features without the fold, too.
    """
    number: dict[str, int] = {}
    found = [np.array([number.setdefault(w, len(number)) for w in sorted(text_features(text))],
                      np.int64) for text in texts]

    def choose(seen: np.ndarray) -> tuple[np.ndarray, WordRows]:
        """The features that the ``seen`` rows suggest, and all rows in terms of these."""
        kept = telling_features(WordRows([found[i] for i in np.flatnonzero(seen)], len(number)),
                                labels[seen])
        place = np.full(len(number), -1)
        place[kept] = np.arange(len(kept))
        return kept, WordRows([place[some][place[some] >= 0] for some in found], len(kept))

    fold = np.arange(len(texts)) % FOLDS
    kept, rows = choose(fold >= 0)
    parts = [choose(fold != k)[1] for k in range(FOLDS)]
    every = list(number)
    extra, models = np.ones((len(texts), 1)), []
    for label in labels.T.astype(float):
        models.append(fit_logistic(rows, extra, label, np.ones(len(texts))))
        unseen = np.zeros(len(texts))
        for k, part in enumerate(parts):
            model = fit_logistic(part, extra, label, (fold != k).astype(float))
            chance = _sigmoid(part.times(model[:part.width]) + extra @ model[part.width:])
            unseen[fold == k] = chance[fold == k]
        extra = np.column_stack([extra, unseen])
    return Chain([every[i] for i in kept], models)


def train_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, Column],
                id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Fit a chain on at most ``TRAINING_ROWS`` labelled documents, picked by a hash of the id.

    ``categories`` names each category and gives its 0/1 value from the columns of ``labels``.
    Rows with a null id or category are not used. Without any labelled text every probability
    is one half.
    """
    usable = labels.select(F.col(id_col).alias("_id"), *(
        value.cast("int").alias(f"_{name}") for name, value in categories.items())).dropna()
    picked = usable.dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_ROWS)
    words = F.array_join(F.array_distinct(F.split(F.lower(F.coalesce(text_col, F.lit(""))),
                                                  r"(?U)[^\w]+")), " ")
    rows = (docs.select(F.col(id_col).alias("_id"), words.alias("_words"))
            .join(F.broadcast(picked), "_id")  # bounded by TRAINING_ROWS
            .orderBy("_id", "_words").limit(TRAINING_ROWS).toPandas())
    return fit_chain(rows["_words"].to_list(), rows[[f"_{c}" for c in categories]].to_numpy())


def score_toxicity(docs: DataFrame, chain: Chain, categories: list[str],
                   text_col: str = "text") -> DataFrame:
    """Adds ``<category>_probability`` columns to the documents; a null text counts as empty."""
    key = hashlib.sha256(b"".join(model.tobytes() for model in chain.models)).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(chain)  # bounded by the training sample
    names = [f"{name}_probability" for name in categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = once_per_worker(("toxicity", key), lambda: shared.value)
        for batch in batches:
            texts = [value.as_py() or "" for value in batch.column(text_col)]
            columns = fitted.probabilities(texts).T if texts else np.zeros((len(names), 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)],
                                             names=[*batch.schema.names, *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, fields + "".join(f", `{name}` double" for name in names))


def flag_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds the chain's probabilities and ``toxic`` to ``docs``.

    The chain first predicts whether a text is junk rather than prose, then whether it is
    toxic. It is trained on ``labelled`` documents with their ``labels`` (quality, toxic).
    """
    categories = {"junk": 1 - F.col("quality"), "toxic": F.col("toxic")}
    chain = train_chain(labelled, labels, categories)
    return score_toxicity(docs, chain, list(categories)).withColumn(
        "toxic", F.col("toxic_probability") >= THRESHOLD)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability of junk and of toxic text for every document, and the verdict."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return flag_toxic(docs, docs, table(spark, root, "labels")).drop("text")
