"""Document quality by ordinal regression on graded ratings.

One weight per hashed text feature is shared by all grades, and ordered
thresholds split the resulting score: P(grade > k) = sigmoid(score - threshold[k]).
This gives an expected grade for ranking and the probability of a sufficient
grade for selection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rated documents that the model is fitted on at most; every text is scored.
SAMPLE = 10_000
#: Rated documents a word must occur in to get a weight.
LEAST_USES = 4
STEPS, RATE, DECAY = 250, 0.1, 2e-4
EDGES = ".,;:!?\"'()[]"
SYMBOLS = re.compile(r"""[^\w\s.,;:!?'"()\[\]-]+(?=\s|$)""")
STYLE_SCALE = 5.0


def features(text: str | None) -> tuple[set[int], list[float]]:
    """Hashes of a text's distinct words, and the style of its words.

    Words are compared in lower case without the marks around them. The style
    has the shares of words that repeat the one before, are in capitals, end
    in symbols or have no letter at an end, and one value that only short
    texts have.
    """
    words = (text or "").split()
    if not words:
        return set(), [0.0, 0.0, 0.0, 0.0, STYLE_SCALE]
    hashes = {crc32(word.strip(EDGES).lower().encode()) for word in set(words)}
    share = STYLE_SCALE / len(words)
    return hashes, [share * sum(map(str.__eq__, words, words[1:])),
                    share * sum(map(str.isupper, words)),
                    share * len(SYMBOLS.findall(text)),
                    share * sum(not (w[0].isalpha() or w[-1].isalpha() or w.strip(EDGES).isalpha())
                                for w in words),
                    share]


@dataclass
class OrdinalModel:
    """Shared weights and ordered thresholds of a cumulative-link model."""

    words: dict[int, float]
    style: np.ndarray
    thresholds: np.ndarray

    def score(self, text: str | None) -> float:
        hashes, style = features(text)
        return sum(map(self.words.__getitem__, self.words.keys() & hashes)) + float(self.style @ style)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def fit_ordinal(rows: list[tuple[np.ndarray, list[float], int]], grades: int) -> OrdinalModel:
    """Fits the likelihood of the observed grades by full-batch Adam with weight decay."""
    if not rows:
        return OrdinalModel({}, np.zeros(5), np.linspace(-1, 0, grades - 1))
    counts = np.array([len(row[0]) for row in rows])
    known, column, uses = np.unique(
        np.concatenate([row[0] for row in rows]), return_inverse=True, return_counts=True)
    frequent = uses >= LEAST_USES
    owner = np.repeat(np.arange(len(rows)), counts)[frequent[column]]
    column = (np.cumsum(frequent) - 1)[column[frequent[column]]]
    style, grade = np.array([row[1] for row in rows]), np.array([row[2] for row in rows])
    width = int(frequent.sum())
    split = (width, width + style.shape[1])
    share = np.array([(grade > k).mean() for k in range(grades - 1)]).clip(0.01, 0.99)
    values = np.concatenate([np.zeros(split[1]), np.log((1 - share) / share)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, of_style, thresholds = np.split(values, split)
        scores = np.bincount(owner, weights[column], len(rows)) + style @ of_style
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper = 1 / (1 + np.exp(np.clip(edges[grade] - scores, -500, 500)))
        lower = 1 / (1 + np.exp(np.clip(edges[grade + 1] - scores, -500, 500)))
        pull = (1 - upper - lower) / len(rows)  # derivative of the log likelihood by the score
        chance = np.maximum(upper - lower, 1e-12) * len(rows)
        by_edge = (np.bincount(grade + 1, lower * (1 - lower) / chance, grades + 1)
                   - np.bincount(grade, upper * (1 - upper) / chance, grades + 1))[1:-1]
        slope = np.concatenate([np.bincount(column, pull[owner], width), style.T @ pull, by_edge])
        slope[:split[1]] -= DECAY * values[:split[1]]
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope ** 2 - square)
        values += RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        values[split[1]:] = np.maximum.accumulate(values[split[1]:])
    weights, of_style, thresholds = np.split(values, split)
    return OrdinalModel(dict(zip(known[frequent].tolist(), weights.tolist())), of_style, thresholds)


def train(docs: DataFrame, ratings: DataFrame, grades: int = 3, sample: int = SAMPLE) -> OrdinalModel:
    """Fits on the texts of at most `sample` rated documents, chosen by a hash of their id.

    `ratings` has (doc_id, grade) with grades from 0; rows with a null in
    either are left out. Only the sample's features reach the driver.
    """
    chosen = ratings.where("doc_id is not null and grade is not null").dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)

    @F.pandas_udf("words array<long>, style array<double>")
    def extract(texts: pd.Series) -> pd.DataFrame:
        found = [features(text) for text in texts]
        return pd.DataFrame({"words": [sorted(f[0]) for f in found], "style": [f[1] for f in found]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `sample` ids
            .select("doc_id", "grade", extract("text").alias("f")).select("doc_id", "grade", "f.*"))
    table = rows.toArrow().sort_by("doc_id").combine_chunks()
    if not len(table):
        return fit_ordinal([], grades)
    words = [part.values.to_numpy() for part in table["words"]]  # stays in compact arrays
    return fit_ordinal(list(zip(words, table["style"].to_pylist(), table["grade"].to_pylist())), grades)


def rating(text: Column, model: OrdinalModel) -> Column:
    """Struct of the expected grade and the probability of the top grade for a text."""
    @F.pandas_udf("expected_grade double, top_probability double")
    def rate(texts: pd.Series) -> pd.DataFrame:
        above = model.above(np.array([model.score(text) for text in texts], float))
        return pd.DataFrame({"expected_grade": above.sum(axis=1), "top_probability": above[:, -1]})

    return rate(text)


def graded_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from 0/1 labels: 0 poor quality, 1 good but toxic, 2 good and clean."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)).alias("grade"))


def rate_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, expected_grade, top_probability, selected) of every row.

    A null text is rated as an empty one. Without any usable label nothing is
    known against a document, and all are selected.
    """
    model = train(docs, graded_labels(labels))
    return docs.select("doc_id", rating(F.col("text"), model).alias("r")).select(
        "doc_id", "r.*", (F.col("r.top_probability") >= 0.5).alias("selected"))


def select_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that are more likely than not good and clean, all columns kept."""
    model = train(docs, graded_labels(labels))
    return docs.where(rating(F.col("text"), model)["top_probability"] >= 0.5)
