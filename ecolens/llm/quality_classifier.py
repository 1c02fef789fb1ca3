"""A quality classifier: logistic regression over hashed word n-grams.

Words and marks of punctuation are tokens; their unigrams and bigrams are hashed into
a fixed number of features. Training follows the regularised leader (FTRL-Proximal,
McMahan et al., 2013): each feature has its own learning rate, and rare features stay
at zero. The model is one array of weights of fixed size, which every task receives.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolens.llm.text import small_batches, utf8, word_hashes

#: Letters, digits, or a run of other characters, each with the case it has.
TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_AGAIN = np.uint64(0x51ED270B0A1F39C1)


def features(text: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed unigrams and bigrams of a text and their values, of length one together.

    A token that repeats the one before it counts as a mark of repetition, so that runs
    of any word look alike.
    """
    tokens = word_hashes(TOKEN.findall(text))
    if not len(tokens):
        return np.zeros(0, np.int64), np.zeros(0)
    tokens = np.where(np.concatenate([[False], tokens[1:] == tokens[:-1]]), _AGAIN, tokens)
    pairs = (tokens[:-1] * _PAIR) ^ (tokens[1:] >> np.uint64(7))
    hashed = np.concatenate([tokens, pairs * _PAIR]) >> np.uint64(64 - bits)
    index, count = np.unique(hashed.astype(np.int64), return_counts=True)
    value = 1 + np.log(count)
    return index, value / np.sqrt((value ** 2).sum())


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features; the last one is the bias."""

    weights: np.ndarray
    bits: int

    def score(self, text: bytes) -> float:
        index, value = features(text, self.bits)
        margin = float(self.weights[-1] + self.weights[index] @ value)
        return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def fit_ftrl(texts, labels, bits: int = 18, epochs: int = 5, alpha: float = 2.0, beta: float = 1.0,
             l1: float = 0.01, l2: float = 0.01) -> QualityModel:
    """Fit the model by passing over the texts one at a time.

    Both labels weigh the same in total, however rare one of them is.
    """
    labels = np.asarray(labels, dtype=np.float64)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    size = (1 << bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0,
                        -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))

    rows = [(np.append(i, size - 1), np.append(v, 1.0)) for i, v in (features(t, bits) for t in texts)]
    for _ in range(epochs):
        for (i, v), y in zip(rows, labels):
            w = weights(i)
            weight = 0.5 / (share if y else 1 - share)
            gradient = weight * (1 / (1 + np.exp(-np.clip(w @ v, -35, 35))) - y) * v
            rate = (np.sqrt(n[i] + gradient ** 2) - np.sqrt(n[i])) / alpha
            z[i] += gradient - rate * w
            n[i] += gradient ** 2
    return QualityModel(weights(np.arange(size)).astype(np.float32), bits)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_rows: int = 10_000, bits: int = 18, epochs: int = 5) -> QualityModel:
    """Fit the model on a sample of about ``max_rows`` labelled documents.

    The sample is chosen by a hash of the id, so a rerun gives the same model. One task
    passes over it in order of that hash. Rows without a label, an id or a document are
    left out. Without any labelled document, every text scores one half.
    """
    small_batches(docs)
    labelled = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                .select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("double").alias("label"))
                .dropDuplicates(["labelled_id"]).withColumn("turn", F.xxhash64("labelled_id", F.lit(5))))
    share = min(1.0, max_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod("turn", F.lit(1_000_003)) < int(share * 1_000_003))
    sample = (docs.select(F.col(id_col).alias("doc"), utf8(text_col).alias("text"))
              .join(chosen, F.col("doc") == F.col("labelled_id")).select("turn", "doc", "text", "label", F.lit(0).alias("task")))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["turn", "doc"])
        model = fit_ftrl(pdf["text"], pdf["label"], bits, epochs)
        return pd.DataFrame({"weights": [model.weights.tobytes()]})

    fitted = sample.groupBy("task").applyInPandas(fit, "weights binary").collect()
    weights = np.frombuffer(fitted[0][0], np.float32) if fitted else np.zeros((1 << bits) + 1, np.float32)
    return QualityModel(weights, bits)


def score_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the estimated probability of good quality, for every row.

    A null or empty text gets the score that the bias gives. Extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            scores = [float(shared.value.score(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(scores, pa.float64())], ["doc", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (small_batches(docs).select(F.col(id_col).alias("doc"), utf8(text_col).alias("text"))
            .mapInArrow(run, f"doc {kind}, score double").withColumnRenamed("doc", id_col))


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns.

    Null and empty texts score as the bias says.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) >= least for t in texts], dtype=bool)

    return small_batches(docs).where(good(utf8(text_col)))
