"""A quality classifier: logistic regression on hashed word n-grams.

Words are seen in two ways: as they are, and as patterns of letters, digits and
signs that mark a repeated word.  The n-grams of both are hashed to one vector of
unit length.  Follow-the-regularised-leader updates fit the weights on a
bounded sample of labelled rows; every text is scored by a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import WordHashes, mix, table, window_hashes

BUCKETS = 1 << 18
#: Marks a word that repeats the one before it.
AGAIN = np.uint64(0x5851F42D4C957F2D)


class PatternHashes(WordHashes):
    """64-bit hash of each word's pattern, in which runs of capitals, other letters, digits or one sign shrink to one."""

    def __missing__(self, word: bytes) -> int:
        kinds = ("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word.decode("utf-8", "replace"))
        value = self[word] = xxhash.xxh3_64_intdigest("".join(kind for kind, _ in groupby(kinds)), seed=1)
        return value


class Features:
    """Buckets of a text's word n-grams, with values of unit length; a text without words has none."""

    def __init__(self):
        self.words, self.patterns = WordHashes(), PatternHashes()

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        data = (text or "").encode("utf-8", "surrogatepass")
        words, patterns = self.words.of(data.lower().split()), self.patterns.of(data.split())
        patterns[1:] += AGAIN * (words[1:] == words[:-1])
        grams = [window_hashes(words, [0]), window_hashes(words, [0, 1])] + [window_hashes(patterns, list(range(n))) for n in (1, 2, 3)]
        spots, counts = np.unique(np.concatenate(grams) % np.uint64(BUCKETS), return_counts=True)
        values = np.log1p(counts)
        return spots.astype(np.int32), (values / max(1e-9, np.sqrt((values**2).sum()))).astype(np.float32)


@dataclass
class QualityModel:
    """``bias`` is a text's log odds of label 1 without any word."""

    weights: np.ndarray
    bias: float

    def score(self, spots: np.ndarray, values: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[spots] @ values, -30, 30))))


def fitted(
    texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 3, rate: float = 2.0, l1: float = 1e-3, l2: float = 1e-3
) -> QualityModel:
    """Follow-the-regularised-leader, text by text in random order.

    ``rate`` over the root of a bucket's summed squared gradients is its step.
    """
    pull, power = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        shrunk = np.sign(pull[at]) * l1 - pull[at]
        return np.where(np.abs(pull[at]) > l1, shrunk / ((1 + np.sqrt(power[at])) / rate + l2), 0.0)

    rng = np.random.default_rng(5)
    # The last bucket is the bias.
    texts = [(np.r_[spots, BUCKETS], np.r_[values, 1.0]) for spots, values in texts]
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            at, values = texts[i]
            own = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(own @ values, -30, 30))) - labels[i]) * values
            more = np.sqrt(power[at] + slope**2) - np.sqrt(power[at])
            pull[at] += slope - more / rate * own
            power[at] += slope**2
    final = weights(np.arange(BUCKETS + 1))
    return QualityModel(final[:-1].astype(np.float32), float(final[-1]))


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows_per_label: int = 2000
) -> QualityModel:
    """Fit on about ``rows_per_label`` rows of ``labels`` for each of the labels 0 and 1, chosen by a hash of their ids.

    Scores follow the labels' true shares.  Rows without an id or with another label
    teach nothing.  Where only one label is known, or none, all texts score its
    smoothed share.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    counts = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    bad, good = counts.get(0, 0), counts.get(1, 0)
    prior = float(np.log((good + 1) / (bad + 1)))
    if not bad or not good:
        return QualityModel(np.zeros(BUCKETS, np.float32), prior)
    place = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("quality")), F.lit(1_000_000_007)) / 1_000_000_007
    chosen = known.where(place < F.when(F.col("label") == 0, rows_per_label / bad).otherwise(rows_per_label / good))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features()
        for batch in batches:
            found = [features.of(text) for text in batch.text]
            yield pd.DataFrame({"id": batch.id.astype(str), "label": batch.label, "spots": [s for s, _ in found], "values": [v for _, v in found]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # About twice rows_per_label rows, whatever the table's size.
    sample = texts.join(F.broadcast(chosen), "id").mapInPandas(run, "id string, label int, spots array<int>, values array<float>")
    sample = sample.toPandas().sort_values(["id", "label"], kind="stable")
    if sample.label.nunique() < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), prior)
    label = sample.label.to_numpy()
    model = fitted(list(zip(sample.spots, sample["values"])), label)
    model.bias += prior - float(np.log(label.sum() / (1 - label).sum()))
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """Chance of label 1 for a text column; null and empty texts get that of a text without words."""
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = Features()
        for batch in batches:
            yield pd.Series([shared.value.score(*features.of(t)) for t in batch], dtype=float)

    return score(text)


def document_quality(spark: SparkSession, folder: str, least_score: float = 0.3) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, folder, "documents")
    model = train_quality(docs, table(spark, folder, "labels").where(~held))
    scored = docs.select("doc_id", held.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))
