"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its words' hashed byte n-grams, and
a linear softmax on that average gives the language.  The model is fitted by
stochastic gradient descent on a bounded sample of labelled rows; predictions
cover every row and whole texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import CACHE_ENTRIES, table, window_hashes, words_of

BUCKETS = 1 << 16
#: Parts of a language that are ranked apart before its sample is chosen.
SHARDS = 64
GRAMS = (1, 2, 3, 4)
UNKNOWN = "und"
#: Texts whose new words are looked up together.
TEXTS = 512


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(word position, bucket)`` of each byte n-gram of the marked words."""
    marked = [b"<%b>" % w for w in words]
    owner = np.repeat(np.arange(len(words)), [len(w) for w in marked])
    letters = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64) + np.uint64(1)
    owners, buckets = [], []
    for n in GRAMS:
        hashed = window_hashes(letters, list(range(n)))
        within = owner[: len(hashed)] == owner[n - 1 :][: len(hashed)]
        owners.append(owner[: len(hashed)][within])
        buckets.append((hashed[within] % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass
class LanguageModel:
    """``weights``: what a subword adds to each language's logit, divided by the calibrated temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    least_score: float

    def scores(self, texts: Iterable[list[bytes]]) -> np.ndarray:
        """Language probabilities of each text, a list of at least one word."""
        index: dict[bytes, int] = {}
        sums = np.zeros((0, len(self.languages) + 1))
        out = [np.zeros((0, len(self.languages)))]
        for some in itertools.batched(texts, TEXTS):
            if len(index) > CACHE_ENTRIES:
                index, sums = {}, sums[:0]
            new = [w for w in set(itertools.chain.from_iterable(some)) if w not in index]
            if new:
                owner, bucket = subwords(new)
                parts = [np.bincount(owner, self.weights[bucket, k], len(new)) for k in range(len(self.languages))]
                index.update(zip(new, range(len(sums), len(sums) + len(new))))
                sums = np.concatenate([sums, np.stack([*parts, np.bincount(owner, minlength=len(new))], axis=1)])
            total = np.stack([sums[np.fromiter(map(index.__getitem__, words), np.int64, len(words))].sum(axis=0) for words in some])
            logits = total[:, :-1] / total[:, -1:] + self.bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            out.append(odds / odds.sum(axis=1, keepdims=True))
        return np.concatenate(out)


def _fit(sample: pd.DataFrame, dims: int, epochs: int, rate: float, rejected_share: float) -> LanguageModel:
    languages = sorted(sample.lang.unique())
    label = np.searchsorted(languages, sample.lang)
    texts = []
    for text in sample.text:
        counts = np.bincount(subwords(words_of(text))[1], minlength=BUCKETS)
        spots = np.flatnonzero(counts)
        texts.append((spots, (counts[spots] / counts.sum()).astype(np.float32)))
    rng = np.random.default_rng(7)
    order = rng.permutation(len(texts))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    if not len(held) or not len(train):
        held = train = order
    embed = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    output, bias = np.zeros((dims, len(languages)), np.float32), np.zeros(len(languages), np.float32)

    def averages(rows):
        spots = np.concatenate([texts[i][0] for i in rows])
        share = np.concatenate([texts[i][1] for i in rows])
        ends = np.cumsum([0, *(len(texts[i][0]) for i in rows)])
        return spots, share, ends, np.add.reduceat(embed[spots] * share[:, None], ends[:-1])

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(train)
        for at in range(0, len(order), 32):
            rows = order[at : at + 32]
            spots, share, ends, mean = averages(rows)
            logits = mean @ output + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), label[rows]] -= 1
            back = np.repeat(error @ output.T, np.diff(ends), axis=0) * share[:, None]
            output -= step * (mean.T @ error) / len(rows) * 10
            bias -= step * error.mean(axis=0)
            # Subwords meet in few texts of a batch, so their steps are not divided by its size.
            order_ = np.argsort(spots, kind="stable")
            first = np.flatnonzero(np.r_[True, np.diff(spots[order_]) > 0])
            embed[spots[order_][first]] -= 10 * step * np.add.reduceat(back[order_], first)
    # Held rows choose the temperature that makes scores honest, and the
    # score below which a text is rejected.
    logits = np.concatenate([averages(held[k : k + 256])[3] for k in range(0, len(held), 256)]) @ output + bias

    def probabilities(t):
        odds = np.exp((logits - logits.max(axis=1, keepdims=True)) / t)
        return odds / odds.sum(axis=1, keepdims=True)

    own = lambda t: -np.log(probabilities(t)[np.arange(len(held)), label[held]] + 1e-12).mean()
    heat = min(np.geomspace(0.1, 10, 41), key=own)
    least = min(0.5, float(np.quantile(probabilities(heat).max(axis=1), rejected_share)))
    return LanguageModel(languages, (embed @ output / heat).astype(np.float32), bias / heat, least)


def train_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    rows_per_language: int = 1500, dims: int = 16, epochs: int = 6, rate: float = 0.5, rejected_share: float = 0.001,
) -> LanguageModel:
    """Fit on at most ``rows_per_language`` rows of each language, chosen by a hash of id and text.

    Rows without a language or without a letter in the text teach nothing; copies
    of a row count once.  ``rejected_share`` of held sample rows may fall below the
    score that :func:`identify` rejects.  Without any row to learn from the model
    knows no language and rejects every text.
    """
    rows = labelled.select(F.xxhash64(id_col, text_col).alias("pick"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    picks = rows.select("lang", "pick")
    for part in (["lang", F.pmod("pick", F.lit(SHARDS))], ["lang"]):
        order = Window.partitionBy(*part).orderBy("pick")
        picks = picks.withColumn("k", F.row_number().over(order)).where(F.col("k") <= rows_per_language).drop("k")
    sample = rows.join(F.broadcast(picks.distinct()), ["lang", "pick"]).dropDuplicates(["lang", "pick"]).toPandas()
    sample = sample.sort_values(["pick", "lang"]).drop_duplicates("text")
    if sample.empty:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    return _fit(sample, dims, epochs, rate, rejected_share)


def identify(model: LanguageModel, text: Column) -> Column:
    """``struct(lang, score, accepted)`` for a text column.

    Texts that are null or have no letter get ``und``, score 0 and are not
    accepted, and so do all texts if the model knows no language.  Other columns of a row play no part.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = np.array([bool(model.languages and t) and any(map(str.isalpha, t)) for t in batch], bool)
            lang = np.full(len(batch), UNKNOWN, object)
            score = np.zeros(len(batch))
            if known.any():
                found = model.scores(words_of(t) for t in batch[known])
                lang[known] = np.array(model.languages, object)[found.argmax(axis=1)]
                score[known] = found.max(axis=1)
            yield pd.DataFrame({"lang": lang, "score": score, "accepted": known & (score >= model.least_score)})

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = docs.select("doc_id", held.alias("held_out"), identify(train_languages(docs.where(~held)), F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")
