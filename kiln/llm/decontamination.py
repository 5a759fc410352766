"""Benchmark passages inside training documents, found with spaced seeds.

A seed is a fixed mask over neighbouring words; words under a 0 may differ.
Documents and benchmark items meet where a seed's words hash alike, and the
words around each meeting are then compared one by one, so passages with
replaced words are found too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import WordHashes, mix, table, window_hashes, words_of

#: Six words each; two replaced words among 11 to 13 leave one of them whole.
MASKS = ("111111", "11011011", "1100110011", "101101101", "1110000111")
#: Four of five words each, whichever is replaced.  Where at most a fifth of the
#: words is replaced, some five neighbours hold one replaced word or none.
SHORT_MASKS = ("1111", "11011", "10111", "11101")
#: Benchmark words held by a task at once; more items are searched in further passes.
BLOCK_WORDS = 2_000_000
FILTER_BITS = 22


def masks_for(size: int) -> tuple[str, ...]:
    """Masks that find ``size`` words of which a fifth may be replaced."""
    if size < 5:
        return ("1" * size,)
    return MASKS if 11 <= size <= 13 else SHORT_MASKS


def _seeds(hashes: np.ndarray, masks: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes and their first words' positions."""
    found = [window_hashes(hashes, [k for k, c in enumerate(m) if c == "1"]) for m in masks]
    salted = [mix(h + np.uint64(int(m, 2))) for m, h in zip(masks, found)]
    return np.concatenate(salted), np.concatenate([np.arange(len(h)) for h in found])


class Passages:
    """Benchmark items of one block, ready for lookups."""

    def __init__(self, items: pd.DataFrame, least_words: int, window: int, percent: int):
        hashes = WordHashes()
        self.window, self.percent = window, percent
        words = [hashes.of(words_of(t)) for t in items.text]
        kept = [(i, w) for i, w in zip(items.item_id, words) if len(w) >= least_words]
        self.ids, self.words = [i for i, _ in kept], [w for _, w in kept]
        masks = [masks_for(min(window, len(w))) for w in self.words]
        self.masks = sorted({m for own in masks for m in own})
        seeds = [_seeds(w, m) for w, m in zip(self.words, masks)]
        seed = np.concatenate([s for s, _ in seeds]) if seeds else np.empty(0, np.uint64)
        order = np.argsort(seed, kind="stable")
        self.seed = seed[order]
        self.item = np.repeat(np.arange(len(seeds)), [len(s) for s, _ in seeds])[order]
        self.at = (np.concatenate([p for _, p in seeds]) if seeds else np.empty(0, int))[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self._spot(self.seed)] = True

    @staticmethod
    def _spot(seed: np.ndarray) -> np.ndarray:
        return (seed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def overlaps(self, own: np.ndarray) -> list[dict]:
        """Stretches of a document's words that agree with an item."""
        if not self.masks:
            return []
        seed, at = _seeds(own, self.masks)
        likely = np.flatnonzero(self.maybe[self._spot(seed)])
        low, high = (np.searchsorted(self.seed, seed[likely], side) for side in ("left", "right"))
        lines = set()
        for k, a, b in zip(likely[high > low], low[high > low], high[high > low]):
            lines.update(zip(self.item[a:b].tolist(), (at[k] - self.at[a:b]).tolist()))
        found = []
        for item, shift in sorted(lines):
            words = self.words[item]
            first, last = max(0, -shift), min(len(words), len(own) - shift)
            same = words[first:last] == own[first + shift : last + shift]
            size = min(self.window, len(words))
            sums = np.concatenate([[0], np.cumsum(same)])
            good = np.flatnonzero(100 * (sums[size:] - sums[:-size]) >= self.percent * size) if len(same) >= size else []
            if len(good):
                a, b = int(good[0]), int(good[-1]) + size
                found.append({
                    "item_id": self.ids[item], "start_word": first + shift + a, "n_words": b - a,
                    "n_equal": int(sums[b] - sums[a]), "item_words": len(words),
                })
        return found


def _search(passages: Broadcast):
    @F.pandas_udf("array<struct<item_id:long,start_word:int,n_words:int,n_equal:int,item_words:int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.Series([passages.value.overlaps(hashes.of(words_of(t))) if t else [] for t in batch], dtype=object)

    return search


def overlap_columns(
    benchmark: DataFrame, text: Column, id_col: str = "item_id", text_col: str = "text",
    least_words: int = 5, window: int = 13, percent: int = 80,
) -> list[Column]:
    """Columns that list a text's overlaps with benchmark items, one column per block of items.

    An overlap is a stretch in which ``percent`` of any ``window`` neighbouring
    words (of all words, in shorter items) equal the item's at the same
    distance; ``percent`` must be at least 80, for which the search is built.  Items of fewer than ``least_words`` words are everyday phrases
    and are not searched; null and empty texts overlap with nothing.  Equal
    items are reported under their smallest id.
    """
    if percent < 80:
        raise ValueError("the seeds need a similarity of 80 % or more")
    items = benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    items = items.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    words = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    blocks = int(words // BLOCK_WORDS) + 1
    columns = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas().sort_values(["item_id", "text"])
        passages = Passages(own, least_words, window, percent)
        columns.append(_search(benchmark.sparkSession.sparkContext.broadcast(passages))(text))
    return columns


def overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """One row per document and stretch that agrees with a benchmark item."""
    columns = overlap_columns(benchmark, F.col(text_col), **limits)
    found = docs.select(F.col(id_col), F.flatten(F.array(*columns)).alias("found"))
    return found.select(id_col, F.inline("found"))


def without_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    for column in overlap_columns(benchmark, F.col(text_col), **limits):
        docs = docs.where(F.size(column) == 0)
    return docs


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in all documents."""
    return overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
