"""Groups spelling variants: rare words one edit away from a much more frequent one.

Letters are hashed to a few symbols.  Every word generates all reduced words one
edit away from its own, and meets the words that reduce to them.  Few symbols
keep these neighbourhoods small; the pairs found are then compared letter by
letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import Scratch, mix, table

SYMBOLS = 6
#: Letters of the words compared.
LETTERS = r"A-Za-zÀ-ÿ"
TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Base of the words' polynomial hashes, and its inverse for 64-bit integers.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def reduced_words(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all words (1 to ``SYMBOLS``) in one array, each word's first place, and its length."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    return mix(codes) % np.uint64(SYMBOLS) + np.uint64(1), np.cumsum(sizes) - sizes, sizes


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base."""
    out = np.full(n, BASE, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def neighbourhoods(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words' reduced forms, then ``(word, hash)`` of all neighbours they generate.

    These are the reduced word itself, those with one symbol removed and those
    with one symbol replaced by a higher one.  Words one edit apart thus meet
    from one side: the longer one, or the one with the lower symbol.
    """
    symbols, first, sizes = reduced_words(words)
    owner = np.repeat(np.arange(len(words)), sizes)
    power = powers(int(sizes.max(initial=0)))[np.arange(len(symbols)) - first[owner]]
    ends = np.cumsum(np.r_[np.uint64(0), symbols * power])
    total = ends[first + sizes] - ends[first]
    before, after = ends[:-1] - ends[first][owner], ends[(first + sizes)[owner]] - ends[1:]
    # Removing any symbol of a run gives the same word.
    repeated = np.zeros(len(symbols), bool)
    repeated[1:] = (symbols[1:] == symbols[:-1]) & (owner[1:] == owner[:-1])
    owners, found = [np.arange(len(words)), owner[~repeated]], [total, (before + after * np.uint64(INVERSE))[~repeated]]
    for symbol in range(2, SYMBOLS + 1):
        lower = symbols < symbol
        owners.append(owner[lower])
        found.append((total[owner] + (np.uint64(symbol) - symbols) * power)[lower])
    return mix(total).view(np.int64), np.concatenate(owners), mix(np.concatenate(found)).view(np.int64)


def near_words(vocabulary: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs ``(word, n, other, other_n)`` of ``vocabulary(word, n)`` that differ by one letter, in both orders.

    A letter is inserted, removed or replaced.  Words must be distinct.
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(key=neighbourhoods(batch.word.tolist())[0])

    def generated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 2000):
                some = batch.iloc[k : k + 2000]
                own, owner, key = neighbourhoods(some.word.tolist())
                yield pd.DataFrame({"key": key, "other": some.word.to_numpy()[owner], "other_n": some.n.to_numpy()[owner], "same": key == own[owner]})

    reduced = vocabulary.mapInPandas(keys, "word string, n long, key long")
    around = vocabulary.mapInPandas(generated, "key long, other string, other_n long, same boolean")
    pairs = around.join(reduced, "key").where((~F.col("same") | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1))
    pairs = scratch.store(pairs.select("word", "n", "other", "other_n"))
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def altered_words(docs: DataFrame, id_col: str, text_col: str, least_letters: int, altered: int) -> DataFrame:
    """Count words ``(word, n)``, after a letter was removed from one in ``altered`` of each document's words.

    Documents thereby hold slips of the pen at known places: word ``w`` of
    document ``d`` loses its letter ``h % length`` where ``altered`` divides ``h``,
    the CRC-32 of ``d:w``.  0 leaves all words as they are.
    """
    # Shorter runs of letters cannot give a word that is long enough.
    runs = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.id, batch.text):
                for word, n in Counter(runs.findall(text.translate(TO_LOWER) if text else "")).items():
                    if altered:
                        h = zlib.crc32(f"{doc_id}:{word}".encode())
                        if h % altered == 0:
                            k = h % len(word)
                            word = word[:k] + word[k + 1 :]
                            if len(word) < least_letters:
                                continue
                    counts[word] += n
                if len(counts) > COUNTED:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"]).astype({"word": object, "n": "int64"})

    rows = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(vocabulary: DataFrame, times: int = 10) -> DataFrame:
    """Each word of ``vocabulary(word, n)`` with the form it is a variant of.

    Near words differ by one inserted, removed or replaced letter; ``n_near`` counts
    them.  ``form`` is the most frequent near word (of equals, the first in code
    point order) if it occurs at least ``times`` times as often, else null;
    ``root`` follows forms to the last one, and is the word itself without a form.
    An empty vocabulary gives no rows.
    """
    if times < 2:
        raise ValueError("a form must occur more often than its variants")
    with Scratch(vocabulary.sparkSession) as scratch:
        words = scratch.store(vocabulary.select("word", F.col("n").cast("long").alias("n")))
        best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
        near = near_words(words, scratch).groupBy("word").agg(F.count("*").alias("n_near"), best)
        own = F.when(-F.col("best.less") >= F.lit(times) * F.col("n"), F.col("best"))
        found = scratch.store(words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), own["other"].alias("form"), (-own["less"]).alias("form_n")
        ))
        # Each round doubles how far a word sees along its forms.
        roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
        while True:
            further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
            ahead = scratch.store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
            roots = ahead.select("word", "root")
            if ahead.where("moved").isEmpty():
                break
        return scratch.result(found.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
        ))


def document_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Variants among the words of at least seven letters that documents hold twice or more, with slips added."""
    words = altered_words(table(spark, folder, "documents"), "doc_id", "text", least_letters=7, altered=31)
    return spelling_variants(words.where("n >= 2"))
