"""Collocations: phrases whose words meet more often than their parts suggest.

The corpus is cut into shards of one language, and each shard is indexed in
both reading directions (an FM-index over word numbers).  Phrases grow there by
a word at a time: those extended to the left and those extended to the right
meet where both of their shorter parts were known.

Most phrases are too rare to matter, but only all shards together can tell.
So shards first send hashes of their phrases with counts, a few bytes each,
learn which ones may be frequent, and then send only those in full to be summed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import Scratch, groups_of, mix, open_file, table

#: Characters that end a piece of text, all turned into the first one.
ENDS = b".,;:!?\n\x0b\x0c\r"
TO_STOP = bytes.maketrans(ENDS, b"." * len(ENDS))
#: Words that a task gathers before it indexes those of the largest language.
SHARD_WORDS = 1_500_000
#: Words of the corpus for each part in which phrase hashes are summed.
PART_WORDS = 2_000_000


class WordNumbers(dict):
    """Numbers words by first use; 0 ends a piece."""

    def __init__(self):
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The lower-case words of a text, each piece followed by 0."""
        found = (text or "").encode("utf-8", "surrogatepass").lower().translate(TO_STOP).replace(b".", b" . ").split()
        return np.fromiter(map(self.__getitem__, [*found, b"."]), np.int32, len(found) + 1)


def sorted_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted values and where they stood."""
    bits = len(values).bit_length()
    if int(values.max()) >> (64 - bits):
        order = np.argsort(values)
        return values[order], order
    # Sorting values and places as one number is several times faster.
    both = np.sort(values << np.uint64(bits) | np.arange(len(values), dtype=np.uint64))
    return both >> np.uint64(bits), (both & np.uint64((1 << bits) - 1)).astype(np.int64)


def words_before(words: np.ndarray, depth: int) -> np.ndarray:
    """The Burrows-Wheeler transform: each position's previous word, positions sorted by their next ``depth`` words."""
    rank, step = words.astype(np.uint64), 1
    found, order = sorted_places(rank)
    while step < depth:
        pair = rank * (rank.max() + np.uint64(1))
        pair[:-step] += rank[step:]
        found, order = sorted_places(pair)
        rank[order] = np.cumsum(np.diff(found, prepend=found[0]) != 0)
        step *= 2
    return words[order - 1]


class Direction:
    """One reading direction of a shard's index."""

    def __init__(self, before: np.ndarray):
        self.before, self.size = before, len(before)

    @cached_property
    def step(self) -> np.ndarray:
        """The row that one word back in the text leads to, from each row."""
        rows = sorted_places(self.before.astype(np.uint64))[1]
        out = np.empty(self.size, np.int64)
        out[rows] = np.arange(self.size)
        return out

    @cached_property
    def first_word(self) -> np.ndarray:
        """The word that starts each row, and -1 after the last."""
        return np.append(np.sort(self.before), -1)

    def extend(self, low: np.ndarray, mirror: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        """All phrases with one more word in front of the given ones, in the order of their rows.

        ``low`` and ``n`` are the phrases' intervals of rows, ``mirror`` starts
        the same phrases' intervals in the other direction.  Returns the extended
        phrase's place in the input, the word, and ``low``, ``mirror`` and ``n`` of the new ones.
        """
        inside = np.cumsum(n) - n
        owners = np.repeat(np.arange(len(low)), n)
        owner = np.full(self.size + 1, -1)
        owner[self.step[np.arange(len(owners)) + (low - inside)[owners]]] = owners
        # A new interval starts where the old phrase or the word in front changes.
        start = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(self.first_word, prepend=-1) != 0))
        count = np.diff(start, append=self.size + 1)
        used = owner[start] >= 0
        start, count, owner = start[used], count[used], owner[start[used]]
        # The other direction sorts a phrase's rows by this very word.
        owned, place = sorted_places(owner.astype(np.uint64))
        owned = owned.astype(np.int64)
        other = np.empty(len(start), np.int64)
        other[place] = mirror[owned] + np.cumsum(count[place]) - count[place] - inside[owned]
        word = self.first_word[start]
        real = word > 0
        return owner[real], word[real], start[real], other[real], count[real]


@dataclass
class Phrases:
    """Phrases of one length in a shard: intervals of rows in both directions, counts, hashes and word numbers."""

    low: np.ndarray
    back: np.ndarray
    n: np.ndarray
    name: np.ndarray
    words: np.ndarray

    def at(self, places: np.ndarray) -> Phrases:
        return Phrases(*(x[places] for x in (self.low, self.back, self.n, self.name, self.words)))


@dataclass
class ShardIndex:
    """The words of a shard and both directions of its text."""

    lang: str
    words: list[bytes]
    forward: Direction
    backward: Direction

    @classmethod
    def of(cls, lang: str, words: list[bytes], text: np.ndarray, longest: int) -> ShardIndex:
        # A text read backwards also starts with a word and ends with 0.
        both = text, np.roll(text[::-1], -1)
        return cls(lang, words, *(Direction(words_before(x, longest - 1)) for x in both))

    def write(self, path: str) -> None:
        zstd = zstandard.ZstdCompressor(level=1, write_content_size=True)
        text = zstd.compress(np.concatenate([self.forward.before, self.backward.before]).astype("<i4").tobytes())
        with open_file(path, "w") as out:
            out.write(len(text).to_bytes(8, "little") + text + zstd.compress(b" ".join(self.words)))

    @classmethod
    def read(cls, lang: str, path: str) -> ShardIndex:
        with open_file(path, "r") as f:
            text, words = f.read(int.from_bytes(f.read(8), "little")), f.read()
        zstd = zstandard.ZstdDecompressor()
        return cls(lang, zstd.decompress(words).split(b" "), *map(Direction, np.split(np.frombuffer(zstd.decompress(text), "<i4"), 2)))

    def single(self) -> Phrases:
        n = np.bincount(self.forward.before, minlength=len(self.words))
        seed = xxhash.xxh3_64_intdigest(self.lang.encode("utf-8", "surrogatepass"))
        name = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in self.words), np.uint64, len(n))
        low = np.cumsum(n) - n
        return Phrases(low, low, n, name, np.arange(len(n))[:, None]).at(np.arange(1, len(n)))

    def longer(self, known: Phrases) -> Phrases:
        """Phrases of one more word whose first words and last words are both known."""
        tail, word, low, back, n = self.forward.extend(known.low, known.back, known.n)
        head, _, _, right, _ = self.backward.extend(known.back, known.low, known.n)
        met = np.full(self.forward.size, -1)
        met[right] = np.arange(len(right))
        a = np.flatnonzero(met[low] >= 0)
        b = met[low[a]]
        tail, name = tail[a], mix(known.name[head[b]] * np.uint64(0x9E3779B97F4A7C15) + known.name[tail[a]])
        return Phrases(low[a], back[a], n[a], name, np.column_stack([word[a], known.words[tail]]))

    def phrases(self, longest: int, wanted: np.ndarray | None = None, parts: int = 1) -> Iterator[Phrases]:
        """Phrases of 1, 2.. ``longest`` words; with ``wanted``, those whose :func:`slots` it holds."""
        level = self.single()
        for size in range(longest):
            if size:
                level = self.longer(level)
            if wanted is not None:
                level = level.at(held(wanted, slots(level.name, parts)))
            if not len(level.n):
                return
            yield level

    def texts(self, found: Phrases) -> np.ndarray:
        words = np.array(self.words, object)
        out = words[found.words[:, 0]]
        for column in found.words.T[1:]:
            out = out + b" " + words[column]
        return out


def slots(names: np.ndarray, parts: int) -> np.ndarray:
    """Part in the upper half, and 32 other bits of the hash in the lower one."""
    low = np.uint64(0xFFFFFFFF)
    return (names & low) % np.uint64(parts) << np.uint64(32) | names >> np.uint64(32)


def held(sorted_values: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which of ``own`` are among the sorted values."""
    if not len(sorted_values):
        return np.zeros(len(own), bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, own), len(sorted_values) - 1)] == own


def indexed_shards(docs: DataFrame, folder: str, longest: int) -> DataFrame:
    """Index ``docs(lang, text)`` in files of ``folder``; ``(shard, lang, n)`` lists them with their numbers of words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers: dict[str, WordNumbers] = {}
        texts: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}

        def shard(lang: str) -> pd.DataFrame:
            name, text = uuid4().hex, np.concatenate(texts.pop(lang))
            ShardIndex.of(lang, list(numbers.pop(lang)), text, longest).write(f"{folder}/{name}")
            del sizes[lang]
            return pd.DataFrame({"shard": [name], "lang": [lang], "n": [np.count_nonzero(text)]})

        for batch in batches:
            for lang, text in zip(batch.lang, batch.text):
                own = numbers.setdefault(lang, WordNumbers()).of(text)
                texts.setdefault(lang, []).append(own)
                sizes[lang] = sizes.get(lang, 0) + len(own)
                if sum(sizes.values()) >= SHARD_WORDS:
                    yield shard(max(sizes, key=sizes.get))
        for lang in list(sizes):
            yield shard(lang)

    return docs.mapInPandas(run, "shard string, lang string, n long")


def counted_phrases(docs: DataFrame, least_count: int, longest: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, a)`` of all words and phrases that occur ``least_count`` times in ``docs(lang, text)``, and ``(lang, n)``."""
    folder = f"{scratch.folder}/shards"
    shards = scratch.store(indexed_shards(docs, folder, longest))
    n_shards, n_words = shards.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    parts = 1 + n_words // PART_WORDS
    # Counts are cut at the number that decides.
    small = np.min_scalar_type(least_count)

    def offered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, lang in zip(batch["shard"], batch.lang):
                levels = [(slots(x.name, parts), np.minimum(x.n, least_count)) for x in ShardIndex.read(lang, f"{folder}/{name}").phrases(longest)]
                if levels:
                    slot, place = sorted_places(np.concatenate([x for x, _ in levels]))
                    n = np.concatenate([x for _, x in levels])[place].astype(small)
                    part = (slot >> np.uint64(32)).astype(np.int64)
                    first = np.flatnonzero(np.diff(part, prepend=-1))
                    yield pd.DataFrame({
                        "part": part[first], "shard": name, "lang": lang,
                        "names": [x.astype("<u4").tobytes() for x in np.split(slot, first[1:])],
                        "counts": [x.tobytes() for x in np.split(n, first[1:])],
                    })

    def frequent(offers: pd.DataFrame) -> pd.DataFrame:
        names = [np.frombuffer(x, "<u4").astype(np.uint64) for x in offers.names]
        counts = np.concatenate([np.frombuffer(x, small) for x in offers.counts])
        name, place = sorted_places(np.concatenate(names))
        first = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
        chosen = name[first][np.add.reduceat(counts[place], first, dtype=np.int64) >= least_count]
        kept = offers[["part", "shard", "lang"]].assign(names=[x[held(chosen, x)].astype("<u4").tobytes() for x in names])
        return kept[kept.names.str.len() > 0]

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups_of(batches, ["shard"]):
            name, lang = rows["shard"].iat[0], rows.lang.iat[0]
            wanted = np.sort(np.concatenate([
                np.frombuffer(x, "<u4") | np.uint64(part) << np.uint64(32) for part, x in zip(rows.part, rows.names)
            ]))
            index = ShardIndex.read(lang, f"{folder}/{name}")
            for found in index.phrases(longest, wanted, parts):
                slot, place = sorted_places(slots(found.name, parts))
                part = (slot >> np.uint64(32)).astype(np.int64)
                first = np.flatnonzero(np.diff(part, prepend=-1))
                yield pd.DataFrame({
                    "part": part[first], "lang": lang,
                    "phrases": [b"\n".join(x) for x in np.split(index.texts(found)[place], first[1:])],
                    "counts": [x.tobytes() for x in np.split(found.n[place], first[1:])],
                })

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        total: Counter[bytes] = Counter()
        for phrases, counts in zip(rows.phrases, rows.counts):
            for phrase, n in zip(phrases.split(b"\n"), np.frombuffer(counts, np.int64).tolist()):
                total[phrase] += n
        found = [(rows.lang.iat[0], phrase, n) for phrase, n in total.items() if n >= least_count]
        return pd.DataFrame(found, columns=["lang", "phrase", "a"])

    spread = max(1, n_shards)
    offers = shards.repartition(spread, "shard").mapInPandas(offered, "part long, shard string, lang string, names binary, counts binary")
    kept = scratch.store(offers.groupBy("part").applyInPandas(frequent, "part long, shard string, lang string, names binary"))
    found = kept.repartition(spread, "shard").sortWithinPartitions("shard").mapInPandas(sent, "part long, lang string, phrases binary, counts binary")
    counts = found.groupBy("part", "lang").applyInPandas(summed, "lang string, phrase binary, a long")
    return scratch.store(counts.withColumn("phrase", F.col("phrase").cast("string"))), shards.groupBy("lang").agg(F.sum("n").alias("n"))


def cut_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * a * n / (left * right))``, whose products may pass 64 bits."""
    wide = lambda c: c.cast("decimal(18,0)")
    return F.call_function("div", wide(a) * wide(n) * 1000, wide(left) * wide(right))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_count: int = 100, longest: int = 5, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Phrases have 2 to ``longest`` words within a piece of text and occur at least
    ``least_count`` times (``a``).  ``n`` is the number of all words of the
    language.  Of all cuts in two, with parts that occur ``l`` and ``r`` times, the
    one with the lowest ``1000 * a * n / (l * r)`` scores the phrase.  A phrase
    that always stands within the same longer one is left out.  Null texts are
    empty; rows without a language count as ``und``.  No words give no rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
        counts, totals = counted_phrases(rows, least_count, longest, scratch)
        words = F.split("phrase", " ")
        part = lambda first, size: F.concat_ws(" ", F.slice(words, first, size))
        size = F.size(words)
        phrases = counts.where(size > 1)
        # A longer phrase that always holds this one also gives one that is longer by a word.
        longer = phrases.where(size > 2)
        within = longer.select("lang", part(F.lit(1), size - 1).alias("phrase"), "a").union(longer.select("lang", part(F.lit(2), size - 1).alias("phrase"), "a"))
        cuts = phrases.join(within, ["lang", "phrase", "a"], "left_anti").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
        cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, size - F.col("k"))})
        for side, name in [("left", "l"), ("right", "r")]:
            cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
        score = cut_score(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score")
        lowest = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
        found = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        # The best of each share of the phrases first, so that no task ranks a whole language.
        order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
        share = F.pmod(F.xxhash64("phrase"), F.lit(64))
        rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
        best = found.withColumn("share", share).withColumn("rank", rank("lang", "share")).where(F.col("rank") <= top)
        best = best.withColumn("rank", rank("lang")).where(F.col("rank") <= top)
        return scratch.result(best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(table(spark, folder, "documents"))
