"""Documents that share most of their word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a percentage.  Every linked pair has a run of neighbouring
shared shingles in hash order, so documents meet where such runs are equal;
inside these meetings only documents of fitting size bands are compared, first
by hashed bitmaps that bound the overlap from above, then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import Scratch, WordHashes, groups_of, mix, table, tiles, wide_rows, window_hashes, words_of
from kiln.llm.components import connected_components

#: Neighbouring shingles, in hash order, that documents must share to meet.
RUN = 4
#: Runs chosen per document.  Documents with fewer shingles use all their
#: runs, which finds every pair at 80 % or more; in longer ones a pair at
#: exactly 80 % is missed with a chance of about 1e-12.
RUNS = 64
#: Documents on each side of a comparison tile.
TILE = 2048


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; a shorter text is one shingle."""
    own = hashes.of(words_of(text))
    return np.unique(window_hashes(own, list(range(min(words, len(own)))))) if len(own) else own


def run_keys(shingles: np.ndarray) -> np.ndarray:
    """Hashes of chosen runs of neighbouring shingles, the last joined to the first.

    The choice looks at the first shingle only, with a limit that falls with
    the set's size: runs chosen in the larger of two documents are chosen in
    the smaller one too.
    """
    if not len(shingles):
        return shingles
    keys = window_hashes(np.concatenate([shingles, np.resize(shingles, RUN - 1)]), list(range(RUN)))
    if len(shingles) > RUNS:
        keys = keys[mix(~shingles) < np.uint64(2**64 * RUNS // len(shingles))]
    return np.unique(keys)


def bitmap(shingles: np.ndarray) -> bytes:
    """Parity of the shingles that fall on each bit; four to eight bits per shingle."""
    bits = max(64, 1 << int(4 * len(shingles) - 1).bit_length())
    spots = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((spots & 1).astype(np.uint8), bitorder="little").tobytes()


def folded(maps: pd.Series) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, all folded to the narrowest width."""
    width = min(map(len, maps))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(m, np.uint64).reshape(-1, width // 8), axis=0) for m in maps])


def _tile_pairs(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in groups_of(batches, ["key", "i", "j"]):
            tile = tile.sort_values("n", kind="stable")
            maps = folded(tile.bitmap)
            ids, n, part, block = (tile[c].to_numpy() for c in ("id", "n", "component", "block"))
            across = tile.i.iat[0] != tile.j.iat[0]
            # Rows stand by size, so partners of fitting size follow in one band.
            band_ends = np.searchsorted(n, 100 * n // percent, side="right")
            for k, end in enumerate(band_ends):
                band = slice(k + 1, end)
                # Each shingle in only one of the sets flips one bit at most.
                apart = np.bitwise_count(maps[band] ^ maps[k]).sum(axis=1, dtype=np.int64)
                shared = (n[k] + n[band] - apart) // 2
                fits = (100 * shared >= percent * (n[k] + n[band] - shared)) & (part[band] != part[k])
                if across:
                    fits &= block[band] != block[k]
                if fits.any():
                    b = ids[band][fits]
                    yield pd.DataFrame({"a": np.minimum(ids[k], b), "b": np.maximum(ids[k], b)})

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sorted shingle arrays really overlap enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.x, batch.y):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                few = 100 * min(len(x), len(y)) < percent * max(len(x), len(y))
                shared = 0 if few else len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.loc[keep, ["a", "b"]]

    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInPandas(run, "a long, b long")


def shingle_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest id reachable by links.  Only components are
    returned, neither links nor their number: documents already in one component
    are not compared again.  Texts that are
    null or hold no word have an empty set and link with nothing.  Rows with a
    null id are returned without a component.  Rows that repeat an id are kept
    and count as one node.  Other columns are not looked at.  ``percent`` must
    be at least 80, for which the search is built.
    """
    if percent < 80:
        raise ValueError("the candidate search needs a similarity of 80 % or more")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t, words, hashes) for t in batch.text]
            yield pd.DataFrame({
                "id": batch.id,
                "n": [len(s) for s in sets],
                "set_hash": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "keys": [run_keys(s).view(np.int64) for s in sets],
            })

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t, words, hashes) for t in batch.text]
            yield pd.DataFrame({
                "id": batch.id, "n": [len(s) for s in sets],
                "shingles": [s.tobytes() for s in sets], "bitmap": [bitmap(s) for s in sets],
            })

    with wide_rows(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        sketches = scratch.store(
            texts.mapInPandas(sketch, "id long, n long, set_hash binary, keys array<long>")
        )
        # Equal sets form one class, which its smallest id stands for.
        classes = scratch.store(
            sketches.where("n > 0 and id is not null").groupBy("set_hash").agg(F.min("id").alias("id"))
        )
        postings = sketches.join(classes, ["set_hash", "id"]).select("id", F.explode("keys").alias("key")).distinct()
        meetings = postings.groupBy("key").agg(
            F.min("id").alias("hub"), F.count("*").alias("size"), F.sum(F.xxhash64("id") % 2**40).alias("who")
        ).where("size > 1")
        members = scratch.store(postings.join(meetings, "key"))
        near = members.select("id").distinct()
        sets = scratch.store(
            texts.join(near, "id").mapInPandas(full_sets, "id long, n long, shingles binary, bitmap binary")
        )
        # First each member against the smallest id of its meeting: few pairs,
        # which join most copies of a text.
        first = scratch.store(members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())
        links = scratch.store(_verified(first, sets, percent))
        parts = connected_components(links, scratch)
        # Then all members of a meeting that are not yet in one component.
        # Meetings of the same documents are looked at once.
        once = members.where("size > 2").groupBy("who", "size", "hub").agg(F.min("key").alias("key")).select("key")
        met = members.join(once, "key").join(parts, F.col("id") == F.col("node"), "left").select(
            "key", "id", F.coalesce("component", "id").alias("component")
        )
        open_ = met.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        met = scratch.store(met.join(open_.select("key"), "key").join(sets.select("id", "n", "bitmap"), "id"))
        rest = tiles(met, TILE, scratch).mapInPandas(_tile_pairs(percent), "a long, b long").distinct().join(first, ["a", "b"], "left_anti")
        more = _verified(scratch.store(rest), sets, percent)
        parts = connected_components(links.union(more), scratch)
        found = (
            sketches.join(classes.withColumnRenamed("id", "first_id"), "set_hash", "left")
            .join(parts, F.col("first_id") == F.col("node"), "left")
            .select(
                F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                F.coalesce("component", "first_id", "id").alias("component_id"),
            )
        )
        return scratch.result(found)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shared five-word shingles."""
    return shingle_components(table(spark, folder, "documents"))
