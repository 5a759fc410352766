"""Words, stored tables and grouped batches shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries of a task's word cache before it starts afresh.
CACHE_ENTRIES = 1_000_000
#: Rows with whole texts or sets that a Python task is handed at once.
WIDE_ROWS = 500


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def open_file(path: str, mode: str):
    """A file of the shared folder, given as a URI, to write anew (``w``) or read (``r``)."""
    store, inner = fs.FileSystem.from_uri(path)
    if mode == "r":
        return store.open_input_file(inner)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words (only A-Z are lowered), split at ASCII white space."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHashes(dict):
    """64-bit hash of each word, computed once per word while it is cached."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def window_hashes(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Hash of the items at ``offsets`` from each position where all of them exist."""
    n = len(hashes) - offsets[-1]
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in offsets:
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return mix(total)


def groups_of(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut batches whose rows lie sorted by ``keys`` into one frame per key.

    Cheaper than a grouped function call where most groups have a few rows.
    """
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        cols = [batch[k].to_numpy() for k in keys]
        new = np.ones(len(batch), bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in cols], axis=0)
        if rest:
            new[0] = any(rest[-1][k].iat[-1] != c[0] for k, c in zip(keys, cols))
        edges = [0, *np.flatnonzero(new).tolist(), len(batch)]
        for a, b in zip(edges, edges[1:]):
            if new[a] and rest:
                yield pd.concat(rest) if len(rest) > 1 else rest[0]
                rest = []
            if a < b:
                rest.append(batch.iloc[a:b])
    if rest:
        yield pd.concat(rest)


def tiles(rows: DataFrame, side: int, scratch: Scratch) -> DataFrame:
    """Deal rows of ``(key, id, ...)`` so that any two of one key meet in a tile ``(key, i, j)``.

    A key with more than ``side`` rows is cut into blocks of about that size,
    and each pair of blocks is a tile of its own; other keys are one tile.
    Tiles come out sorted, for :func:`groups_of`.  In a tile with ``i < j``
    only rows of unequal ``block`` are for it to compare.
    """
    full = scratch.store(rows.groupBy("key").count().where(F.col("count") > side).select(
        "key", F.ceil(F.col("count") / side).cast("int").alias("blocks")
    ))
    dealt = rows.join(full, "key", "left").fillna(1, ["blocks"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other", "blocks")
    return dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Inside, Python tasks get few rows at once, so that long texts and large sets fit their memory.

    Holds for tables computed inside the ``with`` block; the session's own
    setting returns after it, and a smaller one stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    # Zero and less mean no limit.
    spark.conf.set(name, str(min(int(before), WIDE_ROWS) if int(before) > 0 else WIDE_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes a query's shuffle files when the query ends, not when memory is next collected."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Scratch:
    """Tables that one run stores in the cluster's shared checkpoint folder.

    Storing a table cuts its lineage, so a lost executor costs a re-read and
    not a recomputation.  Leaving the ``with`` block removes this run's own
    folder; results that outlive it go through :meth:`result`.
    """

    def __init__(self, spark: SparkSession):
        root = spark.sparkContext.getCheckpointDir()
        if not root:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        self.spark, self.folder, self.made = spark, f"{root}/tables-{uuid.uuid4().hex}", 0
        self.paths: dict[DataFrame, str] = {}
        self.tables: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        self.made += 1
        path = f"{self.folder}/{self.made}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[stored] = path
        return stored

    def deal(self, df: DataFrame, key: str, buckets: int) -> DataFrame:
        """Store ``df`` in buckets of ``key``, so that grouping by it moves no rows."""
        self.made += 1
        name = f"kiln_{uuid.uuid4().hex}"
        self.tables.append(name)
        df.write.bucketBy(buckets, key).option("path", f"{self.folder}/{self.made}").option("compression", "zstd").saveAsTable(name, format="parquet")
        return self.spark.table(name)

    def drop(self, stored: DataFrame) -> None:
        """Remove the files of a table from :meth:`store` that nothing reads any more."""
        self._delete(self.paths.pop(stored))

    def _delete(self, path: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    @staticmethod
    def result(df: DataFrame) -> DataFrame:
        """``df`` computed now; Spark removes its files once it is no longer used."""
        return df.checkpoint(eager=True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._delete(self.folder)
