"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

A vector's signs against random hyperplanes form a bucket in each of several
tables.  Vectors that share a bucket are compared exactly, and each close pair
counts in the first table where the two meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import Scratch, groups_of, table, tiles
from kiln.llm.components import connected_components

#: Vectors that a bucket should hold, and that one side of a tile may hold.
BUCKET, TILE = 64, 1024
#: Chance that a pair just at the threshold shares no bucket.
MISS = 1e-6


def tables_for(largest_group: int, cosine: float) -> tuple[int, int]:
    """Bits per table and number of tables; buckets stay the same size as data grow."""
    bits = max(4, round(math.log2(max(1, largest_group) / BUCKET)))
    meets = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log(1 - meets))


def _buckets(vector: np.ndarray, planes: dict[int, np.ndarray], bits: int, tables: int) -> np.ndarray:
    if len(vector) not in planes:
        planes[len(vector)] = np.random.default_rng(len(vector)).normal(size=(tables * bits, len(vector)))
    signs = (planes[len(vector)] @ vector >= 0).reshape(tables, bits)
    return signs @ (1 << np.arange(bits))


def _tile_links(cosine: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in groups_of(batches, ["key", "i", "j"]):
            if len(tile) < 2:
                continue
            x = np.stack([np.frombuffer(v, np.float64) for v in tile.unit])
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            if tile.i.iat[0] != tile.j.iat[0]:
                near &= tile.block.to_numpy()[:, None] != tile.block.to_numpy()
            a, b = np.nonzero(near)
            buckets = np.stack(tile.buckets.to_numpy())[:, : tile.table.iat[0]]
            for k in range(0, len(a), 100_000):
                part = slice(k, k + 100_000)
                near[a[part], b[part]] = ~(buckets[a[part]] == buckets[b[part]]).any(axis=1)
            ids, copies = tile.id.to_numpy(), tile.copies.to_numpy()
            linked = near @ copies
            some = np.flatnonzero(linked)
            yield pd.DataFrame({"a": ids[some], "b": ids[some], "n": linked[some]})
            # One link per vector reached is enough to join a tile's components.
            left = set(some.tolist())
            while left:
                start = left.pop()
                seen = np.zeros(len(ids), bool)
                seen[start], front = True, np.array([start])
                while len(front):
                    front = np.flatnonzero(near[front].any(axis=0) & ~seen)
                    seen[front] = True
                found = np.flatnonzero(seen)
                left.difference_update(found.tolist())
                yield pd.DataFrame({"a": ids[start], "b": ids[found[found != start]], "n": 0})

    return run


def linked_vectors(
    vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for each row of ``vectors``.

    Vectors of one label link when their cosine in double precision is at least
    ``cosine``.  Rows with a null label, and vectors that are null, empty, zero
    or hold a null or non-finite number, link with nothing, and so do vectors
    of unequal length.  ``component_id`` is the smallest id reachable; ``kept``
    marks the row that has it.  Rows that repeat an id are vectors of their own
    that share a component.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
        F.col(label_col).cast("string").alias("label"),
    )

    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for v, label in zip(batch.v, batch.label):
                v = np.asarray(v if v is not None else [], np.float64)
                largest = np.abs(v).max() if len(v) else 0.0
                if label is None or not np.isfinite(largest) or not largest:
                    out.append((None, None))
                    continue
                v = v / largest
                unit = (v / np.sqrt(v @ v)).tobytes()
                out.append((unit, xxhash.xxh3_128_digest(unit + label.encode())))
            yield pd.DataFrame({"id": batch.id, "label": batch.label}).assign(unit=[u for u, _ in out], same=[s for _, s in out])

    with Scratch(vectors.sparkSession) as scratch:
        known = scratch.store(rows.mapInPandas(units, "id long, label string, unit binary, same binary"))
        # Equal vectors form one class with a number of copies.
        classes = scratch.store(
            known.where("same is not null and id is not null").groupBy("same").agg(
                F.min("id").alias("id"), F.count("*").alias("copies"), F.min("label").alias("label"), F.min("unit").alias("unit")
            )
        )
        largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        bits, tables = tables_for(largest, cosine)

        def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            planes: dict[int, np.ndarray] = {}
            for batch in batches:
                units_ = [np.frombuffer(u, np.float64) for u in batch.unit]
                yield batch.assign(dims=[len(u) for u in units_], buckets=[_buckets(u, planes, bits, tables) for u in units_])

        placed = scratch.store(classes.mapInPandas(
            hashed, "same binary, id long, copies long, label string, unit binary, dims int, buckets array<long>"
        ))
        dealt = placed.select("*", F.posexplode("buckets").alias("table", "bucket")).withColumn(
            "key", F.xxhash64("table", "bucket", "label", "dims")
        ).select("key", "table", "id", "copies", "unit", "buckets")
        found = scratch.store(tiles(dealt, TILE, scratch).mapInPandas(_tile_links(cosine), "a long, b long, n long"))
        links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
        parts = connected_components(found.where("a <> b").select("a", "b"), scratch)
        stars = classes.select("same", "id", "copies").join(links, "id", "left").join(parts, F.col("id") == F.col("node"), "left")
        stars = stars.select(
            "same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("part")
        )
        out = known.join(stars, "same", "left").select(
            F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("part", "id").alias("component_id"),
        )
        return scratch.result(out.withColumn("kept", F.col(id_col) == F.col("component_id")))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return linked_vectors(table(spark, folder, "embeddings"))
