"""A folder of stored tables that a load reads and writes.

Parquet folders cannot be updated in place, so every table that changes is
kept as numbered snapshots (``<table>/v=000001`` …).  A snapshot counts once
Spark's committer has written its ``_SUCCESS`` marker; readers take the
newest complete one, so a load stopped in the middle of a write leaves the
previous state readable and a rerun writes the next number.  Append-only
tables are partitioned by ``audit_key``.  Error events are appended after those
already logged have been left out; tables that hold one batch per audit are
written with dynamic partition overwrite, so writing a batch again replaces it.
Staged rows grow by numbered parts, one for each load, so a load writes only
its own rows; now and then the parts are rewritten as one.

A warehouse may be *seeded* from a folder of existing tables: until the load
writes its own snapshot of a table, the seed's copy is its state.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.kiln.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for written tables.

    ``spark.kiln.warehouse.dir`` wins; otherwise the cluster's
    ``spark.checkpoint.dir`` is used.  There is no machine-local fallback.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or {CHECKPOINT_CONF} to a shared folder for written tables"
        )
    return root.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath, jvm


class Warehouse:
    """Stored tables under one root folder, optionally seeded from another."""

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir.rstrip("/") if seed_dir else None
        # Schemas of the snapshots written through this object: reading them
        # back then needs no schema inference job.
        self._schemas: dict[str, T.StructType] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, seed_dir: str | None = None) -> "Warehouse":
        """A new, empty run folder under the session's shared root."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        root = f"{shared_root(spark)}/kiln/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
        return cls(spark, root, seed_dir)

    # -- paths -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, path: str) -> bool:
        fs, hpath, _ = _fs(self.spark, path)
        return bool(fs.exists(hpath))

    def versions(self, name: str) -> list[int]:
        """The numbers of the complete snapshots of ``name``, oldest first."""
        fs, hpath, jvm = _fs(self.spark, self.path(name))
        if not fs.exists(hpath):
            return []
        done = []
        for status in fs.listStatus(hpath):
            child = status.getPath()
            leaf = child.getName()
            if status.isDirectory() and leaf.startswith("v="):
                marker = jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")
                if fs.exists(marker):
                    done.append(int(leaf[2:]))
        return sorted(done)

    def next_version(self, name: str) -> int:
        fs, hpath, _ = _fs(self.spark, self.path(name))
        if not fs.exists(hpath):
            return 1
        used = [
            int(s.getPath().getName()[2:])
            for s in fs.listStatus(hpath)
            if s.getPath().getName().startswith("v=")
        ]
        return max(used, default=0) + 1

    # -- snapshot tables ---------------------------------------------------
    def has_snapshot(self, name: str) -> bool:
        return bool(self.versions(name))

    def read_snapshot(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The newest complete snapshot of ``name``, else the seed's table, else None."""
        versions = self.versions(name)
        reader = self.spark.read
        if schema is None and versions:
            schema = self._schemas.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        if versions:
            return reader.parquet(f"{self.path(name)}/v={versions[-1]:06d}")
        if self.seed_dir is not None:
            seed = f"{self.seed_dir}/{name}.parquet"
            if self.exists(seed):
                return reader.parquet(seed)
        return None

    def write_snapshot(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None, version: int | None = None
    ) -> str:
        """Write ``df`` as the next snapshot of ``name`` (or number ``version``) and return its folder."""
        target = f"{self.path(name)}/v={version or self.next_version(name):06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        if not partition_by:
            self._schemas[name] = df.schema
        return target

    # -- tables that grow by parts -------------------------------------------
    def _next_piece(self, name: str) -> int:
        return max(self.next_version(f"{name}/parts"), self.next_version(f"{name}/whole"))

    def append_part(self, name: str, df: DataFrame) -> None:
        """Add ``df`` as the next part of ``name``; parts written before stay as they are."""
        self.write_snapshot(f"{name}/parts", df, version=self._next_piece(name))

    def replace_parts(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the whole of ``name``: readers then skip everything written before it."""
        self.write_snapshot(f"{name}/whole", df, version=self._next_piece(name))

    def part_count(self, name: str) -> int:
        """How many written pieces a reader of ``name`` puts together."""
        return len(self._pieces(name))

    def _pieces(self, name: str) -> list[str]:
        whole = self.versions(f"{name}/whole")[-1:]
        later = [v for v in self.versions(f"{name}/parts") if not whole or v > whole[0]]
        return [f"{self.path(name)}/{kind}/v={v:06d}" for kind, numbers in (("whole", whole), ("parts", later)) for v in numbers]

    def read_parts(self, name: str) -> DataFrame | None:
        """All rows of ``name`` since it was last written whole; None before the first part."""
        pieces = self._pieces(name)
        if not pieces:
            return None
        schema = self._schemas.get(f"{name}/parts") or self._schemas.get(f"{name}/whole")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*pieces)

    # -- append-only tables partitioned by audit ---------------------------
    def write_partitions(self, name: str, df: DataFrame, partition_col: str = "audit_key") -> None:
        """Replace the partitions present in ``df`` and keep every other one."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(self.path(name))
        )

    def append_partitions(self, name: str, df: DataFrame, partition_col: str = "audit_key") -> None:
        """Add rows to the partitions present in ``df``; rows stored before stay."""
        df.write.mode("append").partitionBy(partition_col).parquet(self.path(name))

    def read_partitions(self, name: str, schema: T.StructType) -> DataFrame:
        """All written partitions of ``name`` (empty when none), with the seed's rows."""
        parts = None
        if self.exists(self.path(name)):
            parts = self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())
        seed = None
        if self.seed_dir is not None and self.exists(f"{self.seed_dir}/{name}.parquet"):
            seed = self.spark.read.schema(schema).parquet(f"{self.seed_dir}/{name}.parquet")
        frames = [f for f in (seed, parts) if f is not None]
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
