"""Reading raw tables.

``read_entity`` reads a table in full under its declared schema.  The file
schema is checked first (only the Parquet footers are read), so a file with a
missing column or a changed type is refused before any row is scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kiln.sources.schemas import DECLARED


class SchemaMismatch(ValueError):
    """A stored table does not carry the columns and types declared for it."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def check_schema(found: T.StructType, declared: T.StructType) -> None:
    """Raise unless every declared column is present with its declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_entity(
    spark: SparkSession, path: str, declared: T.StructType | None = None, name: str | None = None
) -> DataFrame:
    """Read a source in full under its declared schema.

    Extra columns are dropped; a missing column or another type raises
    :class:`SchemaMismatch` before any row is read.
    """
    if declared is None:
        if name is None or name not in DECLARED:
            raise ValueError("a declared schema or a known table name is required")
        declared = DECLARED[name]
    found = spark.read.parquet(path).schema
    check_schema(found, declared)
    return spark.read.schema(declared).parquet(path).select(*declared.fieldNames())


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table of ``data_dir`` read under its declared schema."""
    return read_entity(spark, table_path(data_dir, name), DECLARED[name], name)


class UnknownEntity(LookupError):
    """The catalogue holds no table or view of the given name."""


def read_catalog(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of the catalogue's table or view ``name`` (in any case)."""
    if not spark.catalog.tableExists(name):
        raise UnknownEntity(f"the catalogue has no table or view named {name!r}")
    return spark.table(name)
