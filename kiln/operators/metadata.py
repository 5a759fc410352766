"""Column and table descriptions stored with the data.

A description is a small JSON document (definition, grain, additivity, SCD
type, version introduced).  It travels in the Spark schema as column
metadata under ``comment``, which catalogs show as the column comment, and
``data_dictionary`` lists it as a table.  ``additive: false`` and
``scd_type: 0`` are kept, not dropped as empty.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kiln.operators.scd import ScdSpec

TABLE_KEY = "kiln.table"


def description(
    definition: str | None = None,
    grain: str | None = None,
    additive: bool | None = None,
    scd_type: int | None = None,
    introduced_in_version: str | None = None,
) -> str:
    doc = {
        "additive": additive,
        "definition": definition,
        "grain": grain,
        "scd_type": scd_type,
        "introduced_in_version": introduced_in_version,
    }
    return json.dumps({k: v for k, v in doc.items() if v is not None}, sort_keys=False)


def annotate_column(df: DataFrame, column: str, **fields) -> DataFrame:
    """``df`` with a JSON description attached to ``column``."""
    meta = dict(df.schema[column].metadata)
    meta["comment"] = description(**fields)
    return df.withMetadata(column, meta)


def annotate_table(df: DataFrame, table_name: str, **fields) -> DataFrame:
    """Attach a table-level description; it rides on every column under ``kiln.table``."""
    doc = json.dumps({"table": table_name, **json.loads(description(**fields))})
    out = df
    for c in df.columns:
        meta = dict(out.schema[c].metadata)
        meta[TABLE_KEY] = doc
        out = out.withMetadata(c, meta)
    return out


def annotate_dimension(
    df: DataFrame, spec: ScdSpec, table_name: str, definitions: Mapping[str, str], grain: str, version: str
) -> DataFrame:
    """Describe every column of an SCD dimension and the table itself."""
    out = df
    for c in df.columns:
        out = annotate_column(
            out, c, definition=definitions.get(c), additive=False, scd_type=spec.scd_type(c),
            introduced_in_version=version,
        )
    return annotate_table(out, table_name, grain=grain, introduced_in_version=version)


def _sql_type(dt: T.DataType) -> str:
    return dt.simpleString().upper()


def data_dictionary(spark: SparkSession, df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, SCD type, additivity and definition from its description.

    Only the schema is read; no rows of ``df`` are touched.
    """
    rows = []
    for f in df.schema.fields:
        doc = json.loads(f.metadata.get("comment", "{}"))
        rows.append((table_name, f.name, _sql_type(f.dataType), doc.get("scd_type"), doc.get("additive"), doc.get("definition")))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, scd_type int, additive boolean, definition string"
    )
