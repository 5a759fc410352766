"""Constraint checks on finished tables.

Parquet tables cannot enforce constraints, so each check returns the rows
that break one: null counts, repeated values, values outside a domain, bad
primary keys and dangling foreign keys.  All are aggregates with map-side
partial aggregation, so a value held by many rows is counted in each task
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, null_count, row_count`` for each listed column (one scan)."""
    cols = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_count)", "__rows as row_count").select(
        "column_name", F.col("null_count").cast("long"), F.col("row_count").cast("long")
    )


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, row_count`` for non-null values found in more than one row."""
    parts = [
        df.where(F.col(c).isNotNull())
        .groupBy(F.col(c).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(c).alias("column_name"), "value", F.col("row_count").cast("long"))
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(df: DataFrame, domains: Mapping[str, Sequence]) -> DataFrame:
    """``column_name, value, row_count`` for non-null values outside each domain."""
    parts = []
    for c, values in domains.items():
        listed = [v for v in values if v is not None]
        parts.append(
            df.where(F.col(c).isNotNull() & ~F.col(c).isin(listed))
            .groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(c).alias("column_name"), "value", F.col("row_count").cast("long"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or in more than one row, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(key, F.col("row_count").cast("long"))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child values with no parent row, and how many child rows hold each.

    The child is counted per value first, so a value held by a third of the
    child rows reaches the anti-join as one row.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("child_row_count")
    )
    parents = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.join(parents, "value", "left_anti").select(
        F.lit(column).alias("column_name"), "value", F.col("child_row_count").cast("long")
    )


def union_checks(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def schema_tests(
    df: DataFrame,
    not_null: Sequence[str],
    unique: Sequence[str],
    accepted: Mapping[str, Sequence],
) -> DataFrame:
    """Declared tests of a table, one row each: ``test_name, test_kind,
    column_name, failures, status``.

    ``failures`` counts what the test returns when it fails: null rows for
    not-null, repeated values for unique, and distinct values outside the
    domain for accepted values.
    """
    nn = check_not_null(df, not_null).select(
        F.concat(F.lit("not_null_"), F.col("column_name")).alias("test_name"),
        F.lit("not_null").alias("test_kind"), "column_name", F.col("null_count").alias("failures"),
    )
    parts = [nn]
    for c in unique:
        dup = check_unique(df, [c]).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(dup.select(
            F.lit(f"unique_{c}").alias("test_name"), F.lit("unique").alias("test_kind"),
            F.lit(c).alias("column_name"), F.col("failures").cast("long"),
        ))
    for c, values in accepted.items():
        bad = check_accepted_values(df, {c: values}).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(bad.select(
            F.lit(f"accepted_values_{c}").alias("test_name"), F.lit("accepted_values").alias("test_kind"),
            F.lit(c).alias("column_name"), F.col("failures").cast("long"),
        ))
    out = union_checks(parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))
