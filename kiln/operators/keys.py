"""Surrogate keys.

Keys start at 100000.  Rows that already hold a key keep it; the others get
the next unused keys in the order of a natural key, so the same input always
gets the same keys whatever its partitioning.  Ranking goes through
:func:`kiln.functions.ranking.global_running_sum`, never a one-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.ranking import global_running_sum

KEY_START = 100000


def issue_keys(df: DataFrame, order_cols: Sequence[str], key_col: str, after: int | None = None) -> DataFrame:
    """Number rows 1, 2, … in ``order_cols`` order and add ``after`` (default 99999)."""
    base = KEY_START - 1 if after is None else after
    ranked = global_running_sum(df, order_cols, "__rank")
    return ranked.withColumn(key_col, (F.lit(base) + F.col("__rank")).cast("long")).drop("__rank")


def max_key(df: DataFrame | None, key_col: str) -> int | None:
    """The largest key in use, or None for no table or no rows (one scalar)."""
    if df is None:
        return None
    return df.agg(F.max(key_col)).first()[0]


def keep_or_issue(
    rows: DataFrame, keyed: DataFrame | None, id_col: str, key_col: str, start: int = KEY_START
) -> DataFrame:
    """Attach existing keys by ``id_col``; give unkeyed ids the next unused keys."""
    ids = rows.select(id_col).distinct()
    if keyed is None:
        fresh = issue_keys(ids, [id_col], key_col, start - 1)
        return rows.join(fresh, id_col, "left")
    known = keyed.select(id_col, key_col)
    top = max_key(known, key_col)
    missing = ids.join(known.select(id_col), id_col, "left_anti")
    fresh = issue_keys(missing, [id_col], key_col, start - 1 if top is None else top)
    return rows.join(known.unionByName(fresh), id_col, "left")
