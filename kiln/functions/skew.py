"""Joins that survive a hot key.

When one key holds a large share of a table (a reseller account with a
tenth of all orders), a plain shuffle join sends all its rows to one task.
``salted_join`` finds the hot keys with a partial aggregate, spreads the
big side's rows of those keys over ``salts`` sub-keys by a hash of the row,
and repeats the other side's rows of those keys once per sub-key.  Only hot
keys are repeated, and there are at most ``1 / hot_share`` of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"
_HOT = "__hot"

# Most rows a side may have to be broadcast after its size was checked.
BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counted, stopping past the limit)."""
    return df.limit(max_rows + 1).count() <= max_rows


def hot_keys(df: DataFrame, key: str, hot_share: float = 0.001, min_rows: int = 10000) -> DataFrame:
    """Keys holding at least ``hot_share`` of the rows (and ``min_rows``).

    At most ``1 / hot_share`` keys qualify, so the result can be broadcast.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).first()[0] or 0
    threshold = max(min_rows, int(total * hot_share))
    return counts.where(F.col("__n") >= threshold).select(key)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    condition: Column | None = None,
    how: str = "left",
    salts: int = 32,
    row_hash: Sequence[str] | None = None,
    hot_share: float = 0.001,
    min_rows: int = 10000,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``big_key == small_key`` (and ``condition``).

    A ``small`` side within the broadcast limit is broadcast and no key
    matters.  Otherwise ``row_hash`` names the ``big`` columns hashed to pick
    a row's salt (all columns by default); the salt is a pure function of the
    row, so a recomputed task puts every row where it was before.
    """
    if how in ("left", "inner") and fits_broadcast(small, broadcast_rows):
        cond = big[big_key] == small[small_key]
        if condition is not None:
            cond = cond & condition
        return big.join(F.broadcast(small), cond, how)
    hot = F.broadcast(hot_keys(big, big_key, hot_share, min_rows).withColumn(_HOT, F.lit(True)))
    cols = list(row_hash) if row_hash else big.columns
    b = big.join(hot, big_key, "left").withColumn(
        _SALT,
        F.when(F.col(_HOT), F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts))).otherwise(F.lit(0)).cast("int"),
    ).drop(_HOT)
    hot_small = hot.withColumnRenamed(big_key, small_key)
    s = small.join(hot_small, small_key, "left").withColumn(
        _SALT,
        F.explode(F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop(_HOT).withColumnRenamed(_SALT, _SALT + "_s")
    cond = (b[big_key] == s[small_key]) & (b[_SALT] == s[_SALT + "_s"])
    if condition is not None:
        cond = cond & condition
    return b.join(s, cond, how).drop(_SALT, _SALT + "_s")
