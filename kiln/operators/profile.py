"""Column profiles and samples for writing screens.

Exact profiles never gather a column into one task: values are first counted
per distinct value (a partial aggregate), quartiles are read off a global
running count over those distinct values (see
:mod:`kiln.functions.ranking`), and top values come from a two-level top-k
whose first level is spread over hash shards.  The approximate profile uses
HyperLogLog++ and Greenwald-Khanna sketches; heavy hitters are found from
per-partition candidates so that only candidates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.ranking import global_running_sum

PROFILE_SCHEMA = (
    "column_name string, row_count bigint, null_count bigint, distinct_count bigint, "
    "min_value double, max_value double, mean double, stddev double, q1 double, median double, "
    "q3 double, zero_count bigint, outlier_count bigint"
)
QUARTILES = (0.25, 0.5, 0.75)
# Up to this many distinct (column, value) pairs are ranked with a per-column
# window; beyond it the range-partitioned running count is used.
WINDOW_ROWS = 2_000_000
# Values a task counts for heavy hitters, as a multiple of the most it can send on.
ROOM = 100


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _as_text(df: DataFrame, c: str) -> Column:
    return F.col(c).cast("string")


def value_counts(df: DataFrame, columns: Sequence[str], numeric: Sequence[str] = ()) -> DataFrame:
    """``column_name, value, num, n``: rows per distinct value of each column (null included).

    ``num`` is the value as a double for the ``numeric`` columns.  Each column
    is read and counted by tasks of its own, so no task holds the distinct
    values of several columns; repeats collapse before the shuffle.
    """
    numeric = set(numeric)
    counts = [
        df.select(
            _as_text(df, c).alias("value"),
            (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"),
        ).groupBy("value", "num").agg(F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("column_name"), "*")
        for c in columns
    ]
    return reduce(DataFrame.unionAll, counts)


def exact_quartiles(counts: DataFrame, probabilities: Sequence[float] = QUARTILES) -> DataFrame:
    """Exact quantiles with linear interpolation (position p*(n-1) from 0).

    ``counts`` is ``column_name, num, n`` over non-null numbers.  A running
    count over the sorted distinct values gives each value's rank range; the
    two order statistics around each position are picked by a range test.
    The running count is a per-column window when the distinct values are
    few (counted first), else the range-partitioned global running sum.
    """
    if counts.limit(WINDOW_ROWS + 1).count() <= WINDOW_ROWS:
        # Few distinct values (checked): each column's values fit one task's sort.
        upto = Window.partitionBy("column_name").orderBy("num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = counts.withColumn("__upto", F.sum("n").over(upto))
    else:
        ranked = global_running_sum(counts, ["num"], "__upto", group_cols=["column_name"], weight="n")
    # Rows hold ranks (__upto - n, __upto - 1], 0-based.
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("__total"))
    targets = totals.select(
        "column_name",
        F.inline(F.array(*[
            F.struct(
                F.lit(i).alias("__q"),
                (F.lit(p) * (F.col("__total") - 1)).alias("__pos"),
            )
            for i, p in enumerate(probabilities)
        ])),
    ).select(
        "column_name", "__q", "__pos",
        F.floor("__pos").cast("long").alias("__lo"),
        F.ceil("__pos").cast("long").alias("__hi"),
    )
    first = F.col("__upto") - F.col("n")
    last = F.col("__upto") - 1
    # Targets are a few rows per column: broadcast them into the ranked values.
    lo = ranked.join(F.broadcast(targets), "column_name").where((F.col("__lo") >= first) & (F.col("__lo") <= last)).select(
        "column_name", "__q", "__pos", "__lo", F.col("num").alias("__vlo")
    )
    hi = ranked.join(F.broadcast(targets), "column_name").where((F.col("__hi") >= first) & (F.col("__hi") <= last)).select(
        "column_name", "__q", F.col("num").alias("__vhi")
    )
    q = lo.join(hi, ["column_name", "__q"]).select(
        "column_name", "__q",
        (F.col("__vlo") + (F.col("__pos") - F.col("__lo")) * (F.col("__vhi") - F.col("__vlo"))).alias("__value"),
    )
    names = ["q1", "median", "q3"] if len(probabilities) == 3 else [f"q{i}" for i in range(len(probabilities))]
    return q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("__q") == i, F.col("__value"))).alias(name) for i, name in enumerate(names)]
    )


def _moments(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """min, max, mean, sample stddev and zeros of each numeric column (one scan)."""
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [
            F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), (F.sum(F.col(c)).cast("double") / F.count(F.col(c))).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"), F.count_if(F.col(c) == 0).alias(f"{c}__zero"),
        ]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
            F.col(f"{c}__zero").cast("long").alias("zero_count"),
        )
        for c in numeric
    ])))


def _outliers(counts: DataFrame, quartiles: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    outside = (F.col("num") < F.col("q1") - 1.5 * iqr) | (F.col("num") > F.col("q3") + 1.5 * iqr)
    return counts.join(F.broadcast(quartiles), "column_name").groupBy("column_name").agg(
        F.sum(F.when(outside, F.col("n")).otherwise(0)).cast("long").alias("outlier_count")
    )


def profile_columns(df: DataFrame, numeric: Sequence[str] | None = None) -> DataFrame:
    """Exact profile: one row per column of ``df``."""
    cols = df.columns
    numeric = list(numeric_columns(df) if numeric is None else numeric)
    counts = value_counts(df, cols, numeric)
    basic = counts.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_count"),
        F.count_if(F.col("value").isNotNull()).cast("long").alias("distinct_count"),
    )
    if not numeric:
        return _finish(basic, None, None, None, cols)
    nums = counts.where(F.col("num").isNotNull()).select("column_name", "num", "n")
    # Distinct texts of one number (e.g. 1.0 and 1.00) merge here.
    nums = nums.groupBy("column_name", "num").agg(F.sum("n").alias("n"))
    quart = exact_quartiles(nums)
    return _finish(basic, _moments(df, numeric), quart, _outliers(nums, quart), cols)


def _finish(basic, moments, quart, outliers, cols) -> DataFrame:
    out = basic
    for extra in (moments, quart, outliers):
        if extra is not None:
            out = out.join(F.broadcast(extra), "column_name", "left")
    for name, typ in (("min_value", "double"), ("max_value", "double"), ("mean", "double"), ("stddev", "double"),
                      ("q1", "double"), ("median", "double"), ("q3", "double"), ("zero_count", "bigint"),
                      ("outlier_count", "bigint")):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(typ))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return out.select(
        "column_name", "row_count", "null_count", "distinct_count", "min_value", "max_value", "mean", "stddev",
        "q1", "median", "q3",
        F.when(F.col("q1").isNotNull(), F.col("zero_count")).alias("zero_count"),
        F.when(F.col("q1").isNotNull(), F.col("outlier_count")).alias("outlier_count"),
    ).orderBy(order)


def profile_columns_approx(df: DataFrame, numeric: Sequence[str] | None = None, rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Profile with sketch-based distinct counts and quartiles; two scans in all."""
    cols = df.columns
    numeric = list(numeric_columns(df) if numeric is None else numeric)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"__null{i}")]
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [
            F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), (F.sum(F.col(c)).cast("double") / F.count(F.col(c))).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"), F.count_if(F.col(c) == 0).alias(f"{c}__zero"),
            F.percentile_approx(x, list(QUARTILES), accuracy).alias(f"{c}__q"),
        ]
    wide = df.agg(*aggs)
    num = set(numeric)
    # One sketch per column after an unpivot: a single aggregate holding one
    # fine-grained sketch per column has too wide a buffer to run fast.
    long_text = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("__v")).select("__v.*")
    distinct = long_text.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("long").alias("distinct_count"))

    def field(c, suffix, typ="double"):
        return F.col(f"{c}__{suffix}") if c in num else F.lit(None).cast(typ)

    rows = wide.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").cast("long").alias("row_count"),
            F.col(f"__null{i}").cast("long").alias("null_count"),
            field(c, "min").alias("min_value"), field(c, "max").alias("max_value"),
            field(c, "mean").alias("mean"), field(c, "sd").alias("stddev"),
            (F.col(f"{c}__q")[0] if c in num else F.lit(None).cast("double")).alias("q1"),
            (F.col(f"{c}__q")[1] if c in num else F.lit(None).cast("double")).alias("median"),
            (F.col(f"{c}__q")[2] if c in num else F.lit(None).cast("double")).alias("q3"),
            (F.col(f"{c}__zero").cast("long") if c in num else F.lit(None).cast("long")).alias("zero_count"),
        )
        for i, c in enumerate(cols)
    ])))
    rows = rows.join(F.broadcast(distinct), "column_name", "left").select(
        "column_name", "row_count", "null_count",
        F.coalesce(F.col("distinct_count"), F.lit(0).cast("long")).alias("distinct_count"),
        "min_value", "max_value", "mean", "stddev", "q1", "median", "q3", "zero_count",
    )
    if not numeric:
        return rows.withColumn("outlier_count", F.lit(None).cast("long"))
    # Second scan: outliers against the sketched quartiles (a few numbers, broadcast).
    quart = rows.where(F.col("q1").isNotNull()).select("column_name", "q1", "q3")
    iqr = F.col("q3") - F.col("q1")
    long_ = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("num")) for c in numeric
    ])).alias("__v")).select("__v.*").where(F.col("num").isNotNull())
    outl = long_.join(F.broadcast(quart), "column_name").groupBy("column_name").agg(
        F.count_if((F.col("num") < F.col("q1") - 1.5 * iqr) | (F.col("num") > F.col("q3") + 1.5 * iqr)).cast("long").alias("outlier_count")
    )
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return rows.join(F.broadcast(outl), "column_name", "left").select(
        "column_name", "row_count", "null_count", "distinct_count", "min_value", "max_value", "mean", "stddev",
        "q1", "median", "q3", "zero_count",
        F.when(F.col("q1").isNotNull(), F.coalesce(F.col("outlier_count"), F.lit(0).cast("long"))).alias("outlier_count"),
    ).orderBy(order)


def top_values(counts: DataFrame, k: int, shards: int = 1024) -> DataFrame:
    """The ``k`` most frequent non-null values per column, ties by value ascending.

    First level: top ``k`` within each (column, hash shard) group; second
    level: top ``k`` among at most ``k * shards`` candidates per column.
    No group holds more than a shard of one column's distinct values.
    """
    vals = counts.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.sum("n").alias("row_count"))
    order = [F.col("row_count").desc(), F.col("value").asc()]
    shard = F.pmod(F.xxhash64("value"), F.lit(shards))
    local = vals.withColumn("__s", shard).withColumn(
        "__r", F.row_number().over(Window.partitionBy("column_name", "__s").orderBy(*order))
    ).where(F.col("__r") <= k)
    return local.withColumn(
        "rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)).cast("int")
    ).where(F.col("rank") <= k).select("column_name", "value", F.col("row_count").cast("long"), "rank")


def profile_frequencies(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """Top ``k`` values of each column with count, share of all rows and rank."""
    counts = value_counts(df, columns)
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("__all"))
    top = top_values(counts, k)
    return top.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "row_count", (F.col("row_count") / F.col("__all")).alias("share"), "rank"
    )


class FrequentValues:
    """Counts of the frequent values of a stream, in bounded memory.

    When more than ``room`` values are held, all counts are lowered by the
    one ranked just after ``room`` and those left without any are dropped
    (Misra-Gries).  Each lowering takes its amount from more than ``room``
    values, so a count is low by less than ``1 / room`` of the rows.
    """

    def __init__(self, room: int):
        self.room, self.lowered = room, 0
        self.parts: list[pd.Series] = []
        self.waiting = 0

    def add(self, values: pd.Series) -> None:
        self.parts.append(values.value_counts())
        self.waiting += len(self.parts[-1])
        # Merging only when as many counts wait as are held keeps it linear.
        if self.waiting > 2 * self.room:
            self._merge()

    def _merge(self) -> pd.Series:
        counts = pd.concat(self.parts).groupby(level=0, sort=False).sum() if self.parts else pd.Series(dtype="int64")
        if len(counts) > self.room:
            least = int(np.partition(counts.to_numpy(), -self.room - 1)[-self.room - 1])
            self.lowered += least
            counts = counts[counts > least] - least
        self.parts, self.waiting = [counts], len(counts)
        return counts

    def above(self, least: float) -> pd.Series:
        """Values that may occur more than ``least`` times, with their counts."""
        counts = self._merge()
        return counts[counts > least - self.lowered]


def heavy_hitters(df: DataFrame, columns: Sequence[str], min_share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with counts that may
    be low by at most ``error`` of all rows.

    Each task counts its own rows with pandas and keeps only values above
    ``error`` of that task's rows, so the shuffle carries at most
    ``1 / error`` candidates per task and column.  A value dropped in a task
    loses fewer than ``error`` times that task's rows, hence less than
    ``error`` of all rows overall.  Within a task the counts of rare values
    are dropped on the way (see :class:`FrequentValues`), so its time grows
    with its rows and its memory does not.  Values are reported when the
    estimate reaches ``min_share - error``; the row total comes from a count
    that reads no column data.
    """
    cols = list(columns)
    total = df.count()
    out_schema = "column_name string, value string, n long"

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = {c: FrequentValues(math.ceil(ROOM / error)) for c in cols}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for c, counter in counters.items():
                counter.add(pdf[c])
        frames = [pd.DataFrame({"column_name": pd.Series(dtype=str), "value": pd.Series(dtype=str), "n": pd.Series(dtype="int64")})]
        for c, counter in counters.items():
            keep = counter.above(error * rows)
            frames.append(pd.DataFrame({"column_name": c, "value": keep.index.astype(str), "n": keep.values.astype("int64")}))
        yield pd.concat(frames, ignore_index=True)

    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    cand = as_text.mapInPandas(candidates, out_schema)
    summed = cand.groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    return summed.where(F.col("n") >= F.lit((min_share - error) * total)).select(
        "column_name", "value", F.col("n").cast("long").alias("row_count")
    )


# -- samples -------------------------------------------------------------------

def _uniform(seed: int, key: Sequence[Column]) -> Column:
    """A value in [0, 1) from a hash of ``key`` and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 53)) / float(1 << 53)


def row_identity(df: DataFrame) -> list[Column]:
    """Columns naming each stored row: its file and position within it.

    They do not change with the split of files into tasks, so a hash of them
    keeps the same rows for the same seed.
    """
    return [F.col("_metadata.file_path"), F.col("_metadata.row_index")]


def bernoulli_rate(n: int, small: int = 1000, medium: int = 100000) -> float:
    """1 up to ``small`` rows, 0.1 up to ``medium``, 0.01 beyond."""
    if n <= small:
        return 1.0
    if n <= medium:
        return 0.1
    return 0.01


def sample_bernoulli(df: DataFrame, seed: int, rate: float | None = None) -> DataFrame:
    """Keep each row independently with probability ``rate`` (by table size when None).

    A hash of the row's values and, among equal rows, of a copy number decides,
    so a seed keeps the same rows however the table is stored or split.
    """
    p = bernoulli_rate(df.count()) if rate is None else rate
    if p >= 1.0:
        return df
    values = F.xxhash64(*df.columns)
    repeated = df.groupBy(values.alias("__h")).count().where("count > 1").select("__h")
    hashed = df.withColumn("__h", values)
    first = hashed.where(_uniform(seed, [F.col("__h"), F.lit(1)]) < F.lit(p)).join(repeated, "__h", "left_anti")
    # Equal rows are counted, not gathered: each copy number is drawn for itself.
    copies = hashed.join(repeated, "__h", "left_semi").groupBy(*df.columns, "__h").agg(F.count("*").alias("__n"))
    drawn = copies.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n").cast("int"))))
    drawn = drawn.where(_uniform(seed, [F.col("__h"), F.col("__copy")]) < F.lit(p))
    return first.select(*df.columns).unionByName(drawn.select(*df.columns))


def sample_capped(df: DataFrame, seed: int, fraction: float = 0.9, cap: int = 100000, key: Sequence[Column] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, then at most ``cap`` of them.

    The cap keeps the rows with the smallest hash values, a top-``cap`` that
    Spark runs per task before one bounded merge, so repeated runs with one
    seed return the same rows.
    """
    k = row_identity(df) if key is None else list(key)
    cols = df.columns
    hashed = df.withColumn("__u", _uniform(seed, k))
    kept = hashed.where(F.col("__u") < F.lit(fraction))
    # The rows with the cap smallest hashes all lie below a threshold that
    # lets through about 1.5 * cap rows; checking that at least cap got
    # through keeps the answer exact, and the final top-cap then merges
    # a bounded number of rows instead of cap rows from every task.
    narrowed = hashed.where(F.col("__u") < F.lit(min(fraction, 1.5 * cap / max(1, df.count()))))
    if narrowed.count() >= cap:
        kept = narrowed
    return kept.orderBy("__u").limit(cap).select(*cols)


# -- from profile to screens -----------------------------------------------------

CANDIDATE_SCHEMA = "column_name string, screen_type string, arguments string, failing_rows bigint, distinct_count bigint"


def screen_candidates(df: DataFrame, numeric: Sequence[str] | None = None, max_listed: int = 20) -> DataFrame:
    """Screens a profile suggests for each column, with the rows failing them today.

    ``not_null`` where no value is missing; ``unique`` where every non-null
    value is distinct; ``valid_values`` listing the observed values of a text
    column, or null ``arguments`` beside the number of values where there are
    more than ``max_listed`` to choose from; ``range`` between the Tukey
    fences (quartiles -/+ 1.5 IQR) of a numeric column.  ``arguments`` is
    JSON; ``failing_rows`` counts the rows the screen would fail now (the
    outliers of a range, zero for the others, which describe the table as it
    is).  Everything is derived from one exact profile and one count per
    distinct value, so no column is gathered into one task.
    """
    numeric = list(numeric_columns(df) if numeric is None else numeric)
    prof = profile_columns(df, numeric)
    counts = value_counts(df, [c for c in df.columns if c not in numeric]).where(F.col("value").isNotNull())
    # Values are gathered only for columns already known to have at most
    # max_listed of them, so no list grows with the data.
    few = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("__nd")).where(F.col("__nd") <= max_listed)
    small = counts.join(F.broadcast(few.select("column_name")), "column_name", "left_semi").groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.col("value"))).alias("__values")
    )
    p = prof.join(F.broadcast(small), "column_name", "left")
    non_null = F.col("row_count") - F.col("null_count")
    fences = F.to_json(F.struct(
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("range_start"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("range_end"),
    ))
    zero = F.lit(0).cast("long")
    options = F.array(
        F.when((F.col("null_count") == 0) & (F.col("row_count") > 0),
               F.struct(F.lit("not_null").alias("screen_type"), F.lit("{}").alias("arguments"), zero.alias("failing_rows"))),
        F.when((F.col("distinct_count") == non_null) & (non_null > 1),
               F.struct(F.lit("unique").alias("screen_type"), F.lit("{}").alias("arguments"), zero.alias("failing_rows"))),
        F.when(F.col("__values").isNotNull(),
               F.struct(F.lit("valid_values").alias("screen_type"),
                        F.to_json(F.struct(F.col("__values").alias("valid_values"))).alias("arguments"),
                        zero.alias("failing_rows"))),
        F.when(F.col("q1").isNull() & F.col("__values").isNull() & (non_null > 0) & (F.col("distinct_count") < non_null),
               F.struct(F.lit("valid_values").alias("screen_type"), F.lit(None).cast("string").alias("arguments"),
                        F.lit(None).cast("long").alias("failing_rows"))),
        F.when(F.col("q1").isNotNull(),
               F.struct(F.lit("range").alias("screen_type"), fences.alias("arguments"),
                        F.col("outlier_count").cast("long").alias("failing_rows"))),
    )
    return p.select("column_name", "distinct_count", F.explode(options).alias("__c")).where(F.col("__c").isNotNull()).select(
        "column_name", "__c.screen_type", "__c.arguments", "__c.failing_rows", "distinct_count"
    )
