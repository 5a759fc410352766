"""Sketches and samples against exact answers and their stated error bounds."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from kiln.operators import profile as P
from kiln.plans import profiling
from tests.conftest import duck, scale_dir


def test_approx_profile_within_bounds(spark):
    folder = scale_dir("sf0.01")
    exact = {r["column_name"]: r for r in profiling.profile_columns(spark, folder).collect()}
    approx = {r["column_name"]: r for r in profiling.profile_columns_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    con = duck(folder)
    for c, e in exact.items():
        a = approx[c]
        for k in ("row_count", "null_count", "min_value", "max_value", "zero_count"):
            assert a[k] == e[k], (c, k)
        for k in ("mean", "stddev"):
            assert (a[k] is None and e[k] is None) or math.isclose(a[k], e[k], rel_tol=1e-9, abs_tol=1e-9), (c, k)
        assert abs(a["distinct_count"] - e["distinct_count"]) <= 0.05 * e["distinct_count"], c
        if e["q1"] is None:
            assert a["q1"] is None
            continue
        values = sorted(v for (v,) in con.execute(f"SELECT CAST({c} AS DOUBLE) FROM erp_orders WHERE {c} IS NOT NULL").fetchall())
        n = len(values)
        for k, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            target = p * (n - 1)
            lo, hi = values.index(a[k]), n - 1 - values[::-1].index(a[k])
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (c, k)


def test_heavy_hitters_match_exact_shares(spark):
    folder = scale_dir("sf0.01")
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM erp_orders").fetchone()[0]
    got = {(r["column_name"], r["value"]): r["row_count"] for r in profiling.profile_frequencies_approx(spark, folder).collect()}
    for col in ("user_id", "product_id"):
        exact = dict(con.execute(f"SELECT {col}, count(*) FROM erp_orders WHERE {col} IS NOT NULL GROUP BY 1").fetchall())
        for value, count in exact.items():
            share = count / n
            if share >= 0.01:
                assert (col, value) in got, (col, value)
            if share < 0.005:
                assert (col, value) not in got
            if (col, value) in got:
                assert abs(got[(col, value)] - count) <= 0.001 * n
    assert all(v is not None for _, v in got)


def test_heavy_hitters_on_a_hot_key(spark):
    # Made-up rows: one key holds a third of the table, the rest are spread thin.
    rows = [(1,)] * 3000 + [(i,) for i in range(2, 6002)]
    df = spark.createDataFrame(rows, "k bigint").repartition(8)
    hits = {(r["value"], r["row_count"]) for r in P.heavy_hitters(df, ["k"]).collect()}
    assert hits == {("1", 3000)}


def test_frequent_values_hold_few_counts():
    # Made-up stream: one value in every tenth row, all others once.
    counter, rows = P.FrequentValues(room=50), 0
    for start in range(0, 20_000, 100):
        counter.add(pd.Series(["hot" if i % 10 == 0 else str(i) for i in range(start, start + 100)]))
        rows += 100
        assert sum(map(len, counter.parts)) <= 3 * counter.room
    counts = counter.above(0.05 * rows)
    assert list(counts.index) == ["hot"]
    assert 2000 - rows / counter.room <= counts["hot"] <= 2000


def test_value_counts_keep_columns_apart(spark):
    # No task holds the distinct values of several columns.
    df = spark.range(1000).select("id", F.col("id").cast("string").alias("text"), (F.col("id") % 3).alias("few"))
    counts = P.value_counts(df, df.columns, ["id"])
    mixed = counts.groupBy(F.spark_partition_id().alias("task")).agg(F.countDistinct("column_name").alias("columns"))
    assert mixed.where("columns > 1").count() == 0
    assert {tuple(r) for r in counts.where("column_name = 'few'").collect()} == {
        ("few", "0", None, 334), ("few", "1", None, 333), ("few", "2", None, 333)
    }


def test_bernoulli_sample_rate_and_repeatability(spark):
    folder = scale_dir("sf0.01")
    orders = profiling.orders(spark, folder)
    n = orders.count()
    p = P.bernoulli_rate(n)
    a = profiling.sample_bernoulli(spark, folder, seed=7)
    k = a.count()
    assert abs(k - n * p) <= 5 * math.sqrt(n * p * (1 - p))
    # Another split of the same files keeps the same rows.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        b = profiling.sample_bernoulli(spark, folder, seed=7)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # So do other files, in another order, and repeated rows are drawn one by one.
    moved = orders.repartition(3, "quantity").sortWithinPartitions("status")
    assert sorted(map(str, P.sample_bernoulli(moved, 7).collect())) == sorted(map(str, a.collect()))
    same = spark.range(20_000).select(F.lit("x").alias("v"))
    assert abs(P.sample_bernoulli(same, 1, 0.1).count() - 2000) < 5 * math.sqrt(1800)
    everything = set(map(tuple, orders.collect()))
    assert all(tuple(r) in everything for r in a.collect())


def test_bernoulli_rates_by_size():
    assert P.bernoulli_rate(1000) == 1.0
    assert P.bernoulli_rate(1001) == 0.1
    assert P.bernoulli_rate(100000) == 0.1
    assert P.bernoulli_rate(100001) == 0.01


def test_capped_sample(spark):
    folder = scale_dir("sf0.01")
    orders = profiling.orders(spark, folder)
    n = orders.count()
    a = profiling.sample_capped(spark, folder, seed=3)
    m = a.count()
    assert abs(m - 0.9 * n) <= 5 * math.sqrt(0.09 * n) or m == 100000
    b = profiling.sample_capped(spark, folder, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    capped = P.sample_capped(orders, seed=3, cap=100)
    assert capped.count() == 100
    # Brute force: the 100 smallest hashes among the rows kept at 90%.
    hashed = orders.withColumn("__u", P._uniform(3, P.row_identity(orders)))
    brute = hashed.where(F.col("__u") < 0.9).orderBy("__u").limit(100).drop("__u")
    assert sorted(map(tuple, capped.collect())) == sorted(map(tuple, brute.collect()))


def test_exact_quartiles_interpolate(spark):
    # Values 1..10 with one repeated: positions p*(n-1) between order statistics.
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "x double")
    prof = {r["column_name"]: r for r in P.profile_columns(df).collect()}["x"]
    assert prof["q1"] == 2.5 and prof["median"] == 5.0 and prof["q3"] == 7.5
    assert prof["distinct_count"] == 10 and prof["outlier_count"] == 0


def test_screen_candidates_round_trip(spark):
    """Each suggested screen, run on the table, fails exactly the rows it reports."""
    import json

    from kiln.functions import screens as S
    from kiln.operators.screening import screen_events
    from kiln.sources.entities import ORDERS

    folder = scale_dir("sf0.01")
    orders = profiling.orders(spark, folder)
    cands = profiling.screen_candidates(spark, folder).collect()
    kinds = {(r["column_name"], r["screen_type"]) for r in cands}
    assert ("id", "not_null") in kinds and ("channel", "valid_values") in kinds and ("quantity", "range") in kinds
    window = orders.withColumn("audit_key", F.lit(1).cast("long"))
    assert any(r["arguments"] is None and r["distinct_count"] > 20 for r in cands)
    for r in cands:
        if r["arguments"] is None:
            continue
        args = json.loads(r["arguments"])
        c = r["column_name"]
        if r["screen_type"] == "not_null":
            screen = S.not_null(c)
        elif r["screen_type"] == "unique":
            screen = S.unique(c)
        elif r["screen_type"] == "valid_values":
            screen = S.valid_values(c, args["valid_values"], value_type="string")
        else:
            screen = S.range_(c, args["range_start"], args["range_end"], cast_as="double")
        failing = window.where(screen.predicate()).count() if screen.predicate else screen_events(window, [screen], ORDERS, full=orders).count()
        assert failing == r["failing_rows"], (c, r["screen_type"])


def test_quartiles_same_on_both_ranking_paths(spark, monkeypatch):
    folder = scale_dir("sf0.001")
    orders = profiling.orders(spark, folder)
    windowed = sorted(map(tuple, P.profile_columns(orders, profiling.ORDER_NUMERIC).collect()))
    monkeypatch.setattr(P, "WINDOW_ROWS", 0)
    ranged = sorted(map(tuple, P.profile_columns(orders, profiling.ORDER_NUMERIC).collect()))
    assert windowed == ranged
