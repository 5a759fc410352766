"""Slowly changing dimension rules on small hand-made batches."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kiln.operators import scd as D

SPEC = D.ScdSpec("customer", "id", type_0=("created_at",), type_1=("updated_at",), type_2=("first_name", "is_anonymous"))
BATCH = "id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, first_name string, is_anonymous boolean"


def _rows(df):
    return sorted(tuple(r) for r in df.select(*SPEC.columns).collect())


def _batch(spark, rows):
    return spark.createDataFrame(rows, BATCH)


def test_spec_refuses_a_column_in_two_lists():
    with pytest.raises(ValueError):
        D.ScdSpec("x", "id", type_1=("a",), type_2=("a",))


def test_initial_load_keys_follow_ids(spark):
    t = datetime(2020, 1, 1)
    dim = D.scd_initial_load(_batch(spark, [(30, t, t, "A", False), (10, t, t, "B", True)]), SPEC, date(2024, 1, 1))
    got = {r["id"]: (r["customer_key"], r["effective_date_key"], r["expiration_date_key"], r["current_row_indicator"])
           for r in dim.collect()}
    assert got == {10: (100000, 20240101, 99991231, True), 30: (100001, 20240101, 99991231, True)}


def test_merge_rules(spark):
    t0, t1, t2 = datetime(2020, 1, 1), datetime(2021, 1, 1), datetime(2022, 1, 1)
    first = _batch(spark, [(1, t0, t0, "Ann", False), (2, t0, t0, None, False), (3, None, t0, "Cy", True), (4, t0, t0, "Di", False)])
    dim = D.scd_initial_load(first, SPEC, date(2024, 1, 1))
    second = _batch(spark, [
        (1, t1, t1, "Ann", False),   # type 0 changed only: nothing new; type 1 overwritten
        (2, t1, None, "Bo", False),  # null -> text is a change; null type 1 does not overwrite
        (3, t2, t2, "Cyd", True),    # change; type 0 was null, so the new version takes the batch's
        (5, t1, t1, "Ed", None),     # a new record
    ])
    out = D.scd_merge(dim, second, SPEC, date(2024, 3, 1)).collect()
    by = {(r["id"], r["effective_date_key"]): r for r in out}
    assert len(out) == 7
    assert by[(1, 20240101)]["current_row_indicator"] and by[(1, 20240101)]["updated_at"] == t1
    assert by[(1, 20240101)]["created_at"] == t0
    assert by[(2, 20240101)]["expiration_date_key"] == 20240229 and not by[(2, 20240101)]["current_row_indicator"]
    assert by[(2, 20240301)]["first_name"] == "Bo" and by[(2, 20240301)]["updated_at"] == t0
    assert by[(2, 20240301)]["created_at"] == t0
    assert by[(3, 20240301)]["created_at"] == t2 and by[(3, 20240101)]["created_at"] is None
    assert by[(3, 20240101)]["updated_at"] == t2
    assert by[(4, 20240101)]["current_row_indicator"]
    assert by[(5, 20240301)]["current_row_indicator"]
    keys = [r["customer_key"] for r in out]
    assert len(set(keys)) == len(keys)
    assert by[(2, 20240301)]["customer_key"] > 100003


def test_replaying_a_batch_changes_nothing(spark):
    t = datetime(2020, 1, 1)
    dim = D.scd_initial_load(_batch(spark, [(1, t, t, "A", False)]), SPEC, date(2024, 1, 1))
    second = _batch(spark, [(1, t, t, "B", False)])
    once = D.scd_merge(dim, second, SPEC, date(2024, 2, 1)).cache()
    twice = D.scd_merge(once, second, SPEC, date(2024, 2, 1))
    assert _rows(once) == _rows(twice)


def test_earlier_batch_is_refused(spark):
    t = datetime(2020, 1, 1)
    dim = D.scd_initial_load(_batch(spark, [(1, t, t, "A", False)]), SPEC, date(2024, 5, 1))
    with pytest.raises(ValueError):
        D.scd_merge(dim, _batch(spark, [(1, t, t, "B", False)]), SPEC, date(2024, 4, 1))


def test_same_day_change_updates_in_place(spark):
    t = datetime(2020, 1, 1)
    dim = D.scd_initial_load(_batch(spark, [(1, t, t, "A", False)]), SPEC, date(2024, 1, 1))
    dim = D.scd_merge(dim, _batch(spark, [(1, t, t, "B", False)]), SPEC, date(2024, 2, 1)).cache()
    again = D.scd_merge(dim, _batch(spark, [(1, t, t, "C", False)]), SPEC, date(2024, 2, 1)).collect()
    assert sorted((r["effective_date_key"], r["expiration_date_key"], r["first_name"]) for r in again) == [
        (20240101, 20240131, "A"), (20240201, 99991231, "C"),
    ]


def _random_batches(seed: int, ids: int, loads: int):
    rnd = random.Random(seed)
    names = ["Ann", "Bo", None, "ann", "Ann "]
    out = []
    for n in range(loads):
        for i in range(ids):
            if rnd.random() < 0.6:
                ts = None if rnd.random() < 0.2 else datetime(2020, 1, 1) + timedelta(days=rnd.randrange(50))
                out.append((n, i, ts, None if rnd.random() < 0.3 else ts, rnd.choice(names), rnd.choice([True, False, None])))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_one_pass_equals_loads_one_by_one(spark, seed):
    rows = _random_batches(seed, ids=25, loads=6)
    start = date(2023, 1, 1)
    schema = "load_seq bigint, id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, first_name string, is_anonymous boolean"
    batches = spark.createDataFrame(rows, schema).withColumn(
        "as_of", F.expr("date_add(DATE'2023-01-01', CAST(load_seq AS INT))")
    )
    one_pass = D.scd_apply(None, batches, SPEC)
    dim = None
    for n in range(6):
        b = [(i, c, u, f, a) for (ld, i, c, u, f, a) in rows if ld == n]
        if not b:
            continue
        merged = D.scd_merge(dim, _batch(spark, b), SPEC, start + timedelta(days=n))
        # Materialise each load, as a stored snapshot would be.
        dim = spark.createDataFrame(merged.collect(), merged.schema)
    assert _rows(one_pass) == _rows(dim)
    # Each record has exactly one current version and versions do not overlap.
    by_id: dict[int, list] = {}
    for r in one_pass.collect():
        by_id.setdefault(r["id"], []).append(r)
    for versions in by_id.values():
        assert sum(v["current_row_indicator"] for v in versions) == 1
        spans = sorted((v["effective_date_key"], v["expiration_date_key"]) for v in versions)
        for (a0, a1), (b0, _) in zip(spans, spans[1:]):
            assert a1 < b0


def test_a_batch_with_two_rows_for_one_id_is_refused(spark):
    t = datetime(2020, 1, 1)
    batch = _batch(spark, [(1, t, t, "A", False), (2, t, t, "B", False), (1, t, t, "C", False)])
    with pytest.raises(Exception, match="more than one row of customer 1"):
        D.scd_merge(None, batch, SPEC, date(2024, 1, 1)).collect()
