"""Operator edge cases on small made-up rows."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from kiln.functions import screens as S
from kiln.functions.ranking import global_running_sum
from kiln.operators import audit as A
from kiln.operators import staging as Q
from kiln.operators.events import HaltedLoad, raise_on_halt
from kiln.operators.keys import issue_keys, keep_or_issue
from kiln.operators.screening import screen_events
from kiln.sources.entities import Source

SRC = Source("THINGS", "things", "cdc")


def _events(spark, rows, schema, screens, full=None):
    df = spark.createDataFrame(rows, schema).withColumn("audit_key", F.lit(1).cast("long"))
    return sorted((r["record_identifier"], r["screen_name"]) for r in screen_events(df, screens, SRC, full=full).collect())


def test_valid_values_with_nulls_still_checks_others(spark):
    got = _events(spark, [(1, None), (2, "x"), (3, "a")], "id bigint, v string", [S.valid_values("v", ["a", None])])
    assert got == [("2", "RAW_ERP_THINGS_V_VALID_VALUES")]


def test_static_value_zero_is_a_value(spark):
    rows = [(1, date(2024, 1, 2), 0), (2, date(2024, 1, 2), 1), (3, date(2024, 1, 2), None), (4, date(2023, 1, 1), 1)]
    got = _events(spark, rows, "id bigint, d date, v int", [S.static_value_after("v", "d", date(2024, 1, 1), 0)])
    assert [r for r, _ in got] == ["2", "3"]


def test_valid_name_is_anchored(spark):
    # Made-up names, including accented letters, a digit and a trailing newline.
    rows = [(1, ""), (2, "O'Neil"), (3, "Zoë"), (4, "A1"), (5, "Jean-Luc"), (6, "Ann\n"), (7, "Mary Lou")]
    got = _events(spark, rows, "id bigint, n string", [S.valid_name("n")])
    assert [r for r, _ in got] == ["3", "4"]


def test_custom_rule_stays_in_window(spark):
    df = spark.createDataFrame([(1, 5, True), (2, 50, False)], "id bigint, cdc bigint, b boolean")
    window = A.cdc_slice(df, "cdc", 1, 10, 9)
    ev = screen_events(window, [S.custom("b", "or_rule", "b OR id = 2")], SRC).collect()
    assert [r["record_identifier"] for r in ev] == ["1"]


def test_null_id_is_logged_as_audit_level(spark):
    got = _events(spark, [(None, None), (5, None)], "id bigint, v string", [S.not_null("v")])
    assert got == [("5", "RAW_ERP_THINGS_V_NULL"), ("Not Applicable", "RAW_ERP_THINGS_V_NULL")]


def test_unique_reads_the_whole_table(spark):
    full = spark.createDataFrame([(1, 1, "a"), (2, 99, "a"), (3, 2, "b")], "id bigint, cdc bigint, v string")
    window = A.cdc_slice(full, "cdc", 1, 10, 1)
    ev = screen_events(window, [S.unique("v")], SRC, full=full).collect()
    assert [r["record_identifier"] for r in ev] == ["1"]


def test_duplicate_events_collapse(spark):
    rows = [(1, None), (1, None), (2, None)]
    got = _events(spark, rows, "id bigint, v string", [S.not_null("v"), S.not_null("v")])
    assert got == [("1", "RAW_ERP_THINGS_V_NULL"), ("2", "RAW_ERP_THINGS_V_NULL")]


def test_unknown_action_is_refused():
    with pytest.raises(ValueError):
        S.not_null("v", action="Warn")


def test_worst_action_wins(spark):
    events = spark.createDataFrame(
        [(1, "1", "Flag"), (1, "1", "Reject"), (1, "2", "Flag"), (1, "2", "Flag"), (1, "3", "Ignore"), (1, "x", "Halt")],
        "audit_key bigint, record_identifier string, error_event_action string",
    )
    rows = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, 3), (1, 4)], "audit_key bigint, id bigint")
    scored = sorted((r["id"], r["row_quality_score"]) for r in Q.score_rows(rows, events).collect())
    assert scored == [(1, "Reject"), (2, "Flag"), (2, "Flag"), (3, "Ignore"), (4, "Passed")]
    kept = Q.reject(Q.score_rows(rows, events))
    assert sorted(r["id"] for r in kept.collect()) == [2, 2, 3, 4]


def test_supersede_keeps_newest_and_null_ids(spark):
    rows = spark.createDataFrame(
        [(1, 10, 5, "old"), (1, 11, 1, "new"), (1, 11, 1, "new"), (None, 1, 1, "loose"), (2, 10, 7, "only")],
        "id bigint, audit_key bigint, cdc bigint, v string",
    )
    out = sorted((r["id"] or 0, r["v"]) for r in Q.supersede(rows, "id", ["audit_key", "cdc"]).collect())
    assert out == [(0, "loose"), (1, "new"), (2, "only")]


def test_halt_gate_stops_the_load(spark):
    events = spark.createDataFrame([(7, "Halt"), (8, "Flag")], "audit_key bigint, error_event_action string")
    keys = spark.createDataFrame([(7,), (8,)], "audit_key bigint")
    with pytest.raises(HaltedLoad) as err:
        raise_on_halt(events, keys)
    assert err.value.audit_keys == [7]
    raise_on_halt(events, keys.where("audit_key = 8"))


def test_tag_windows_matches_brute_force(spark):
    rnd = random.Random(4)
    bounds, lo = [], 0
    for k in range(40):
        width = rnd.randrange(1, 5000)
        if rnd.random() < 0.8:
            bounds.append((1000 + k, str(lo), str(lo + width)))
        lo += width + 1
    audits = spark.createDataFrame(bounds, "audit_key bigint, lowest_cdc string, highest_cdc string")
    values = [rnd.randrange(-100, lo + 100) for _ in range(3000)] + [None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, cdc bigint")
    got = sorted((r["id"], r["audit_key"]) for r in A.tag_windows(rows, "cdc", audits).collect())
    want = sorted(
        (i, k) for i, v in enumerate(values) if v is not None for k, a, b in bounds if int(a) <= v <= int(b)
    )
    assert got == want


def test_running_sum_equals_row_number(spark):
    rnd = random.Random(9)
    rows = [(rnd.randrange(10**9), rnd.choice("ab")) for _ in range(5000)]
    df = spark.createDataFrame(list({r[0]: r for r in rows}.values()), "k bigint, g string").repartition(7)
    got = {r["k"]: r["rn"] for r in global_running_sum(df, ["k"], "rn", group_cols=["g"], ranges=5).collect()}
    for g in "ab":
        ks = sorted(k for k, gg in {r[0]: r[1] for r in rows}.items() if gg == g)
        assert [got[k] for k in ks] == list(range(1, len(ks) + 1))


def test_keys_kept_and_issued(spark):
    rows = spark.createDataFrame([(5,), (3,), (9,), (1,)], "id bigint")
    keyed = issue_keys(spark.createDataFrame([(3,), (5,)], "id bigint"), ["id"], "k")
    out = {r["id"]: r["k"] for r in keep_or_issue(rows, keyed, "id", "k").collect()}
    assert out == {3: 100000, 5: 100001, 1: 100002, 9: 100003}


def test_window_of_one_audit_pushes_the_range_to_the_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(1000).selectExpr("id", "id AS cdc").write.parquet(path)
    plan = A.cdc_slice(spark.read.parquet(path), "cdc", 10, 20, 1)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(cdc,10)" in plan and "LessThanOrEqual(cdc,20)" in plan


def test_aggregate_screen_from_sql_text(spark):
    full = spark.createDataFrame([(1, 1, 2020, 30), (2, 2, 2020, 25), (3, 3, 2021, 50)], "id bigint, cdc bigint, fiscal_year int, hol_ind int")
    full.createOrReplaceTempView("calendar_rows_for_test")
    sql = ("fiscal_year IN (SELECT fiscal_year FROM calendar_rows_for_test GROUP BY fiscal_year "
           "HAVING sum(hol_ind) <> 55)")
    window = A.cdc_slice(full, "cdc", 3, 3, 4)
    ev = screen_events(window, [S.custom_aggregate("hol_ind", "holiday_sum", sql)], SRC, full=full).collect()
    assert [(r["audit_key"], r["error_subject"], r["record_identifier"]) for r in ev] == [(4, "HOL_IND - aggregate", "Not Applicable")]
    window_ok = A.cdc_slice(full, "cdc", 1, 2, 5)
    assert screen_events(window_ok, [S.custom_aggregate("hol_ind", "holiday_sum", sql)], SRC, full=full).count() == 0


def test_salted_join_equals_plain_join_on_a_hot_key(spark):
    from kiln.functions.skew import hot_keys, salted_join

    # Made-up orders: user 7 holds a third of them; users have dated versions.
    orders = spark.createDataFrame(
        [(i, 7 if i % 3 == 0 else i % 50, 20240100 + i % 28) for i in range(3000)], "id bigint, user_id bigint, day int"
    )
    versions = spark.createDataFrame(
        [(u, 1000 + u * 2 + v, 20240101 + v * 14, 20240114 + v * 14) for u in range(50) for v in range(2)],
        "cid bigint, customer_key bigint, eff int, exp int",
    )
    assert [r[0] for r in hot_keys(orders, "user_id", hot_share=0.2, min_rows=10).collect()] == [7]
    within = (F.col("day") >= F.col("eff")) & (F.col("day") <= F.col("exp"))
    salted = salted_join(orders, versions, "user_id", "cid", condition=within, how="left", salts=8,
                         row_hash=["id"], hot_share=0.2, min_rows=10, broadcast_rows=0)
    plain = orders.join(versions, (orders["user_id"] == versions["cid"]) & within, "left")
    cols = ["id", "user_id", "day", "customer_key"]
    assert sorted(map(tuple, salted.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))
    assert salted.count() == 3000


def test_read_entity_refuses_a_changed_schema(spark, tmp_path):
    from kiln.sources.schemas import ERP_ORDERS
    from kiln.sources.tables import SchemaMismatch, read_entity

    good = str(tmp_path / "good")
    spark.createDataFrame([], ERP_ORDERS).withColumn("extra", F.lit(1)).write.parquet(good)
    assert read_entity(spark, good, ERP_ORDERS).columns == ERP_ORDERS.fieldNames()
    retyped = str(tmp_path / "retyped")
    spark.createDataFrame([], ERP_ORDERS).withColumn("quantity", F.col("quantity").cast("string")).write.parquet(retyped)
    with pytest.raises(SchemaMismatch, match="quantity"):
        read_entity(spark, retyped, ERP_ORDERS)
    missing = str(tmp_path / "missing")
    spark.createDataFrame([], ERP_ORDERS).drop("status").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="status"):
        read_entity(spark, missing, ERP_ORDERS)


@pytest.mark.parametrize("kind", ["timestamp_ntz", "date", "string"])
def test_tag_windows_on_other_cdc_types(spark, kind):
    from datetime import datetime, timedelta

    rnd = random.Random(11)
    base = datetime(2024, 1, 1)
    values = [base + timedelta(microseconds=rnd.randrange(10**12)) for _ in range(2000)]
    cuts = sorted(rnd.sample(values, 20))
    if kind == "date":
        values = [v.date() for v in values]
        cuts = sorted({v.date() for v in cuts})
    if kind == "string":
        values = [v.isoformat() for v in values]
        cuts = sorted(v.isoformat() for v in cuts)
    bounds = [(500 + i, str(a), str(b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if i % 2 == 0]
    audits = spark.createDataFrame(bounds, "audit_key bigint, lowest_cdc string, highest_cdc string")
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id bigint, cdc {kind if kind != 'string' else 'string'}")
    got = sorted((r["id"], r["audit_key"]) for r in A.tag_windows(rows, "cdc", audits).collect())
    parse = {"timestamp_ntz": datetime.fromisoformat, "date": date.fromisoformat, "string": str}[kind]
    want = sorted((i, k) for i, v in enumerate(values) for k, a, b in bounds if parse(a) <= v <= parse(b))
    assert got == want and len(want) > 0
