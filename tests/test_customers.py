"""Customer history replay and the order fact."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiln.functions.columns import NO_DATE_KEY, date_key
from kiln.operators.scd import CUSTOMER
from kiln.plans import customers as C
from kiln.plans.common import ErpFolder
from kiln.plans.staging import stage_orders_quality
from kiln.sources.warehouse import Warehouse
from tests.conftest import scale_dir


def test_replay_resumes_at_the_next_unapplied_audit(spark):
    folder = scale_dir("sf0.001")
    erp = ErpFolder(spark, folder)
    ledger, events = erp.ledger(), erp.events()
    users = ledger.where((F.col("entity_key") == "DW_USERS_VIEW") & (F.col("audit_status") == "Completed"))
    cut = users.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY audit_key)")).first()[0]
    # A replay that stopped half way: only the older half of the audits had completed.
    partial = ledger.where(~((F.col("entity_key") == "DW_USERS_VIEW") & (F.col("audit_key") > cut)))
    wh = Warehouse.fresh(spark, "test-replay-resume")
    C.replay_history(spark, wh, erp, partial, events)
    resumed = C.replay_history(spark, wh, erp, ledger, events)
    at_once = C.dim_customer_history_replay(spark, folder)
    cols = [c for c in CUSTOMER.columns if c != CUSTOMER.key]
    assert sorted(map(tuple, resumed.select(*cols).collect())) == sorted(map(tuple, at_once.select(*cols).collect()))
    applied = C.applied_audits(wh).count()
    assert applied == users.count()
    again = C.replay_history(spark, wh, erp, ledger, events)
    assert again.count() == resumed.count()


def test_version_validity_and_as_of(spark):
    folder = scale_dir("sf0.001")
    dim = C.dim_customer_history_replay(spark, folder).cache()
    current = dim.where("current_row_indicator").groupBy("id").count()
    assert current.where("count <> 1").count() == 0
    assert dim.select("id").distinct().count() == current.count()
    bad = dim.alias("a").join(dim.alias("b"), (F.col("a.id") == F.col("b.id")) & (F.col("a.customer_key") != F.col("b.customer_key")) &
                              (F.col("a.effective_date_key") <= F.col("b.expiration_date_key")) &
                              (F.col("b.effective_date_key") <= F.col("a.expiration_date_key")))
    assert bad.count() == 0
    on_day = C.dim_customer_as_of(spark, folder)
    ids = [r[0] for r in on_day.select("id").collect()]
    assert len(ids) == len(set(ids))


def test_fact_keys_match_a_plain_join(spark):
    folder = scale_dir("sf0.001")
    fact = C.orders_fact_load(spark, folder)
    orders = stage_orders_quality(spark, folder)
    dim = C.dim_customer_history_replay(spark, folder)
    od = date_key("ordered_at")
    plain = orders.alias("o").join(
        dim.alias("d"),
        (F.col("o.user_id") == F.col("d.id")) & (od >= F.col("d.effective_date_key")) & (od <= F.col("d.expiration_date_key")),
        "left",
    ).select(
        F.col("o.id"), F.col("d.customer_key"), od.alias("order_date_key"),
        F.coalesce(date_key("o.shipped_at"), F.lit(NO_DATE_KEY)).alias("ship_date_key"),
        "o.status", "o.quantity", "o.order_total", "o.row_quality_score",
    )
    assert sorted(map(tuple, fact.collect())) == sorted(map(tuple, plain.collect()))
    assert fact.count() == orders.count()


def test_fact_returned_is_the_table_written(spark):
    # Reading it back spares a second join of all orders to their customers.
    fact = C.orders_fact_load(spark, scale_dir("sf0.001"))
    files = fact.inputFiles()
    assert files and all("/fact_orders/" in f and "/order_date_key=" in f for f in files)


def _values(df):
    return sorted(map(str, df.drop(CUSTOMER.key).collect()))


def test_load_spans_hold_the_dimension_after_every_load(spark):
    folder = scale_dir("sf0.001")
    erp = ErpFolder(spark, folder)
    ledger, events = erp.ledger(), erp.events()
    keys = sorted(r[0] for r in ledger.where("entity_key = 'DW_USERS_VIEW' AND audit_status = 'Completed'").select("audit_key").collect())
    spans = C.dim_customer_history_snapshots(spark, folder).cache()
    for load in (0, len(keys) // 2, len(keys) - 1):
        wh = Warehouse.fresh(spark, "test-spans")
        dim = C.replay_history(spark, wh, erp, ledger.where(F.col("audit_key") <= keys[load]), events)
        assert _values(C.dimension_after(spans, load)) == _values(dim)
    # Neighbouring spans of a version differ.
    state = [c for c in spans.columns if c not in ("first_load", "last_load")]
    next_to = spans.alias("a").join(spans.alias("b"), F.expr("a.customer_key = b.customer_key AND a.last_load + 1 = b.first_load"))
    assert next_to.where(" AND ".join(f"a.{c} <=> b.{c}" for c in state)).count() == 0


def test_late_audit_never_replaces_newer_values(spark):
    folder = scale_dir("sf0.001")
    erp = ErpFolder(spark, folder)
    ledger, events = erp.ledger(), erp.events()
    audits = ledger.where("entity_key = 'DW_USERS_VIEW' AND audit_status = 'Completed'")
    late = audits.agg(F.expr("percentile_disc(0.3) WITHIN GROUP (ORDER BY audit_key)")).first()[0]
    wh = Warehouse.fresh(spark, "test-late-replay")
    before = C.replay_history(spark, wh, erp, ledger.where(F.col("audit_key") != late), events).cache()
    before.count()
    after = C.replay_history(spark, wh, erp, ledger, events)
    assert C.applied_audits(wh).count() == audits.count()
    whole = C.dim_customer_history_replay(spark, folder)
    current = ["id", *CUSTOMER.type_2]
    assert _values(after.where("current_row_indicator").select(*current)) == _values(whole.where("current_row_indicator").select(*current))


def test_stopped_catch_up_ends_in_the_same_dimension(spark, monkeypatch):
    folder = scale_dir("sf0.001")
    erp = ErpFolder(spark, folder)
    whole = C.dim_customer_catch_up(spark, folder)
    fresh = Warehouse.fresh

    def stopping(spark, job, seed_dir=None):
        wh = fresh(spark, job, seed_dir)
        write, stopped = wh.write_snapshot, []

        def stop_once(name, *args, **kwargs):
            # The record is written and the dimension is not.
            if name == "dim_customer" and len(stopped) == 1:
                stopped.append(name)
                raise RuntimeError("stopped")
            if name == "dim_customer":
                stopped.append(name)
            return write(name, *args, **kwargs)
        wh.write_snapshot = stop_once
        kept.append(wh)
        return wh
    kept = []
    monkeypatch.setattr(C.Warehouse, "fresh", stopping)
    try:
        C.dim_customer_catch_up(spark, folder)
        raise AssertionError("the load was not stopped")
    except RuntimeError:
        pass
    as_of = C.date(2026, 3, 2)
    resumed = C.catch_up(spark, kept[0], erp, erp.ledger(), erp.events(), as_of)
    assert _values(resumed) == _values(whole)
    assert _values(C.catch_up(spark, kept[0], erp, erp.ledger(), erp.events(), as_of)) == _values(whole)
