"""Order repairs, marts, constraints and catalogue reads."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from kiln.operators import audit as A
from kiln.plans import calendar, customers, marts, repairs, staging
from kiln.plans.common import ErpFolder
from kiln.sources.entities import ORDERS
from kiln.sources.schemas import AUDIT, ERROR_EVENT
from kiln.sources.tables import UnknownEntity, read_catalog
from kiln.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import duck, scale_dir

CASES = {
    "orders_late_repair": (repairs.orders_late_repair, repairs.ORDERS_LATE_REPAIR_SQL),
    "orders_history_rescreen": (repairs.orders_history_rescreen, repairs.ORDERS_HISTORY_RESCREEN_SQL),
    "suspense_reprocess": (repairs.suspense_reprocess, repairs.suspense_reprocess_sql(staging.STAGE_SUSPENSE_SQL)),
    "quality_scorecard": (marts.quality_scorecard, marts.QUALITY_SCORECARD_SQL),
    "mart_sales_by_fiscal_period": (
        marts.mart_sales_by_fiscal_period,
        marts.mart_sales_sql(staging.STAGE_ORDERS_QUALITY_SQL, staging.STAGE_FISCAL_CALENDAR_QUALITY_SQL),
    ),
    "dim_date_constraints": (
        calendar.dim_date_constraints, calendar.dim_date_constraints_sql(staging.STAGE_FISCAL_CALENDAR_QUALITY_SQL)
    ),
    "dim_customer_catch_up": (
        customers.dim_customer_catch_up, customers.dim_customer_catch_up_sql(staging.STAGE_USERS_QUALITY_SQL)
    ),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    folder, got = scale_dir(scale), job(spark, scale_dir(scale))
    order = [c for c in got.columns if c != "customer_key"]
    got = got.select(*order)
    assert_same_rows(got, duck(folder), f"SELECT {', '.join(order)} FROM ({sql})")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_late_rows_are_repaired_once(spark):
    folder = scale_dir("sf0.001")
    wh, erp = Warehouse.fresh(spark, "test-repair", seed_dir=folder), ErpFolder(spark, folder)
    before = A.high_water(wh.read_snapshot("audit_ledger", AUDIT)).collect()
    key = repairs.repair_late_orders(spark, wh, erp)
    assert key is not None
    ledger = wh.read_snapshot("audit_ledger", AUDIT)
    assert ledger.where(F.col("audit_key") == key).first()["audit_status"] == "Completed"
    marks = {tuple(r)[:-1] for r in A.high_water(ledger).collect()}
    assert marks == {tuple(r)[:-1] for r in before}
    staged, events = _rows(wh.read_parts("staging_erp_orders")), wh.read_partitions("error_event_log", ERROR_EVENT).count()
    assert repairs.repair_late_orders(spark, wh, erp) is None
    assert _rows(wh.read_parts("staging_erp_orders")) == staged
    assert wh.read_partitions("error_event_log", ERROR_EVENT).count() == events


def test_stopped_repair_goes_on_under_its_audit(spark, monkeypatch):
    folder = scale_dir("sf0.001")
    wh, erp = Warehouse.fresh(spark, "test-repair-stop", seed_dir=folder), ErpFolder(spark, folder)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(wh, "append_part", stop)
        with pytest.raises(RuntimeError):
            repairs.repair_late_orders(spark, wh, erp)
    events = wh.read_partitions("error_event_log", ERROR_EVENT).count()
    key = repairs.repair_late_orders(spark, wh, erp)
    assert wh.read_snapshot("audit_ledger", AUDIT).where(F.col("highest_cdc").isNull()).count() == 1
    assert wh.read_partitions("error_event_log", ERROR_EVENT).count() == events
    whole = repairs.orders_late_repair(spark, folder)
    assert _rows(wh.read_parts("staging_erp_orders").where(F.col("audit_key") == key).drop("audit_quality_score")) == _rows(whole)


def test_history_rescreened_twice_is_the_same(spark):
    folder = scale_dir("sf0.001")
    wh, erp = Warehouse.fresh(spark, "test-rescreen", seed_dir=folder), ErpFolder(spark, folder)
    first = _rows(repairs.rescreen_orders(spark, wh, erp))
    events = wh.read_partitions("error_event_log", ERROR_EVENT)
    count = events.count()
    assert erp.events().join(events, erp.events().columns, "left_anti").count() == 0
    assert _rows(repairs.rescreen_orders(spark, wh, erp)) == first
    assert wh.read_partitions("error_event_log", ERROR_EVENT).count() == count


def test_suspended_orders_are_released_once(spark):
    folder = scale_dir("sf0.001")
    wh, erp = Warehouse.fresh(spark, "test-suspense"), ErpFolder(spark, folder)
    wh.write_snapshot("suspense_erp_orders", staging.suspended_orders(erp))
    released = repairs.reprocess_suspense(spark, wh, erp).where("released").count()
    assert released > 0
    assert wh.read_parts("staging_erp_orders").count() == released
    assert repairs.reprocess_suspense(spark, wh, erp).where("released").count() == 0
    assert wh.read_parts("staging_erp_orders").count() == released
    assert wh.read_snapshot("suspense_erp_orders").where("released").count() == released


def test_staging_writes_only_the_new_audits(spark):
    folder = scale_dir("sf0.001")
    erp = ErpFolder(spark, folder)
    ledger, events = erp.ledger(), erp.events()
    wh = Warehouse.fresh(spark, "test-parts")
    newest = A.audits_of(ledger, ORDERS.entity_key, [A.COMPLETED]).agg(F.max("audit_key")).first()[0]
    staging.stage_completed(spark, wh, erp, ORDERS, ledger.where(F.col("audit_key") < newest), events)
    staged = staging.stage_completed(spark, wh, erp, ORDERS, ledger, events)
    part = spark.read.parquet(wh.path("staging_erp_orders/parts/v=000002"))
    assert {r[0] for r in part.select("audit_key").distinct().collect()} <= {newest}
    assert_same_rows(staged, duck(folder), staging.STAGE_ORDERS_QUALITY_SQL)
    wh.replace_parts("staging_erp_orders", staged)
    assert wh.part_count("staging_erp_orders") == 1
    assert_same_rows(staging.staged_rows(wh, ORDERS), duck(folder), staging.STAGE_ORDERS_QUALITY_SQL)


def test_catalogue_reads_tables_and_views_by_name(spark):
    spark.range(3).createOrReplaceTempView("Numbers_View")
    assert read_catalog(spark, "NUMBERS_VIEW").count() == 3
    with pytest.raises(UnknownEntity, match="no_such_entity"):
        read_catalog(spark, "no_such_entity")


def test_date_dimension_is_described(spark):
    dim = calendar.dim_date_build(spark, scale_dir("sf0.001"))
    described = [json.loads(f.metadata["comment"]) for f in dim.schema.fields]
    assert len(described) == 24 and all(d["scd_type"] == 1 and d["definition"] for d in described)
    assert json.loads(dim.schema.fields[0].metadata["kiln.table"])["grain"] == "One row per day"
