"""Loads that write tables: reruns, retries and streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiln.operators.screening import EVENT_COLUMNS
from kiln.plans import audits, daily_load, screening
from kiln.plans.common import ErpFolder
from kiln.plans.staging import staged_rows
from kiln.sources.entities import ORDERS, USERS
from kiln.sources.schemas import AUDIT, ERROR_EVENT
from kiln.sources.warehouse import Warehouse
from kiln.streaming import users as stream_users
from tests.compare import assert_same_rows
from tests.conftest import duck, scale_dir


def test_second_incremental_open_finds_nothing(spark):
    folder = scale_dir("sf0.001")
    wh = Warehouse.fresh(spark, "test-open", seed_dir=folder)
    erp = ErpFolder(spark, folder)
    params = audits.DEFAULTS
    ledger = wh.read_snapshot("audit_ledger", AUDIT)
    opened = audits.open_incremental_audits(spark, erp, ledger, params)
    assert opened.count() > 0
    wh.write_snapshot("audit_ledger", ledger.unionByName(opened))
    again = audits.open_incremental_audits(spark, erp, wh.read_snapshot("audit_ledger", AUDIT), params)
    assert again.count() == 0


def test_event_log_append_keeps_old_events_and_keys_new_ones(spark):
    folder = scale_dir("sf0.001")
    log = screening.error_event_log_append(spark, folder)
    con = duck(folder)
    sql = f"SELECT {', '.join(EVENT_COLUMNS)} FROM error_event_log UNION ALL ({screening.SCREEN_USERS_SUITE_SQL})"
    assert_same_rows(log.select(*EVENT_COLUMNS), con, sql)
    keys = [r[0] for r in log.select("error_event_key").collect()]
    assert len(keys) == len(set(keys))
    top = con.execute("SELECT max(error_event_key) FROM error_event_log").fetchone()[0]
    assert log.where(F.col("audit_key") == 200000).where(F.col("error_event_key") <= top).count() == 0


def test_daily_load_rerun_opens_nothing_and_keeps_tables(spark):
    folder = scale_dir("sf0.001")
    erp = ErpFolder(spark, folder)
    wh = Warehouse.fresh(spark, "test-daily", seed_dir=folder)
    opened = daily_load.run_daily_load(spark, wh, erp)
    assert {r["entity_key"] for r in opened} >= {"ORDERS", "DW_USERS_VIEW"}
    summary = daily_load.load_summary(spark, wh, erp, opened).collect()
    assert all(r["gross_record_count"] >= r["staged_rows"] for r in summary)
    before = {
        "ledger": sorted(map(tuple, wh.read_snapshot("audit_ledger", AUDIT).collect())),
        "events": wh.read_partitions("error_event_log", ERROR_EVENT).count(),
        "dim": sorted(map(tuple, wh.read_snapshot("dim_customer").collect())),
        "orders": staged_rows(wh, ORDERS).count(),
    }
    assert daily_load.run_daily_load(spark, wh, erp) == []
    after = {
        "ledger": sorted(map(tuple, wh.read_snapshot("audit_ledger", AUDIT).collect())),
        "events": wh.read_partitions("error_event_log", ERROR_EVENT).count(),
        "dim": sorted(map(tuple, wh.read_snapshot("dim_customer").collect())),
        "orders": staged_rows(wh, ORDERS).count(),
    }
    assert before["ledger"] == after["ledger"] and before["events"] == after["events"]
    assert before["orders"] == after["orders"]
    assert len(before["dim"]) == len(after["dim"])
    statuses = {r["audit_status"] for r in wh.read_snapshot("audit_ledger", AUDIT).collect()}
    assert statuses == {"Completed"}


def test_stream_users_load_single_batch(spark):
    folder = scale_dir("sf0.001")
    assert_same_rows(stream_users.stream_users_load(spark, folder), duck(folder), stream_users.STREAM_USERS_LOAD_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_load_summary_matches_sql(spark, scale):
    folder = scale_dir(scale)
    assert_same_rows(daily_load.daily_load_run(spark, folder), duck(folder), daily_load.DAILY_LOAD_RUN_SQL)


def test_closing_twice_adds_no_second_fact_row(spark):
    folder = scale_dir("sf0.001")
    erp = ErpFolder(spark, folder)
    wh = Warehouse.fresh(spark, "test-close", seed_dir=folder)
    first = audits.close_audits(wh, erp, audits.DEFAULTS)
    n = first.count()
    open_before = duck(folder).execute("SELECT count(*) FROM audit_ledger WHERE audit_status = 'In Process'").fetchone()[0]
    assert n == open_before
    second = audits.close_audits(wh, erp, audits.DEFAULTS)
    assert second.count() == n
    keys = [r[0] for r in second.select("audit_key").collect()]
    assert len(keys) == len(set(keys))
    assert wh.read_snapshot("audit_ledger", AUDIT).where(F.col("audit_status") == "In Process").count() == 0


def test_halt_event_stops_the_load_before_staging(spark, monkeypatch):
    from kiln.functions import screens as S
    from kiln.operators.events import HaltedLoad

    folder = scale_dir("sf0.001")
    erp = ErpFolder(spark, folder)
    wh = Warehouse.fresh(spark, "test-halt", seed_dir=folder)
    halting = dict(daily_load.RUN_SCREENS)
    halting["DW_USERS_VIEW"] = lambda p: [S.custom("id", "any_user", "id IS NOT NULL", action="Halt")]
    monkeypatch.setattr(daily_load, "RUN_SCREENS", halting)
    with pytest.raises(HaltedLoad):
        daily_load.run_daily_load(spark, wh, erp)
    assert staged_rows(wh, USERS) is None and not wh.has_snapshot("dim_customer")
    assert wh.has_snapshot("audit_fact")
    # The next call halts again; once released, the audit is staged.
    with pytest.raises(HaltedLoad) as halted:
        daily_load.run_daily_load(spark, wh, erp)
    opened = daily_load.run_daily_load(spark, wh, erp, released=halted.value.audit_keys)
    assert set(halted.value.audit_keys) <= {r["audit_key"] for r in opened}
    old = duck(folder).execute("SELECT DISTINCT audit_key FROM error_event_log WHERE error_event_action = 'Halt'").fetchall()
    staged = staged_rows(wh, ORDERS)
    assert staged.where(F.col("audit_key").isin([r[0] for r in old])).count() == 0


class Stopped(RuntimeError):
    pass


def _load_state(wh):
    events = wh.read_partitions("error_event_log", ERROR_EVENT).select(*EVENT_COLUMNS)
    tables = {"events": events, "ledger": wh.read_snapshot("audit_ledger", AUDIT)}
    for name in ("staging_erp_users", "staging_erp_orders", "dim_customer"):
        table = wh.read_snapshot(name) if name == "dim_customer" else staged_rows(wh, {"staging_erp_users": USERS}.get(name, ORDERS))
        tables[name] = table.drop(*[c for c in table.columns if c.endswith("_key") and c != "audit_key"])
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def test_stopped_load_ends_like_an_unbroken_one(spark, monkeypatch):
    folder = scale_dir("sf0.001")
    erp = ErpFolder(spark, folder)
    whole = Warehouse.fresh(spark, "test-whole", seed_dir=folder)
    daily_load.run_daily_load(spark, whole, erp)
    expected = _load_state(whole)
    users = staged_rows(whole, USERS).where("id IS NOT NULL").select("id").distinct().count()
    assert whole.read_snapshot("dim_customer").select("id").distinct().count() == users
    # One warehouse is stopped again and again, each time one write later.
    wh = Warehouse.fresh(spark, "test-stopped", seed_dir=folder)
    left = {"writes": 0}

    def stopping(write):
        def run(self, *args, **kwargs):
            if left["writes"] <= 0:
                raise Stopped
            left["writes"] -= 1
            return write(self, *args, **kwargs)

        return run

    for name in ("write_snapshot", "append_partitions", "write_partitions"):
        monkeypatch.setattr(Warehouse, name, stopping(getattr(Warehouse, name)))
    opened = None
    for writes in range(1, 40):
        left["writes"] = writes
        try:
            opened = daily_load.run_daily_load(spark, wh, erp)
            break
        except Stopped:
            continue
    assert opened and _load_state(wh) == expected


def test_two_suites_under_one_audit_stay_logged(spark):
    from kiln.operators.events import events_to_append

    wh = Warehouse.fresh(spark, "test-suites")
    columns = "audit_key long, screen_name string, error_subject string, record_identifier string, error_event_action string"
    for screen in ("A", "B", "A"):
        found = spark.createDataFrame([(5, screen, "ID", str(k), "Flag") for k in range(3)], columns)
        log = wh.read_partitions("error_event_log", ERROR_EVENT)
        wh.append_partitions("error_event_log", events_to_append(log, found, [5]))
    rows = wh.read_partitions("error_event_log", ERROR_EVENT).collect()
    assert len(rows) == 6 == len({r.error_event_key for r in rows})
