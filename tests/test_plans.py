"""Physical plans: scans shared, filters pushed, no Python in the hot path."""

from __future__ import annotations

from kiln.operators.screening import screen_events
from kiln.plans import suites
from kiln.plans.common import ErpFolder, full_refresh_window
from kiln.plans import staging
from kiln.sources.entities import USERS, ORDERS
from tests.conftest import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_screens_share_one_scan(spark):
    users = ErpFolder(spark, scale_dir("sf0.001")).raw(USERS)
    window = full_refresh_window(users, USERS)
    rows_only = [s for s in suites.users_screens() if not s.unique]
    plan = _plan(screen_events(window, rows_only, USERS, full=users))
    assert plan.count("FileScan parquet") == 1
    with_unique = _plan(screen_events(window, suites.users_screens(), USERS, full=users))
    assert with_unique.count("FileScan parquet") == 2
    assert "PushedFilters: [IsNotNull(xmin), GreaterThanOrEqual(xmin," in with_unique


def test_no_python_in_screening_and_staging(spark):
    folder = scale_dir("sf0.001")
    orders = ErpFolder(spark, folder).raw(ORDERS)
    frames = [
        screen_events(full_refresh_window(orders, ORDERS), suites.orders_screens(), ORDERS, full=orders),
        staging.stage_row_score(spark, folder),
    ]
    for df in frames:
        df.collect()
        plan = _plan(df)
        assert "isFinalPlan=true" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
        # Whole-stage code generation marks its operators with "*(n)".
        assert "*(" in plan
