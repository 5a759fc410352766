"""Audit jobs against their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from kiln.plans import audits
from tests.compare import assert_same_rows
from tests.conftest import duck, scale_dir

CASES = {
    "cdc_window_full": (audits.cdc_window_full, audits.CDC_WINDOW_FULL_SQL),
    "cdc_high_water": (audits.cdc_high_water, audits.CDC_HIGH_WATER_SQL),
    "cdc_window_incremental": (audits.cdc_window_incremental, audits.CDC_WINDOW_INCREMENTAL_SQL),
    "audit_open_incremental": (audits.audit_open_incremental, audits.AUDIT_OPEN_INCREMENTAL_SQL),
    "audit_open_full_refresh": (audits.audit_open_full_refresh, audits.AUDIT_OPEN_FULL_REFRESH_SQL),
    "cdc_slice": (audits.cdc_slice, audits.CDC_SLICE_SQL),
    "audit_current": (audits.audit_current, audits.AUDIT_CURRENT_SQL),
    "audit_unstaged": (audits.audit_unstaged, audits.AUDIT_UNSTAGED_SQL),
    "audit_metrics": (audits.audit_metrics, audits.AUDIT_METRICS_SQL),
    "audit_close_with_metrics": (audits.audit_close_with_metrics, audits.AUDIT_METRICS_SQL),
    "audit_close": (audits.audit_close, audits.AUDIT_CLOSE_SQL),
    "audit_reconciliation": (audits.audit_reconciliation, audits.AUDIT_RECONCILIATION_SQL),
    "late_rows_below_high_water": (audits.late_rows_below_high_water, audits.LATE_ROWS_BELOW_HIGH_WATER_SQL),
    "audit_window_continuity": (audits.audit_window_continuity, audits.AUDIT_WINDOW_CONTINUITY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_audit_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = scale_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)
