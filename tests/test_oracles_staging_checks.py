"""Staging and constraint-check jobs against their reference SQL."""

from __future__ import annotations

import pytest

from kiln.plans import checks as C
from kiln.plans import staging as Q
from tests.compare import assert_same_rows
from tests.conftest import duck, scale_dir

CASES = {
    "stage_users_quality": (Q.stage_users_quality, Q.STAGE_USERS_QUALITY_SQL),
    "stage_orders_quality": (Q.stage_orders_quality, Q.STAGE_ORDERS_QUALITY_SQL),
    "stage_fiscal_calendar_quality": (Q.stage_fiscal_calendar_quality, Q.STAGE_FISCAL_CALENDAR_QUALITY_SQL),
    "stage_row_score": (Q.stage_row_score, Q.STAGE_ROW_SCORE_SQL),
    "stage_reject": (Q.stage_reject, Q.STAGE_REJECT_SQL),
    "stage_audit_score": (Q.stage_audit_score, Q.STAGE_AUDIT_SCORE_SQL),
    "stage_append": (Q.stage_append, Q.STAGE_APPEND_SQL),
    "stage_supersede": (Q.stage_supersede, Q.STAGE_SUPERSEDE_SQL),
    "stage_latest_batch": (Q.stage_latest_batch, Q.STAGE_LATEST_BATCH_SQL),
    "stage_suspense": (Q.stage_suspense, Q.STAGE_SUSPENSE_SQL),
    "read_entity": (C.read_entity, C.READ_ENTITY_SQL),
    "check_not_null": (C.check_not_null, C.CHECK_NOT_NULL_SQL),
    "check_unique": (C.check_unique, C.CHECK_UNIQUE_SQL),
    "check_accepted_values": (C.check_accepted_values, C.CHECK_ACCEPTED_VALUES_SQL),
    "check_primary_key": (C.check_primary_key, C.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_key": (C.check_foreign_key, C.CHECK_FOREIGN_KEY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = scale_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)
