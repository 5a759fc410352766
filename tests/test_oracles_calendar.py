"""Date dimension jobs against their reference SQL."""

from __future__ import annotations

import pytest

from kiln.plans import calendar as C
from kiln.plans import staging as Q
from tests.compare import assert_same_rows
from tests.conftest import duck, scale_dir

CASES = {
    "date_calendar_attributes": (C.date_calendar_attributes, C.DATE_CALENDAR_ATTRIBUTES_SQL),
    "date_week_bounds": (C.date_week_bounds, C.DATE_WEEK_BOUNDS_SQL),
    "date_fiscal_year_start": (C.date_fiscal_year_start, C.DATE_FISCAL_YEAR_START_SQL),
    "date_fiscal_period_bounds": (C.date_fiscal_period_bounds, C.DATE_FISCAL_PERIOD_BOUNDS_SQL),
    "date_fiscal_day_number": (C.date_fiscal_day_number, C.DATE_FISCAL_DAY_NUMBER_SQL),
    "date_fiscal_labels": (C.date_fiscal_labels, C.DATE_FISCAL_LABELS_SQL),
    "date_holiday_weekday": (C.date_holiday_weekday, C.DATE_HOLIDAY_WEEKDAY_SQL),
    "date_key": (C.date_key, C.DATE_KEY_SQL),
    "date_role_view": (C.date_role_view, C.DATE_ROLE_VIEW_SQL),
    "date_special_members": (C.date_special_members, C.DATE_SPECIAL_MEMBERS_SQL),
    "dim_date_build": (C.dim_date_build, C.dim_date_sql(Q.STAGE_FISCAL_CALENDAR_QUALITY_SQL)),
    "dim_date_schema_tests": (C.dim_date_schema_tests, C.dim_date_schema_tests_sql(Q.STAGE_FISCAL_CALENDAR_QUALITY_SQL)),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_calendar_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = scale_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_leap_week_day_numbers(spark):
    """Worked examples of the leap-week numbering on a 371-day fiscal year."""
    from datetime import date, timedelta

    from kiln.operators.dates import fiscal_day_number, fiscal_labels

    start = date(1999, 2, 1)
    rows = []
    for i in range(371):
        d = start + timedelta(days=i)
        week = i // 7 + 1
        fw = 0 if week == 6 else (week if week < 6 else week - 1)
        rows.append((i, d, d.isoweekday(), 1999, fw, i == 0))
    cal = spark.createDataFrame(
        rows, "id bigint, date date, week_day_number int, fiscal_year int, fiscal_week int, is_first_day_fiscal_period boolean"
    ).selectExpr("*", "1 AS fiscal_qtr", "1 AS fiscal_period")
    got = {r["date_key"]: float(r["day_number_in_fiscal_year"]) for r in fiscal_day_number(cal).collect()}
    assert got[19990201] == 1.0
    assert got[19990307] == 35.0
    assert got[19990308] == 35.1
    assert got[19990314] == 35.7
    assert got[19990315] == 36.0
    assert got[20000206] == 364.0
    weeks = {r["date_key"]: float(r["fiscal_week"]) for r in fiscal_labels(cal.selectExpr("*", "1 AS fiscal_qtr2")).collect()}
    assert weeks[19990308] == 5.5 and weeks[19990315] == 6.0
