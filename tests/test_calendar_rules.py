"""The calendar screens and the date dimension's tests on a calendar built here."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from kiln.operators import dates as T
from kiln.operators.checks import schema_tests
from kiln.operators.screening import screen_events
from kiln.plans import suites
from kiln.plans.common import full_refresh_window
from kiln.sources.entities import FISCAL_CALENDARS
from kiln.sources.schemas import ERP_FISCAL_CALENDARS

EASTER = {1998: date(1998, 4, 12), 1999: date(1999, 4, 4)}
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _nth_weekday(year, month, weekday, n):
    d = date(year, month, 1)
    while d.weekday() != weekday:
        d += timedelta(days=1)
    return d + timedelta(weeks=n - 1)


def _last_monday_of_may(year):
    d = date(year, 5, 31)
    while d.weekday() != 0:
        d -= timedelta(days=1)
    return d


def _holidays(year):
    thanks = _nth_weekday(year, 11, 3, 4)
    return {
        date(year + 1, 1, 1): (1, "NewYrs"), EASTER[year] - timedelta(days=2): (2, "GdFri"), EASTER[year]: (3, "Easter"),
        _last_monday_of_may(year): (4, "Mem"), date(year, 7, 4): (5, "Indep"), _nth_weekday(year, 9, 0, 1): (6, "Lab"),
        thanks: (7, "ThanksG"), thanks + timedelta(days=1): (8, "BlkFri"), thanks + timedelta(days=4): (9, "CyMon"),
        date(year, 12, 25): (10, "Chr"),
    }


def clean_calendar():
    """Fiscal 1998 (364 days) and 1999 (371 days, leap week 6), 4-4-5 periods."""
    rows, key = [], 1
    for year, start, days in ((1998, date(1998, 2, 2), 364), (1999, date(1999, 2, 1), 371)):
        hol = _holidays(year)
        leap = days == 371
        for i in range(days):
            d = start + timedelta(days=i)
            week = i // 7 + 1
            if leap and week == 6:
                fiscal_week, counted = 0, 5
            else:
                fiscal_week = week - 1 if leap and week > 6 else week
                counted = fiscal_week
            quarter = (counted - 1) // 13 + 1
            in_quarter = (counted - 1) % 13
            period = (quarter - 1) * 3 + (0 if in_quarter < 4 else 1 if in_quarter < 8 else 2) + 1
            first_week_of_period = in_quarter in (0, 4, 8)
            first_day = first_week_of_period and d.weekday() == 0 and fiscal_week != 0
            code, name = hol.get(d, (0, None))
            iso = d.isocalendar()
            rows.append((key, d, DAY_NAMES[d.weekday()], d.isoweekday(), year, quarter, period, fiscal_week, first_day,
                         iso[0], (d.month - 1) // 3 + 1, d.month, iso[1], code, name, 400000000 + key))
            key += 1
    return rows


def _screen(spark, rows):
    cal = spark.createDataFrame(rows, ERP_FISCAL_CALENDARS)
    ev = screen_events(full_refresh_window(cal, FISCAL_CALENDARS), suites.fiscal_calendar_screens(), FISCAL_CALENDARS, full=cal)
    return cal, {r["screen_name"].replace("RAW_ERP_FISCAL_CALENDARS_", "") for r in ev.collect()}


def test_clean_calendar_has_no_events_and_passes_the_dimension_tests(spark):
    cal, found = _screen(spark, clean_calendar())
    assert found == set()
    dim = T.dim_date(cal)
    failing = [r["test_name"] for r in schema_tests(dim, T.NOT_NULL_COLUMNS, T.UNIQUE_COLUMNS, T.ACCEPTED_VALUES).collect()
               if r["status"] != "pass"]
    assert failing == []
    assert dim.count() == 735
    assert dim.where(F.col("fiscal_week") == 5.5).count() == 7


def test_each_planted_defect_trips_its_screen(spark):
    rows = [list(r) for r in clean_calendar()]
    by_date = {r[1]: r for r in rows}
    by_date[date(1998, 3, 3)][2] = None                    # null day name
    by_date[date(1998, 3, 4)][2] = "wednesday"             # lower-cased day name
    by_date[date(1998, 3, 5)][5] = 5                       # a quarter of 5
    by_date[date(1998, 3, 6)][3] = 8                       # week day number 8
    easter = by_date[EASTER[1999]]
    easter[13], easter[14] = 0, None                       # Easter moved to the Monday
    monday = by_date[EASTER[1999] + timedelta(days=1)]
    monday[13], monday[14] = 3, "Easter"
    labor = by_date[_nth_weekday(1998, 9, 0, 1)]
    labor[13], labor[14] = 0, None                         # Labor Day missing
    flagged = [r for r in rows if r[8] and r[4] == 1999 and r[6] == 7][0]
    flagged[8] = False                                     # a first-day flag cleared
    repeat = list(by_date[date(1999, 6, 1)])
    repeat[0], repeat[15] = 99999, 499999999               # one date twice under a new id
    rows.append(repeat)
    _, found = _screen(spark, [tuple(r) for r in rows])
    assert found == {
        "DAY_OF_WEEK_NULL", "DAY_OF_WEEK_VALID_VALUES", "FISCAL_QTR_RANGE", "WEEK_DAY_NUMBER_RANGE",
        "WEEK_DAY_NUMBER_WEEK_DAY_NUMBER_CORRECT_DAY", "HOLIDAY_ASSOCIATION_EASTER", "HOL_IND_ONE_AND_ONLY_ONE_OF_EACH_HOLIDAY_A_YEAR",
        "IS_FIRST_DAY_FISCAL_PERIOD_IS_FIRST_DAY_FISCAL_PERIOD_12_PER_YEAR", "DATE_UNIQUE",
    }
