"""Date dimension jobs over the fiscal calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.columns import date_key as key
from kiln.operators import dates as T
from kiln.operators.checks import check_foreign_key, check_primary_key, schema_tests, union_checks
from kiln.operators.metadata import annotate_column, annotate_table
from kiln.plans.common import DEFAULTS, ErpFolder
from kiln.plans.staging import stage_fiscal_calendar_quality
from kiln.sources.entities import FISCAL_CALENDARS, ORDERS
from kiln.sources.warehouse import Warehouse


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar id, its newest landed row."""
    return T.calendar_rows(ErpFolder(spark, data_dir).raw(FISCAL_CALENDARS))


def date_calendar_attributes(spark, data_dir):
    """Description, day, month and year attributes of each calendar day."""
    return T.calendar_attributes(calendar(spark, data_dir))


def date_week_bounds(spark, data_dir):
    """Keys of the Monday and Sunday of each day's week."""
    return T.week_bounds(calendar(spark, data_dir))


def date_fiscal_year_start(spark, data_dir):
    """First day of each fiscal year."""
    return T.fiscal_year_start(calendar(spark, data_dir))


def date_fiscal_period_bounds(spark, data_dir):
    """Fiscal period first-day and last-day labels."""
    return T.period_bounds(calendar(spark, data_dir))


def date_fiscal_day_number(spark, data_dir):
    """Day number within the fiscal year, leap-week days in tenths."""
    return T.fiscal_day_number(calendar(spark, data_dir))


def date_fiscal_labels(spark, data_dir):
    """Fiscal week, quarter, year and combined labels."""
    return T.fiscal_labels(calendar(spark, data_dir))


def date_holiday_weekday(spark, data_dir):
    """Holiday names and weekday marks."""
    return T.holiday_weekday(calendar(spark, data_dir))


def date_key(spark, data_dir):
    """Order and ship timestamps as yyyymmdd keys."""
    orders = ErpFolder(spark, data_dir).raw(ORDERS)
    return orders.select("id", ORDERS.cdc, key("ordered_at").alias("order_date_key"), key("shipped_at").alias("ship_date_key"))


def date_role_view(spark, data_dir, prefix: str = "ship_"):
    """The calendar attributes under a role prefix."""
    return T.role_view(date_calendar_attributes(spark, data_dir), prefix)


def date_special_members(spark, data_dir):
    """Calendar attributes plus the 'no date' and 'not yet available' members."""
    attrs = date_calendar_attributes(spark, data_dir).select("id", "date_key", "full_date_description", "calendar_year")
    return T.special_members(attrs)


# Definitions of the date dimension's columns.
DATE_DEFINITIONS = {
    "date_key": "The day as a yyyymmdd number.",
    "date": "The day.",
    "full_date_description": "The day written out, as in March 2, 2026.",
    "day_of_week": "Name of the week day.",
    "day_number_in_week": "Number of the week day; Monday is 1.",
    "day_number_in_month": "Day of the month.",
    "day_number_in_calendar_year": "Day of the calendar year.",
    "day_number_in_fiscal_year": "Day of the fiscal year; days of a leap week count in tenths.",
    "last_day_of_month_indicator": "Whether the day ends its month.",
    "week_end_date_key": "Date key of the Sunday that ends the week.",
    "week_start_date_key": "Date key of the Monday that starts the week.",
    "calendar_month_name": "Name of the month.",
    "calendar_month_number_in_year": "Number of the month.",
    "calendar_year_month": "Calendar year and month number.",
    "calendar_year": "Calendar year.",
    "fiscal_week": "Week of the fiscal year.",
    "fiscal_quarter": "Quarter of the fiscal year.",
    "fiscal_year": "Fiscal year, which starts in February.",
    "fiscal_year_quarter": "Fiscal year and quarter.",
    "first_day_fiscal_period_indicator": "Whether the day starts a fiscal period.",
    "last_day_fiscal_period_indicator": "Whether the day ends a fiscal period.",
    "holiday": "Name of the holiday, if the day is one.",
    "weekday_indicator": "Weekday or weekend.",
    "fiscal_year_period_week": "Fiscal year, period and week.",
}


def described_dates(dim: DataFrame, version: str = DEFAULTS.app_version) -> DataFrame:
    """The date dimension with a description on the table and on each column."""
    for column, definition in DATE_DEFINITIONS.items():
        dim = annotate_column(dim, column, definition=definition, scd_type=1, introduced_in_version=version)
    return annotate_table(dim, "DATE", definition="Calendar and fiscal attributes of each day.", grain="One row per day")


def date_constraint_breaches(dim: DataFrame) -> DataFrame:
    """Values that break the date dimension's primary key or its references to itself."""
    repeated = check_primary_key(dim, "date_key")
    parts = [repeated.select(F.lit("Pkey_date_key").alias("constraint_name"), F.col("date_key").alias("key_value"), "row_count")]
    for column in ("week_start_date_key", "week_end_date_key"):
        missing = check_foreign_key(dim, column, dim, "date_key")
        parts.append(missing.select(
            F.lit(f"Fkey_{column.upper()}").alias("constraint_name"), F.col("value").alias("key_value"),
            F.col("child_row_count").alias("row_count"),
        ))
    return union_checks(parts)


def build_dates(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    """Write the described date dimension, then what breaks its constraints."""
    wh.write_snapshot("dim_date", described_dates(T.dim_date(stage_fiscal_calendar_quality(spark, data_dir))))
    wh.write_snapshot("dim_date_breaches", date_constraint_breaches(wh.read_snapshot("dim_date")))


def dim_date_build(spark, data_dir):
    """The 24-column date dimension from the staged calendar, replacing the table."""
    wh = Warehouse.fresh(spark, "dim_date_build")
    build_dates(spark, data_dir, wh)
    return wh.read_snapshot("dim_date")


def dim_date_constraints(spark, data_dir):
    """Date keys that break a constraint of the newly built date dimension."""
    wh = Warehouse.fresh(spark, "dim_date_constraints")
    build_dates(spark, data_dir, wh)
    return wh.read_snapshot("dim_date_breaches")


def dim_date_schema_tests(spark, data_dir):
    """The date dimension's 38 declared tests, one row each with its failure count."""
    dim = dim_date_build(spark, data_dir)
    return schema_tests(dim, T.NOT_NULL_COLUMNS, T.UNIQUE_COLUMNS, T.ACCEPTED_VALUES)


# -- reference SQL (DuckDB) for the tests -----------------------------------

def dim_date_constraints_sql(staged_calendar_sql: str) -> str:
    """Breaches of the date dimension's keys, from the staged calendar of ``staged_calendar_sql``."""
    key = "CAST(strftime({}, '%Y%m%d') AS INTEGER)"
    return f"""
WITH d AS (SELECT {key.format("date")} AS k, {key.format("date_trunc('week', date)")} AS a,
                  {key.format("date_trunc('week', date) + INTERVAL 6 DAY")} AS z FROM ({staged_calendar_sql}))
SELECT 'Pkey_date_key' AS constraint_name, k AS key_value, count(*) AS row_count FROM d GROUP BY k HAVING count(*) > 1
UNION ALL SELECT 'Fkey_WEEK_START_DATE_KEY', a, count(*) FROM d WHERE a NOT IN (SELECT k FROM d) GROUP BY a
UNION ALL SELECT 'Fkey_WEEK_END_DATE_KEY', z, count(*) FROM d WHERE z NOT IN (SELECT k FROM d) GROUP BY z
"""


_CAL = """cal AS (SELECT * FROM erp_fiscal_calendars
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY xmin__text__bigint DESC) = 1)"""


def _key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


_ATTRIBUTES = f"""
SELECT id, {_key("date")} AS date_key,
       monthname(date) || ' ' || day(date) || ', ' || year(date) AS full_date_description,
       CAST(day(date) AS INTEGER) AS day_number_in_month, CAST(dayofyear(date) AS INTEGER) AS day_number_in_calendar_year,
       monthname(date) AS calendar_month_name, CAST(month(date) AS INTEGER) AS calendar_month_number_in_year,
       CAST(year(date) AS INTEGER) AS calendar_year, year(date) || '-' || month(date) AS calendar_year_month,
       CASE WHEN month(date + 1) <> month(date) THEN 'Month End' ELSE 'Not Month End' END AS last_day_of_month_indicator
FROM cal
"""
DATE_CALENDAR_ATTRIBUTES_SQL = f"WITH {_CAL} {_ATTRIBUTES}"
DATE_WEEK_BOUNDS_SQL = f"""WITH {_CAL}
SELECT id, {_key("date")} AS date_key, {_key("date_trunc('week', date)")} AS week_start_date_key,
       {_key("(date_trunc('week', date) + INTERVAL 6 DAY)")} AS week_end_date_key
FROM cal
"""
_YEAR_START = """SELECT fiscal_year, min(date) AS fiscal_year_start_date FROM cal
WHERE fiscal_qtr = 1 AND fiscal_period = 1 AND is_first_day_fiscal_period GROUP BY fiscal_year"""
DATE_FISCAL_YEAR_START_SQL = f"WITH {_CAL} {_YEAR_START}"
_PERIOD_LAST = """CASE WHEN EXISTS (SELECT 1 FROM cal c2 WHERE c2.date = cal.date + 1 AND c2.is_first_day_fiscal_period)
       THEN 'Period Last Day' ELSE 'Not Period Last Day' END"""
_PERIOD_FIRST = "CASE WHEN is_first_day_fiscal_period THEN 'Period First Day' ELSE 'Not Period First Day' END"
DATE_FISCAL_PERIOD_BOUNDS_SQL = f"""WITH {_CAL}
SELECT id, {_key("date")} AS date_key, {_PERIOD_FIRST} AS first_day_fiscal_period_indicator,
       {_PERIOD_LAST} AS last_day_fiscal_period_indicator
FROM cal
"""
_DAY_NUMBER = """CAST(CASE WHEN ys.fiscal_year_start_date IS NULL THEN NULL
            WHEN lp.fiscal_year IS NOT NULL THEN
              CASE WHEN fiscal_week = 0 THEN 35 + week_day_number / 10.0
                   WHEN fiscal_week BETWEEN 1 AND 5 THEN datediff('day', ys.fiscal_year_start_date, date) + 1
                   ELSE datediff('day', ys.fiscal_year_start_date, date) - 6 END
            ELSE datediff('day', ys.fiscal_year_start_date, date) + 1 END AS DECIMAL(4, 1))"""
_YEAR_JOINS = f"""LEFT JOIN ({_YEAR_START}) ys ON ys.fiscal_year = cal.fiscal_year
LEFT JOIN (SELECT DISTINCT fiscal_year FROM cal WHERE fiscal_week = 0) lp ON lp.fiscal_year = cal.fiscal_year"""
DATE_FISCAL_DAY_NUMBER_SQL = f"""WITH {_CAL}
SELECT id, {_key("date")} AS date_key, {_DAY_NUMBER} AS day_number_in_fiscal_year
FROM cal {_YEAR_JOINS}
"""
_FISCAL_WEEK = "CAST(CASE WHEN fiscal_week = 0 THEN 5.5 ELSE fiscal_week END AS DECIMAL(4, 1))"
DATE_FISCAL_LABELS_SQL = f"""WITH {_CAL}
SELECT id, {_key("date")} AS date_key, {_FISCAL_WEEK} AS fiscal_week, fiscal_qtr AS fiscal_quarter, fiscal_year,
       fiscal_year || '-' || fiscal_qtr AS fiscal_year_quarter,
       fiscal_year || '-' || fiscal_period || '-' || fiscal_week AS fiscal_year_period_week
FROM cal
"""
_HOLIDAY = """CASE hol_ind WHEN 1 THEN 'New Years Day' WHEN 2 THEN 'Good Friday' WHEN 3 THEN 'Easter'
       WHEN 4 THEN 'Memorial Day' WHEN 5 THEN 'Independance Day' WHEN 6 THEN 'Labor Day' WHEN 7 THEN 'Thanksgiving'
       WHEN 8 THEN 'Black Friday' WHEN 9 THEN 'Cyber Monday' WHEN 10 THEN 'Christmas' ELSE 'Not Holiday' END"""
_WEEKDAY = "CASE WHEN week_day_number < 6 THEN 'Weekday' ELSE 'Weekend' END"
DATE_HOLIDAY_WEEKDAY_SQL = f"""WITH {_CAL}
SELECT id, {_key("date")} AS date_key, {_HOLIDAY} AS holiday, {_WEEKDAY} AS weekday_indicator, day_of_week
FROM cal
"""
DATE_KEY_SQL = f"""
SELECT id, xmin__text__bigint, {_key("ordered_at")} AS order_date_key, {_key("shipped_at")} AS ship_date_key
FROM erp_orders
"""
DATE_ROLE_VIEW_SQL = f"""WITH {_CAL}, a AS ({_ATTRIBUTES})
SELECT id AS ship_id, date_key AS ship_date_key, full_date_description AS ship_full_date_description,
       day_number_in_month AS ship_day_number_in_month, day_number_in_calendar_year AS ship_day_number_in_calendar_year,
       calendar_month_name AS ship_calendar_month_name,
       calendar_month_number_in_year AS ship_calendar_month_number_in_year, calendar_year AS ship_calendar_year,
       calendar_year_month AS ship_calendar_year_month, last_day_of_month_indicator AS ship_last_day_of_month_indicator
FROM a
"""
DATE_SPECIAL_MEMBERS_SQL = f"""WITH {_CAL}, a AS ({_ATTRIBUTES})
SELECT id, date_key, full_date_description, calendar_year FROM a
UNION ALL SELECT NULL, 0, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM a WHERE date_key = 0)
UNION ALL SELECT NULL, 99991231, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM a WHERE date_key = 99991231)
"""


def _dim_date_sql(calendar_sql: str) -> str:
    """The 24-column dimension over the calendar rows of ``calendar_sql``."""
    return f"""WITH cal AS ({calendar_sql})
SELECT {_key("date")} AS date_key, date,
       monthname(date) || ' ' || day(date) || ', ' || year(date) AS full_date_description,
       day_of_week, week_day_number AS day_number_in_week, CAST(day(date) AS INTEGER) AS day_number_in_month,
       CAST(dayofyear(date) AS INTEGER) AS day_number_in_calendar_year, {_DAY_NUMBER} AS day_number_in_fiscal_year,
       CASE WHEN month(date + 1) <> month(date) THEN 'Month End' ELSE 'Not Month End' END AS last_day_of_month_indicator,
       {_key("(date_trunc('week', date) + INTERVAL 6 DAY)")} AS week_end_date_key,
       {_key("date_trunc('week', date)")} AS week_start_date_key,
       monthname(date) AS calendar_month_name, CAST(month(date) AS INTEGER) AS calendar_month_number_in_year,
       year(date) || '-' || month(date) AS calendar_year_month, CAST(year(date) AS INTEGER) AS calendar_year,
       {_FISCAL_WEEK} AS fiscal_week, fiscal_qtr AS fiscal_quarter, cal.fiscal_year,
       cal.fiscal_year || '-' || fiscal_qtr AS fiscal_year_quarter,
       {_PERIOD_FIRST} AS first_day_fiscal_period_indicator, {_PERIOD_LAST} AS last_day_fiscal_period_indicator,
       {_HOLIDAY} AS holiday, {_WEEKDAY} AS weekday_indicator,
       cal.fiscal_year || '-' || fiscal_period || '-' || fiscal_week AS fiscal_year_period_week
FROM cal {_YEAR_JOINS}
"""


def dim_date_sql(staged_calendar_sql: str) -> str:
    return _dim_date_sql(staged_calendar_sql)


def dim_date_schema_tests_sql(staged_calendar_sql: str) -> str:
    """The 38 declared tests over the dimension built from ``staged_calendar_sql``."""
    dim = f"({_dim_date_sql(staged_calendar_sql)})"
    parts = [
        f"SELECT 'not_null_{c}' AS test_name, 'not_null' AS test_kind, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {dim}"
        for c in T.NOT_NULL_COLUMNS
    ]
    parts += [
        f"SELECT 'unique_{c}', 'unique', '{c}', (SELECT count(*) FROM (SELECT {c} FROM {dim} WHERE {c} IS NOT NULL "
        f"GROUP BY {c} HAVING count(*) > 1))"
        for c in T.UNIQUE_COLUMNS
    ]
    for c, values in T.ACCEPTED_VALUES.items():
        listed = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)
        parts.append(
            f"SELECT 'accepted_values_{c}', 'accepted_values', '{c}', (SELECT count(DISTINCT {c}) FROM {dim} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN ({listed}))"
        )
    body = " UNION ALL ".join(parts)
    return f"SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({body})"
