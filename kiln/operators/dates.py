"""The date dimension, derived from the staged fiscal calendar.

The calendar is hand-kept: one row per day with a 4-4-5 fiscal year that
starts on the first Monday of February, and a leap week (``fiscal_week`` 0)
as the sixth week of a 371-day year.  Every attribute here is a built-in
expression over that row plus two small per-year tables (year start and
whether the year has a leap week) and one per-date table (whether the next
day starts a period).  The per-year tables have one row per fiscal year, so
they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.columns import NO_DATE_KEY, OPEN_DATE_KEY, date_key
from kiln.operators.scd import newest_per_record

# Holiday codes of the calendar and the dimension's labels for them (the
# fifth keeps the established spelling of this dimension's values).
HOLIDAY_LABELS = {
    1: "New Years Day",
    2: "Good Friday",
    3: "Easter",
    4: "Memorial Day",
    5: "Independance Day",
    6: "Labor Day",
    7: "Thanksgiving",
    8: "Black Friday",
    9: "Cyber Monday",
    10: "Christmas",
}
NOT_HOLIDAY = "Not Holiday"


def _date() -> F.Column:
    return F.col("date")


def calendar_rows(raw: DataFrame) -> DataFrame:
    """Per calendar id, its row with the largest CDC value (equal rows are copies)."""
    return newest_per_record(raw, "id", "xmin__text__bigint")


def calendar_attributes(cal: DataFrame) -> DataFrame:
    """Description, day, month and year attributes of each day."""
    return cal.select(
        "id",
        date_key(_date()).alias("date_key"),
        F.date_format(_date(), "MMMM d, yyyy").alias("full_date_description"),
        F.dayofmonth(_date()).alias("day_number_in_month"),
        F.dayofyear(_date()).alias("day_number_in_calendar_year"),
        F.date_format(_date(), "MMMM").alias("calendar_month_name"),
        F.month(_date()).alias("calendar_month_number_in_year"),
        F.year(_date()).alias("calendar_year"),
        F.concat(F.year(_date()).cast("string"), F.lit("-"), F.month(_date()).cast("string")).alias("calendar_year_month"),
        F.when(_date() == F.last_day(_date()), F.lit("Month End")).otherwise(F.lit("Not Month End")).alias("last_day_of_month_indicator"),
    )


def week_bounds(cal: DataFrame) -> DataFrame:
    """Keys of the Monday on or before and the Sunday on or after each date."""
    monday = F.to_date(F.date_trunc("week", _date()))
    return cal.select(
        "id",
        date_key(_date()).alias("date_key"),
        date_key(monday).alias("week_start_date_key"),
        date_key(F.date_add(monday, 6)).alias("week_end_date_key"),
    )


def fiscal_year_start(cal: DataFrame) -> DataFrame:
    """First day of each fiscal year, from the flagged first day of period 1."""
    return (
        cal.where((F.col("fiscal_qtr") == 1) & (F.col("fiscal_period") == 1) & F.col("is_first_day_fiscal_period"))
        .groupBy("fiscal_year")
        .agg(F.min(_date()).alias("fiscal_year_start_date"))
    )


def _next_day_starts_period(cal: DataFrame) -> DataFrame:
    """Dates whose next calendar day is flagged as a period's first day."""
    return (
        cal.where(F.col("is_first_day_fiscal_period"))
        .select(F.date_sub(_date(), 1).alias("__d"))
        .distinct()
        .withColumn("__last", F.lit(True))
    )


def period_bounds(cal: DataFrame) -> DataFrame:
    """Period first-day and last-day labels.  A gap in the calendar is not
    skipped, so the calendar's final day is never a period's last."""
    nxt = _next_day_starts_period(cal)
    j = cal.join(nxt, cal["date"] == nxt["__d"], "left")
    return j.select(
        "id",
        date_key(_date()).alias("date_key"),
        F.when(F.col("is_first_day_fiscal_period"), F.lit("Period First Day"))
        .otherwise(F.lit("Not Period First Day")).alias("first_day_fiscal_period_indicator"),
        F.when(F.col("__last"), F.lit("Period Last Day")).otherwise(F.lit("Not Period Last Day")).alias(
            "last_day_fiscal_period_indicator"
        ),
    )


def _year_facts(cal: DataFrame) -> DataFrame:
    """Per fiscal year: its start and whether it has a leap week (one row per year)."""
    leap = cal.groupBy("fiscal_year").agg(F.max(F.col("fiscal_week") == 0).alias("__leap"))
    return leap.join(fiscal_year_start(cal), "fiscal_year", "full")


def _day_number(n, week, weekday, leap) -> F.Column:
    plain = n + 1
    in_leap_year = (
        F.when(week == 0, (F.lit(350) + weekday) / F.lit(10))
        .when(week.between(1, 5), n + 1)
        .otherwise(n - 6)
    )
    value = F.when(F.coalesce(leap, F.lit(False)), in_leap_year).otherwise(plain)
    return F.when(n.isNotNull(), value).try_cast("decimal(4,1)")


def fiscal_day_number(cal: DataFrame) -> DataFrame:
    """Day of the fiscal year; leap-week days are 35.1 to 35.7 and later days shift back 7."""
    years = _year_facts(cal)
    j = cal.join(F.broadcast(years), "fiscal_year", "left")
    n = F.datediff(_date(), F.col("fiscal_year_start_date"))
    return j.select(
        "id",
        date_key(_date()).alias("date_key"),
        _day_number(n, F.col("fiscal_week"), F.col("week_day_number"), F.col("__leap")).alias("day_number_in_fiscal_year"),
    )


def _fiscal_week_label() -> F.Column:
    return F.when(F.col("fiscal_week") == 0, F.lit(5.5)).otherwise(F.col("fiscal_week")).try_cast("decimal(4,1)")


def fiscal_labels(cal: DataFrame) -> DataFrame:
    """Fiscal week (leap week shown as 5.5), quarter, year and combined labels."""
    return cal.select(
        "id",
        date_key(_date()).alias("date_key"),
        _fiscal_week_label().alias("fiscal_week"),
        F.col("fiscal_qtr").alias("fiscal_quarter"),
        "fiscal_year",
        F.concat(F.col("fiscal_year").cast("string"), F.lit("-"), F.col("fiscal_qtr").cast("string")).alias("fiscal_year_quarter"),
        F.concat(
            F.col("fiscal_year").cast("string"), F.lit("-"), F.col("fiscal_period").cast("string"),
            F.lit("-"), F.col("fiscal_week").cast("string"),
        ).alias("fiscal_year_period_week"),
    )


def _holiday_label(labels: dict[int, str]) -> F.Column:
    code = F.col("hol_ind")
    expr = None
    for k, v in labels.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr.otherwise(F.lit(NOT_HOLIDAY))


def _weekday() -> F.Column:
    return F.when(F.col("week_day_number") < 6, F.lit("Weekday")).otherwise(F.lit("Weekend"))


def holiday_weekday(cal: DataFrame, labels: dict[int, str] = HOLIDAY_LABELS) -> DataFrame:
    """Holiday name by code and the weekday/weekend mark."""
    return cal.select(
        "id",
        date_key(_date()).alias("date_key"),
        _holiday_label(labels).alias("holiday"),
        _weekday().alias("weekday_indicator"),
        "day_of_week",
    )


DIM_DATE_COLUMNS = [
    "date_key", "date", "full_date_description", "day_of_week", "day_number_in_week",
    "day_number_in_month", "day_number_in_calendar_year", "day_number_in_fiscal_year",
    "last_day_of_month_indicator", "week_end_date_key", "week_start_date_key", "calendar_month_name",
    "calendar_month_number_in_year", "calendar_year_month", "calendar_year", "fiscal_week",
    "fiscal_quarter", "fiscal_year", "fiscal_year_quarter", "first_day_fiscal_period_indicator",
    "last_day_fiscal_period_indicator", "holiday", "weekday_indicator", "fiscal_year_period_week",
]


def dim_date(cal: DataFrame, labels: dict[int, str] = HOLIDAY_LABELS) -> DataFrame:
    """The complete 24-column date dimension in one select over two joins."""
    years = _year_facts(cal)
    nxt = _next_day_starts_period(cal)
    j = cal.join(F.broadcast(years), "fiscal_year", "left").join(nxt, _date() == nxt["__d"], "left")
    n = F.datediff(_date(), F.col("fiscal_year_start_date"))
    monday = F.to_date(F.date_trunc("week", _date()))
    return j.select(
        date_key(_date()).alias("date_key"),
        _date().alias("date"),
        F.date_format(_date(), "MMMM d, yyyy").alias("full_date_description"),
        F.col("day_of_week"),
        F.col("week_day_number").alias("day_number_in_week"),
        F.dayofmonth(_date()).alias("day_number_in_month"),
        F.dayofyear(_date()).alias("day_number_in_calendar_year"),
        _day_number(n, F.col("fiscal_week"), F.col("week_day_number"), F.col("__leap")).alias("day_number_in_fiscal_year"),
        F.when(_date() == F.last_day(_date()), F.lit("Month End")).otherwise(F.lit("Not Month End")).alias("last_day_of_month_indicator"),
        date_key(F.date_add(monday, 6)).alias("week_end_date_key"),
        date_key(monday).alias("week_start_date_key"),
        F.date_format(_date(), "MMMM").alias("calendar_month_name"),
        F.month(_date()).alias("calendar_month_number_in_year"),
        F.concat(F.year(_date()).cast("string"), F.lit("-"), F.month(_date()).cast("string")).alias("calendar_year_month"),
        F.year(_date()).alias("calendar_year"),
        _fiscal_week_label().alias("fiscal_week"),
        F.col("fiscal_qtr").alias("fiscal_quarter"),
        F.col("fiscal_year"),
        F.concat(F.col("fiscal_year").cast("string"), F.lit("-"), F.col("fiscal_qtr").cast("string")).alias("fiscal_year_quarter"),
        F.when(F.col("is_first_day_fiscal_period"), F.lit("Period First Day")).otherwise(F.lit("Not Period First Day")).alias(
            "first_day_fiscal_period_indicator"
        ),
        F.when(F.col("__last"), F.lit("Period Last Day")).otherwise(F.lit("Not Period Last Day")).alias(
            "last_day_fiscal_period_indicator"
        ),
        _holiday_label(labels).alias("holiday"),
        _weekday().alias("weekday_indicator"),
        F.concat(
            F.col("fiscal_year").cast("string"), F.lit("-"), F.col("fiscal_period").cast("string"),
            F.lit("-"), F.col("fiscal_week").cast("string"),
        ).alias("fiscal_year_period_week"),
    )


def role_view(dim: DataFrame, prefix: str) -> DataFrame:
    """The same rows with every column renamed ``prefix + name``, one view per role."""
    return dim.select(*[F.col(c).alias(prefix + c) for c in dim.columns])


def special_members(dates: DataFrame) -> DataFrame:
    """Add the 'no date' (0) and 'not yet available' (99991231) members unless present."""
    spark = dates.sparkSession
    extra = spark.createDataFrame(
        [(NO_DATE_KEY,), (OPEN_DATE_KEY,)], "date_key int"
    )
    missing = extra.join(dates.select("date_key"), "date_key", "left_anti")
    return dates.unionByName(missing, allowMissingColumns=True)


# Declared tests of the date dimension: columns that may not be null, columns
# whose values are unique, and accepted values per column.
NOT_NULL_COLUMNS = list(DIM_DATE_COLUMNS)
UNIQUE_COLUMNS = ["date_key", "date", "full_date_description"]
ACCEPTED_VALUES = {
    "day_of_week": ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"],
    "day_number_in_week": [1, 2, 3, 4, 5, 6, 7],
    "day_number_in_month": list(range(1, 32)),
    "last_day_of_month_indicator": ["Month End", "Not Month End"],
    "calendar_month_name": [
        "January", "February", "March", "April", "May", "June",
        "July", "August", "September", "October", "November", "December",
    ],
    "calendar_month_number_in_year": list(range(1, 13)),
    "fiscal_quarter": [1, 2, 3, 4],
    "first_day_fiscal_period_indicator": ["Period First Day", "Not Period First Day"],
    "last_day_fiscal_period_indicator": ["Period Last Day", "Not Period Last Day"],
    "holiday": [*HOLIDAY_LABELS.values(), NOT_HOLIDAY],
    "weekday_indicator": ["Weekday", "Weekend"],
}
