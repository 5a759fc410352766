"""The declared screen suites of the ERP sources.

Each suite is data: a list of screens with their arguments.  The fiscal
calendar suite is the full rule set of the hand-kept 4-4-5 calendar.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions import screens as S

# Accepted order statuses, currencies and expected currency shares.
ORDER_STATUSES = ["placed", "paid", "shipped", "delivered", "cancelled", "returned"]
CURRENCIES = ["USD", "EUR", "GBP", "CAD"]
CURRENCY_SHARES = {"USD": 0.65, "EUR": 0.20, "GBP": 0.10, "CAD": 0.05}
ORDER_CHANNELS = ["web", "mobile", "store", "partner_api"]
# Catalogue SKU: 'SKU-', six digits, a hyphen, one or more upper-case letters or digits.
SKU_PATTERN = r"SKU-[0-9]{6}-[A-Z0-9]+"
# First names that mark test accounts.
FORBIDDEN_FIRST_NAMES = ["test", "R2D2"]


def users_screens(history_start: date = date(2007, 4, 1), as_of: date = date(2026, 7, 1)) -> list[S.Screen]:
    return [
        S.not_null("first_name"),
        S.unique("email_address"),
        S.blacklist("first_name", FORBIDDEN_FIRST_NAMES, action="Reject"),
        S.min_length("first_name", 3),
        S.valid_name("first_name"),
        S.date_range_within_history("created_at", history_start, as_of),
        S.association("first_name", "Ann", "is_anonymous", True),
        S.custom("is_anonymous", "anonymous_login", "is_anonymous AND last_login_at IS NOT NULL"),
    ]


def users_row_screens(history_start: date = date(2007, 4, 1), as_of: date = date(2026, 7, 1)) -> list[S.Screen]:
    """The users suite without its whole-table screen, for per-batch streaming."""
    return [s for s in users_screens(history_start, as_of) if not s.unique]


def orders_screens() -> list[S.Screen]:
    return [
        S.valid_values("status", ORDER_STATUSES),
        S.range_("quantity", 1, 100),
        S.max_length("shipping_note", 500),
        S.column_order("shipped_at", "ordered_at"),
        S.not_null("user_id"),
        S.valid_values("currency", CURRENCIES),
    ]


def orders_rescreen_screens() -> list[S.Screen]:
    """The orders suite in which an impossible quantity rejects the order."""
    return [replace(s, action="Reject") if s.column == "quantity" else s for s in orders_screens()]


def orders_graded_screens() -> list[S.Screen]:
    """Limits of one type on one column, from a warning to a rejection, each under its own name."""
    return [
        S.range_("quantity", 1, 100, screen_name="unusual"),
        S.range_("quantity", 0, 1000, action="Reject", screen_name="impossible"),
        S.min_length("shipping_note", 5, action="Ignore", screen_name="too_short"),
        S.max_length("shipping_note", 500, screen_name="long"),
        S.max_length("shipping_note", 4000, action="Reject", screen_name="oversized"),
    ]


def orders_row_screens() -> list[S.Screen]:
    """The four stateless order screens run on the order stream."""
    return [
        S.valid_values("status", ORDER_STATUSES),
        S.range_("quantity", 1, 100),
        S.max_length("shipping_note", 500),
        S.column_order("shipped_at", "ordered_at"),
    ]


def products_screens() -> list[S.Screen]:
    return [
        S.values_at_least("list_price", 0.01),
        S.static_value_after("is_active", "discontinued_at", date(2000, 1, 1), False),
        S.matches_pattern("sku", SKU_PATTERN),
        S.unique("sku"),
        S.not_null("category"),
    ]


def holiday_sum_violations(full: DataFrame) -> DataFrame:
    """Fiscal years whose holiday codes do not sum to 55 over the whole table."""
    return full.groupBy("fiscal_year").agg(F.sum("hol_ind").alias("__s")).where(
        F.col("__s").isNull() | (F.col("__s") != 55)
    )


def first_day_count_violations(full: DataFrame) -> DataFrame:
    """Fiscal years with flagged period first days, but not twelve of them."""
    firsts = full.where(F.col("is_first_day_fiscal_period")).groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("__n"))
    return firsts.where(F.col("__n") != 12)


DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Holiday codes of the calendar: 1 NewYrs … 10 Chr.
HOLIDAY_CODES = ["NewYrs", "GdFri", "Easter", "Mem", "Indep", "Lab", "ThanksG", "BlkFri", "CyMon", "Chr"]


def _code_mismatch(code_col: str, text_col: str, labels: list[str], start: int = 1) -> str:
    return " OR ".join(f"({code_col} = {i} AND {text_col} <> '{v}')" for i, v in enumerate(labels, start=start))


REQUIRED = [
    "id", "date", "day_of_week", "week_day_number", "fiscal_year", "fiscal_qtr", "fiscal_period", "fiscal_week",
    "is_first_day_fiscal_period", "iso_year", "iso_qtr", "iso_month", "iso_week",
]
LIMITS = {
    "week_day_number": (1, 7), "fiscal_qtr": (1, 4), "fiscal_period": (1, 12), "fiscal_week": (0, 52),
    "iso_qtr": (1, 4), "iso_month": (1, 12), "iso_week": (1, 53),
}
HOLIDAY_MONTHS = {"NewYrs": 1, "Mem": 5, "Indep": 7, "Lab": 9, "ThanksG": 11, "Chr": 12}
HOLIDAY_DAYS = {"Easter": "Sunday", "ThanksG": "Thursday"}


def fiscal_calendar_screens() -> list[S.Screen]:
    """The screens of the fiscal calendar: rules of single columns, of holidays, and of whole years."""
    columns = [S.not_null(c) for c in REQUIRED]
    columns += [S.range_(c, low, high) for c, (low, high) in LIMITS.items()]
    columns += [S.exact_length(c, 4) for c in ("fiscal_year", "iso_year")]
    columns += [S.unique(c) for c in ("id", "date")]
    columns += [S.valid_values("day_of_week", DAY_NAMES), S.valid_values("holiday", HOLIDAY_CODES)]
    holidays = [S.association("holiday", h, "iso_month", month) for h, month in HOLIDAY_MONTHS.items()]
    holidays += [S.association("holiday", h, "day_of_week", day) for h, day in HOLIDAY_DAYS.items()]
    wrong_day = _code_mismatch("week_day_number", "day_of_week", DAY_NAMES)
    codes = [
        S.custom("hol_ind", "hol_ind_matches_holiday", "(hol_ind = 0) <> (holiday IS NULL)"),
        S.custom("hol_ind", "hol_ind_correct_days", _code_mismatch("hol_ind", "holiday", HOLIDAY_CODES)),
        S.custom("week_day_number", "week_day_number_correct_day", f"({wrong_day})"),
    ]
    years = [
        S.custom_aggregate(
            "hol_ind", "one_and_only_one_of_each_holiday_a_year", holiday_sum_violations, ["fiscal_year"]
        ),
        S.custom_aggregate(
            "is_first_day_fiscal_period", "is_first_day_fiscal_period_12_per_year", first_day_count_violations, ["fiscal_year"]
        ),
    ]
    return columns + holidays + codes + years
