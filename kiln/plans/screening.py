"""Screening jobs: single screens, suites, and the error event log.

Single-screen jobs screen a whole table as one full-refresh audit (key
200000), the way a new screen is tried out before it joins a suite.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kiln.functions import screens as S
from kiln.operators import audit as A
from kiln.operators.events import counts_by_screen, events_to_append, halt_gate as halt_gate_op
from kiln.operators.screening import EVENT_COLUMNS, screen_events
from kiln.plans import suites
from kiln.plans.common import DEFAULTS, FULL_REFRESH_AUDIT_KEY, ErpFolder, RunParameters, full_refresh_window
from kiln.sources.entities import FISCAL_CALENDARS, ORDERS, PRODUCTS, USERS, Source
from kiln.sources.schemas import ERROR_EVENT
from kiln.sources.warehouse import Warehouse


def screen_whole_table(spark: SparkSession, data_dir: str, source: Source, screens: Sequence[S.Screen]) -> DataFrame:
    """Events of ``screens`` over all of ``source`` screened as one audit."""
    full = ErpFolder(spark, data_dir).raw(source)
    return screen_events(full_refresh_window(full, source), screens, source, full=full)


def screen_not_null(spark, data_dir):
    """Users whose first name is missing."""
    return screen_whole_table(spark, data_dir, USERS, [S.not_null("first_name")])


def screen_unique(spark, data_dir):
    """Users whose email address occurs in more than one row of the whole table."""
    return screen_whole_table(spark, data_dir, USERS, [S.unique("email_address")])


def screen_valid_values(spark, data_dir):
    """Orders whose status is outside the accepted list."""
    return screen_whole_table(spark, data_dir, ORDERS, [S.valid_values("status", suites.ORDER_STATUSES)])


def screen_blacklist(spark, data_dir):
    """Users with a forbidden first name; these events reject the record."""
    return screen_whole_table(spark, data_dir, USERS, [S.blacklist("first_name", suites.FORBIDDEN_FIRST_NAMES, action="Reject")])


def screen_range(spark, data_dir):
    """Orders whose quantity lies outside 1 to 100."""
    return screen_whole_table(spark, data_dir, ORDERS, [S.range_("quantity", 1, 100)])


def screen_values_at_least(spark, data_dir):
    """Products listed below one cent."""
    return screen_whole_table(spark, data_dir, PRODUCTS, [S.values_at_least("list_price", 0.01)])


def screen_exact_length(spark, data_dir):
    """Users whose id is not exactly eight digits long."""
    return screen_whole_table(spark, data_dir, USERS, [S.exact_length("id", 8)])


def screen_min_length(spark, data_dir):
    """Users whose first name is shorter than three characters."""
    return screen_whole_table(spark, data_dir, USERS, [S.min_length("first_name", 3)])


def screen_max_length(spark, data_dir):
    """Orders whose shipping note exceeds 500 characters."""
    return screen_whole_table(spark, data_dir, ORDERS, [S.max_length("shipping_note", 500)])


def screen_valid_name(spark, data_dir):
    """Users whose first name holds anything but letters, spaces, apostrophes and hyphens."""
    return screen_whole_table(spark, data_dir, USERS, [S.valid_name("first_name")])


def screen_date_range_within_history(spark, data_dir, params: RunParameters = DEFAULTS):
    """Users created before history starts or after the run date."""
    return screen_whole_table(
        spark, data_dir, USERS, [S.date_range_within_history("created_at", params.history_start, params.screen_as_of)]
    )


def screen_column_order(spark, data_dir):
    """Orders shipped no later than they were ordered."""
    return screen_whole_table(spark, data_dir, ORDERS, [S.column_order("shipped_at", "ordered_at")])


def screen_association(spark, data_dir):
    """Users named Ann who are not marked anonymous."""
    return screen_whole_table(spark, data_dir, USERS, [S.association("first_name", "Ann", "is_anonymous", True)])


def screen_static_value_after(spark, data_dir):
    """Discontinued products still marked active."""
    return screen_whole_table(
        spark, data_dir, PRODUCTS, [S.static_value_after("is_active", "discontinued_at", date(2000, 1, 1), False)]
    )


def screen_custom(spark, data_dir):
    """Anonymous users with a login time, by a user-written rule."""
    return screen_whole_table(
        spark, data_dir, USERS, [S.custom("is_anonymous", "anonymous_login", "is_anonymous AND last_login_at IS NOT NULL")]
    )


def screen_custom_aggregate(spark, data_dir):
    """One audit-level event when a fiscal year's holiday codes do not sum to 55."""
    return screen_whole_table(
        spark, data_dir, FISCAL_CALENDARS,
        [S.custom_aggregate("hol_ind", "holiday_sum", suites.holiday_sum_violations, ["fiscal_year"])],
    )


def error_events_audit_level(spark, data_dir):
    """The first-name not-null screen declared audit-level: one event at most."""
    return screen_whole_table(spark, data_dir, USERS, [S.not_null("first_name", audit_level=True)])


def screen_matches_pattern(spark, data_dir):
    """Products whose SKU does not match the catalogue pattern."""
    return screen_whole_table(spark, data_dir, PRODUCTS, [S.matches_pattern("sku", suites.SKU_PATTERN)])


def screen_frequency_distribution(spark, data_dir):
    """One audit-level event when currency shares stray more than 0.02 from expected."""
    return screen_whole_table(
        spark, data_dir, ORDERS, [S.frequency_distribution("currency", suites.CURRENCY_SHARES, 0.02)]
    )


def screen_row_count_range(spark, data_dir, low: int = 10, high: int = 100_000_000):
    """One audit-level event per order audit whose window holds too few or too many rows."""
    folder = ErpFolder(spark, data_dir)
    audits = A.audits_of(folder.ledger(), ORDERS.entity_key)
    window = A.tag_windows(folder.raw(ORDERS).select(ORDERS.record_id, ORDERS.cdc), ORDERS.cdc, audits)
    return screen_events(window, [S.row_count_range(low, high, audits=audits)], ORDERS)


def log_suite_events(spark: SparkSession, data_dir: str, job: str, found: DataFrame) -> DataFrame:
    """Append ``found`` to the event log under new keys; return what the audit holds.

    Identical events are logged once, and a rerun of the same audit adds
    nothing because the events are already in the log.
    """
    wh = Warehouse.fresh(spark, job, seed_dir=data_dir)
    log = wh.read_partitions("error_event_log", ERROR_EVENT)
    found = found.cache()
    wh.append_partitions("error_event_log", events_to_append(log, found, [FULL_REFRESH_AUDIT_KEY]))
    keys = found.select("audit_key").distinct()
    logged = wh.read_partitions("error_event_log", ERROR_EVENT).join(keys, "audit_key", "left_semi")
    found.unpersist()
    return logged.select(*EVENT_COLUMNS).distinct()


def screen_users_suite(spark, data_dir, params: RunParameters = DEFAULTS):
    """The declared user screens over the window in one scan, logged."""
    found = screen_whole_table(spark, data_dir, USERS, suites.users_screens(params.history_start, params.screen_as_of))
    return log_suite_events(spark, data_dir, "screen_users_suite", found)


def screen_orders_suite(spark, data_dir):
    """The declared order screens over the window in one scan, logged."""
    found = screen_whole_table(spark, data_dir, ORDERS, suites.orders_screens())
    return log_suite_events(spark, data_dir, "screen_orders_suite", found)


def screen_products_suite(spark, data_dir):
    """The declared product screens over the window in one scan, logged."""
    found = screen_whole_table(spark, data_dir, PRODUCTS, suites.products_screens())
    return log_suite_events(spark, data_dir, "screen_products_suite", found)


def screen_fiscal_calendar_suite(spark, data_dir):
    """The 39 calendar screens over the whole calendar as one audit, logged."""
    found = screen_whole_table(spark, data_dir, FISCAL_CALENDARS, suites.fiscal_calendar_screens())
    return log_suite_events(spark, data_dir, "screen_fiscal_calendar_suite", found)


def screen_orders_graded(spark, data_dir):
    """Order columns screened by several limits of one type, each logged under its own name."""
    found = screen_whole_table(spark, data_dir, ORDERS, suites.orders_graded_screens())
    return log_suite_events(spark, data_dir, "screen_orders_graded", found)


def error_event_log_append(spark, data_dir, params: RunParameters = DEFAULTS):
    """The whole event log after appending the users suite's new events under new keys."""
    found = screen_whole_table(spark, data_dir, USERS, suites.users_screens(params.history_start, params.screen_as_of))
    wh = Warehouse.fresh(spark, "error_event_log_append", seed_dir=data_dir)
    log = wh.read_partitions("error_event_log", ERROR_EVENT)
    wh.append_partitions("error_event_log", events_to_append(log, found, [FULL_REFRESH_AUDIT_KEY]))
    # Appending the same audit's events again adds nothing.
    again = events_to_append(wh.read_partitions("error_event_log", ERROR_EVENT), found, [FULL_REFRESH_AUDIT_KEY])
    if again.limit(1).count():
        wh.append_partitions("error_event_log", again)
    return wh.read_partitions("error_event_log", ERROR_EVENT)


def error_event_counts_by_screen(spark, data_dir):
    """Logged events per entity, screen and action."""
    folder = ErpFolder(spark, data_dir)
    return counts_by_screen(folder.events(), folder.ledger())


def halt_gate(spark, data_dir):
    """Audits carrying a Halt event, which stop a load before staging."""
    folder = ErpFolder(spark, data_dir)
    return halt_gate_op(folder.events(), folder.ledger())



# -- reference SQL (DuckDB) for the tests -----------------------------------

def _screen_sql(table: str, cdc: str, entity: str, column: str, suffix: str, where: str,
                action: str = "Flag", record: str = "CAST(id AS VARCHAR)", subject: str | None = None) -> str:
    """Distinct events of one screen over the whole table as audit 200000."""
    return f"""
SELECT DISTINCT CAST(200000 AS BIGINT) AS audit_key, 'RAW_ERP_{entity}_{column}_{suffix}' AS screen_name,
       '{subject or column}' AS error_subject, {record} AS record_identifier, '{action}' AS error_event_action
FROM {table} WHERE {cdc} IS NOT NULL AND ({where})
"""


def _users(column, suffix, where, action="Flag"):
    return _screen_sql("erp_users", "xmin", "DW_USERS_VIEW", column, suffix, where, action)


def _orders(column, suffix, where, action="Flag"):
    return _screen_sql("erp_orders", "xmin__text__bigint", "ORDERS", column, suffix, where, action)


def _calendar(column, suffix, where, **audit_level):
    return _screen_sql("erp_fiscal_calendars", "xmin__text__bigint", "FISCAL_CALENDARS", column.upper(), suffix, where, **audit_level)


def _calendar_suite_sql() -> str:
    def repeated(c):
        return f"{c} IN (SELECT {c} FROM erp_fiscal_calendars GROUP BY 1 HAVING count(*) > 1)"

    def years(column, condition):
        return {
            "where": f"fiscal_year IN (SELECT fiscal_year FROM erp_fiscal_calendars GROUP BY 1 HAVING {condition})",
            "record": "'Not Applicable'", "subject": f"{column} - aggregate",
        }

    days = "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']"
    codes = "['NewYrs', 'GdFri', 'Easter', 'Mem', 'Indep', 'Lab', 'ThanksG', 'BlkFri', 'CyMon', 'Chr']"
    parts = [_calendar(c, "NULL", f"{c} IS NULL") for c in (
        "id", "date", "day_of_week", "week_day_number", "fiscal_year", "fiscal_qtr", "fiscal_period", "fiscal_week",
        "is_first_day_fiscal_period", "iso_year", "iso_qtr", "iso_month", "iso_week")]
    parts += [_calendar(c, "UNIQUE", repeated(c)) for c in ("id", "date")]
    parts += [_calendar(c, "LENGTH_VALUE", f"length(CAST({c} AS VARCHAR)) <> 4") for c in ("fiscal_year", "iso_year")]
    parts += [_calendar(c, "RANGE", f"{c} NOT BETWEEN {limits}") for c, limits in (
        ("week_day_number", "1 AND 7"), ("iso_qtr", "1 AND 4"), ("fiscal_qtr", "1 AND 4"), ("fiscal_period", "1 AND 12"),
        ("iso_month", "1 AND 12"), ("fiscal_week", "0 AND 52"), ("iso_week", "1 AND 53"))]
    parts += [
        _calendar("day_of_week", "VALID_VALUES", f"NOT list_contains({days}, day_of_week)"),
        _calendar("holiday", "VALID_VALUES", f"NOT list_contains({codes}, holiday)"),
        _calendar("holiday", "ASSOCIATION_EASTER", "holiday = 'Easter' AND day_of_week <> 'Sunday'"),
        _calendar("holiday", "ASSOCIATION_THANKSG",
                  "holiday = 'ThanksG' AND (day_of_week <> 'Thursday' OR iso_month <> 11)"),
        _calendar("hol_ind", "HOL_IND_MATCHES_HOLIDAY",
                  "(hol_ind = 0 AND holiday IS NOT NULL) OR (hol_ind <> 0 AND holiday IS NULL)"),
        _calendar("hol_ind", "HOL_IND_CORRECT_DAYS", f"hol_ind BETWEEN 1 AND 10 AND {codes}[hol_ind] <> holiday"),
        _calendar("week_day_number", "WEEK_DAY_NUMBER_CORRECT_DAY",
                  f"week_day_number BETWEEN 1 AND 7 AND {days}[week_day_number] <> day_of_week"),
        _calendar("hol_ind", "ONE_AND_ONLY_ONE_OF_EACH_HOLIDAY_A_YEAR", **years("HOL_IND", "coalesce(sum(hol_ind), 0) <> 55")),
        _calendar("is_first_day_fiscal_period", "IS_FIRST_DAY_FISCAL_PERIOD_12_PER_YEAR",
                  **years("IS_FIRST_DAY_FISCAL_PERIOD", "count_if(is_first_day_fiscal_period) NOT IN (0, 12)")),
    ]
    parts += [_calendar("holiday", f"ASSOCIATION_{h.upper()}", f"holiday = '{h}' AND iso_month <> {m}")
              for h, m in (("NewYrs", 1), ("Mem", 5), ("Indep", 7), ("Lab", 9), ("Chr", 12))]
    return " UNION ".join(parts)


def _products(column, suffix, where):
    return _screen_sql("erp_products", "xmin__text__bigint", "PRODUCTS", column, suffix, where)


SCREEN_NOT_NULL_SQL = _users("FIRST_NAME", "NULL", "first_name IS NULL")
SCREEN_UNIQUE_SQL = _users(
    "EMAIL_ADDRESS", "UNIQUE",
    "email_address IN (SELECT email_address FROM erp_users WHERE email_address IS NOT NULL GROUP BY 1 HAVING count(*) > 1)",
)
SCREEN_VALID_VALUES_SQL = _orders(
    "STATUS", "VALID_VALUES",
    "status IS NOT NULL AND status NOT IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned')",
)
SCREEN_BLACKLIST_SQL = _users("FIRST_NAME", "BLACKLIST", "first_name IN ('test', 'R2D2')", "Reject")
SCREEN_RANGE_SQL = _orders("QUANTITY", "RANGE", "quantity < 1 OR quantity > 100")
SCREEN_VALUES_AT_LEAST_SQL = _products("LIST_PRICE", "VALUES_AT_LEAST", "list_price < 0.01")
SCREEN_EXACT_LENGTH_SQL = _users("ID", "LENGTH_VALUE", "length(CAST(id AS VARCHAR)) <> 8")
SCREEN_MIN_LENGTH_SQL = _users("FIRST_NAME", "LENGTH_VALUE", "length(first_name) < 3")
SCREEN_MAX_LENGTH_SQL = _orders("SHIPPING_NOTE", "LENGTH_VALUE", "length(shipping_note) > 500")
SCREEN_VALID_NAME_SQL = _users("FIRST_NAME", "VALID_NAME", "NOT regexp_full_match(first_name, '[\\sA-Za-z''-]*')")
SCREEN_DATE_RANGE_WITHIN_HISTORY_SQL = _users(
    "CREATED_AT", "DATE_RANGE_WITHIN_HISTORY",
    "created_at < TIMESTAMP '2007-04-01 00:00:00' OR created_at > TIMESTAMP '2026-07-02 00:00:00'",
)
SCREEN_COLUMN_ORDER_SQL = _orders("SHIPPED_AT", "COLUMN_ORDER", "shipped_at <= ordered_at")
SCREEN_ASSOCIATION_SQL = _users("FIRST_NAME", "ASSOCIATION_ANN", "first_name = 'Ann' AND is_anonymous <> true")
SCREEN_STATIC_VALUE_AFTER_SQL = _products(
    "IS_ACTIVE", "STATIC_VALUE_AFTER", "discontinued_at > DATE '2000-01-01' AND is_active IS DISTINCT FROM false"
)
SCREEN_CUSTOM_SQL = _users("IS_ANONYMOUS", "ANONYMOUS_LOGIN", "is_anonymous AND last_login_at IS NOT NULL")
SCREEN_CUSTOM_AGGREGATE_SQL = _screen_sql(
    "erp_fiscal_calendars", "xmin__text__bigint", "FISCAL_CALENDARS", "HOL_IND", "HOLIDAY_SUM",
    "fiscal_year IN (SELECT fiscal_year FROM erp_fiscal_calendars GROUP BY 1 HAVING coalesce(sum(hol_ind), 0) <> 55)",
    record="'Not Applicable'", subject="HOL_IND - aggregate",
)
ERROR_EVENTS_AUDIT_LEVEL_SQL = _screen_sql(
    "erp_users", "xmin", "DW_USERS_VIEW", "FIRST_NAME", "NULL", "first_name IS NULL", record="'Not Applicable'",
)
SCREEN_MATCHES_PATTERN_SQL = _products(
    "SKU", "MATCHES_PATTERN", "sku IS NOT NULL AND NOT regexp_full_match(sku, 'SKU-[0-9]{6}-[A-Z0-9]+')"
)
SCREEN_FREQUENCY_DISTRIBUTION_SQL = """
WITH c AS (SELECT currency AS v, count(*) AS n FROM erp_orders
           WHERE xmin__text__bigint IS NOT NULL AND currency IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS tot FROM c),
e AS (SELECT * FROM (VALUES ('USD', 0.65), ('EUR', 0.20), ('GBP', 0.10), ('CAD', 0.05)) x(v, share)),
s AS (SELECT coalesce(c.n / t.tot, 0) AS share, coalesce(e.share, 0) AS expected
      FROM c FULL JOIN e ON c.v = e.v CROSS JOIN t)
SELECT DISTINCT CAST(200000 AS BIGINT) AS audit_key, 'RAW_ERP_ORDERS_CURRENCY_FREQUENCY_DISTRIBUTION' AS screen_name,
       'CURRENCY - aggregate' AS error_subject, 'Not Applicable' AS record_identifier, 'Flag' AS error_event_action
FROM s WHERE abs(share - expected) > 0.02
"""
SCREEN_ROW_COUNT_RANGE_SQL = """
WITH a AS (SELECT audit_key, TRY_CAST(lowest_cdc AS BIGINT) AS lo, TRY_CAST(highest_cdc AS BIGINT) AS hi
           FROM audit_ledger WHERE entity_key = 'ORDERS'),
n AS (SELECT a.audit_key, count(o.id) AS n FROM a LEFT JOIN erp_orders o ON o.xmin__text__bigint BETWEEN a.lo AND a.hi
      GROUP BY 1)
SELECT audit_key, 'RAW_ERP_ORDERS_ROW_COUNT_RANGE' AS screen_name, 'ROW_COUNT - aggregate' AS error_subject,
       'Not Applicable' AS record_identifier, 'Flag' AS error_event_action
FROM n WHERE n < 10 OR n > 100000000
"""
SCREEN_USERS_SUITE_SQL = " UNION ".join([
    SCREEN_NOT_NULL_SQL, SCREEN_UNIQUE_SQL, SCREEN_BLACKLIST_SQL, SCREEN_MIN_LENGTH_SQL, SCREEN_VALID_NAME_SQL,
    SCREEN_DATE_RANGE_WITHIN_HISTORY_SQL, SCREEN_ASSOCIATION_SQL, SCREEN_CUSTOM_SQL,
])
SCREEN_ORDERS_SUITE_SQL = " UNION ".join([
    SCREEN_VALID_VALUES_SQL, SCREEN_RANGE_SQL, SCREEN_MAX_LENGTH_SQL, SCREEN_COLUMN_ORDER_SQL,
    _orders("USER_ID", "NULL", "user_id IS NULL"),
    _orders("CURRENCY", "VALID_VALUES", "currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP', 'CAD')"),
])
SCREEN_PRODUCTS_SUITE_SQL = " UNION ".join([
    SCREEN_VALUES_AT_LEAST_SQL, SCREEN_STATIC_VALUE_AFTER_SQL, SCREEN_MATCHES_PATTERN_SQL,
    _products("SKU", "UNIQUE", "sku IN (SELECT sku FROM erp_products WHERE sku IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
    _products("CATEGORY", "NULL", "category IS NULL"),
])
SCREEN_FISCAL_CALENDAR_SUITE_SQL = _calendar_suite_sql()
SCREEN_ORDERS_GRADED_SQL = " UNION ".join([
    _orders("QUANTITY", "UNUSUAL", "quantity NOT BETWEEN 1 AND 100"),
    _orders("QUANTITY", "IMPOSSIBLE", "quantity NOT BETWEEN 0 AND 1000", "Reject"),
    _orders("SHIPPING_NOTE", "TOO_SHORT", "length(shipping_note) < 5", "Ignore"),
    _orders("SHIPPING_NOTE", "LONG", "length(shipping_note) > 500"),
    _orders("SHIPPING_NOTE", "OVERSIZED", "length(shipping_note) > 4000", "Reject"),
])
ORDER_STREAM_SCREENS_SQL = " UNION ".join([
    SCREEN_VALID_VALUES_SQL, SCREEN_RANGE_SQL, SCREEN_MAX_LENGTH_SQL, SCREEN_COLUMN_ORDER_SQL,
])
HALT_GATE_SQL = """
SELECT x.audit_key, any_value(a.entity_key) AS entity_key, count(*) AS halt_event_count,
       count(DISTINCT x.record_identifier) AS halt_record_count
FROM error_event_log x LEFT JOIN audit_ledger a ON a.audit_key = x.audit_key
WHERE x.error_event_action = 'Halt' GROUP BY x.audit_key
"""
ERROR_EVENT_COUNTS_BY_SCREEN_SQL = """
SELECT a.entity_key, x.screen_name, x.error_event_action, count(*) AS event_count,
       count(DISTINCT (x.audit_key, x.record_identifier)) AS distinct_findings,
       count(DISTINCT x.audit_key) AS audit_count,
       count(*) FILTER (WHERE x.record_identifier = 'Not Applicable') AS audit_level_events
FROM error_event_log x LEFT JOIN audit_ledger a ON a.audit_key = x.audit_key
GROUP BY ALL
"""
