"""Marts and trend reports over the staged and audited data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.columns import NOT_APPLICABLE, decimal_long
from kiln.operators import audit as A
from kiln.plans.audits import tagged_records
from kiln.plans.common import ErpFolder, local_copy, run_concurrently
from kiln.plans.staging import stage_fiscal_calendar_quality, stage_orders_quality
from kiln.sources.warehouse import Warehouse

# Orders that bring no revenue.
UNSOLD = ["cancelled", "returned"]


def sales_by_period(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales per fiscal period and currency beside the same period a year before.

    A date listed twice in the calendar counts once (smallest id), so no order
    is counted twice.  Orders on dates outside the calendar form rows with a
    null year and period.
    """
    days = calendar.groupBy("date").agg(F.min_by(F.struct("fiscal_year", "fiscal_period"), "id").alias("__d")).select("date", "__d.*")
    sold = orders.where(F.col("status").isNull() | ~F.col("status").isin(UNSOLD)).select(
        F.to_date("ordered_at").alias("date"), F.upper("currency").alias("currency"), "quantity", "order_total"
    )
    period = ["fiscal_year", "fiscal_period", "currency"]
    # The calendar has one row per day of history, whatever the number of orders.
    sales = sold.join(F.broadcast(days), "date", "left").groupBy(*period).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum("order_total").cast("decimal(24,2)").alias("revenue"),
    )
    year_before = Window.partitionBy("fiscal_period", "currency").orderBy("fiscal_year").rangeBetween(-1, -1)
    known = F.col("fiscal_year").isNotNull() & F.col("fiscal_period").isNotNull()
    return sales.withColumn("revenue_year_before", F.when(known, F.max("revenue").over(year_before)))


def mart_sales_by_fiscal_period(spark, data_dir):
    """Sales per fiscal period and currency from the staged orders, written as a mart table."""
    orders, calendar = run_concurrently(
        lambda: stage_orders_quality(spark, data_dir), lambda: stage_fiscal_calendar_quality(spark, data_dir)
    )
    wh = Warehouse.fresh(spark, "mart_sales_by_fiscal_period")
    wh.write_snapshot("mart_sales_by_fiscal_period", sales_by_period(orders, calendar))
    return wh.read_snapshot("mart_sales_by_fiscal_period")


def scorecard(audits: DataFrame, records: DataFrame, events: DataFrame) -> DataFrame:
    """Rows, failing records and reject rate per entity and month of its audits.

    ``audits`` has ``audit_key, entity_key, month``; ``records`` is
    :func:`kiln.operators.audit.records_per_audit` over their windows.  A
    record is reduced to one row per entity and month before it is counted,
    so it counts once however many audits, versions or events it has.
    """
    group = ["entity_key", "month"]
    months = F.broadcast(audits.select("audit_key", *group))
    failed = (
        events.select("audit_key", decimal_long("record_identifier").alias("id"), "error_event_action")
        .where(F.col("id").isNotNull())
        .groupBy("audit_key", "id")
        .agg(F.lit(True).alias("__failed"), F.max(F.col("error_event_action") == "Reject").alias("__rejected"))
    )
    per_record = records.join(failed, ["audit_key", "id"], "left").join(months, "audit_key").groupBy(*group, "id").agg(
        F.sum("n").alias("n"), F.max("__failed").alias("__failed"), F.max("__rejected").alias("__rejected")
    )
    is_record = F.col("id").isNotNull()
    rows = per_record.groupBy(*group).agg(
        F.sum("n").alias("window_rows"), F.count_if(is_record).alias("window_records"),
        F.count_if(F.col("__failed")).alias("failing_records"), F.count_if(F.col("__rejected")).alias("rejected_records"),
    )
    whole = events.where(F.col("record_identifier") == NOT_APPLICABLE).groupBy("audit_key").agg(F.count(F.lit(1)).alias("__whole"))
    per_month = audits.join(whole, "audit_key", "left").groupBy(*group).agg(
        F.count(F.lit(1)).alias("audit_count"), F.sum("__whole").alias("audit_level_events")
    )
    same = [per_month[c].eqNullSafe(rows[c]) for c in group]
    joined = per_month.join(F.broadcast(rows), same[0] & same[1], "left").drop(*[rows[c] for c in group])

    def number(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")
    counts = ["audit_count", "window_rows", "window_records", "failing_records", "rejected_records"]
    rate = F.when(number("window_records") > 0, number("rejected_records") / number("window_records"))
    return joined.select(
        *group, *[number(c).alias(c) for c in counts], rate.cast("double").alias("reject_rate"),
        number("audit_level_events").alias("audit_level_events"),
    )


def quality_scorecard(spark, data_dir):
    """Monthly data-quality trend of every source entity over its completed audits."""
    folder = ErpFolder(spark, data_dir)
    done = folder.ledger().where(F.col("audit_status") == A.COMPLETED)
    month = F.date_format("audit_completed_at", "yyyy-MM").alias("month")
    audits = local_copy(spark, done.join(folder.completions(), "audit_key", "left").select(
        "audit_key", "entity_key", "lowest_cdc", "highest_cdc", month
    ))
    return scorecard(audits, tagged_records(folder, audits), A.of_audits(folder.events(), audits))


# -- reference SQL (DuckDB) for the tests -----------------------------------

def mart_sales_sql(orders_sql: str, calendar_sql: str) -> str:
    """Sales of the staged orders of ``orders_sql`` on the staged calendar of ``calendar_sql``."""
    return f"""
WITH c AS (SELECT date, fiscal_year, fiscal_period FROM ({calendar_sql})
           QUALIFY row_number() OVER (PARTITION BY date ORDER BY id) = 1),
s AS (SELECT fiscal_year, fiscal_period, upper(currency) AS currency, count(*) AS order_count, sum(quantity) AS units,
             sum(order_total) AS revenue
      FROM ({orders_sql}) o LEFT JOIN c ON c.date = CAST(o.ordered_at AS DATE)
      WHERE status IS NULL OR status NOT IN ('cancelled', 'returned') GROUP BY 1, 2, 3)
SELECT s.*, b.revenue AS revenue_year_before
FROM s LEFT JOIN s b ON b.fiscal_period = s.fiscal_period AND b.fiscal_year = s.fiscal_year - 1
                    AND b.currency IS NOT DISTINCT FROM s.currency
"""


QUALITY_SCORECARD_SQL = """
WITH a AS (SELECT l.audit_key, entity_key, strftime(audit_completed_at, '%Y-%m') AS month,
                  TRY_CAST(lowest_cdc AS BIGINT) AS lo, TRY_CAST(highest_cdc AS BIGINT) AS hi
           FROM audit_ledger l LEFT JOIN audit_completions USING (audit_key) WHERE audit_status = 'Completed'),
src AS (SELECT 'FISCAL_CALENDARS' AS e, id, xmin__text__bigint AS c FROM erp_fiscal_calendars
        UNION ALL SELECT 'PRODUCTS', id, xmin__text__bigint FROM erp_products
        UNION ALL SELECT 'DW_USERS_VIEW', id, xmin FROM erp_users
        UNION ALL SELECT 'ORDERS', id, xmin__text__bigint FROM erp_orders),
x AS (SELECT audit_key, record_identifier, bool_or(error_event_action = 'Reject') AS rejected FROM error_event_log GROUP BY 1, 2),
w AS (SELECT a.entity_key, a.month, src.id, x.audit_key IS NOT NULL AS failed, coalesce(x.rejected, false) AS rejected
      FROM a JOIN src ON src.e = a.entity_key AND src.c BETWEEN a.lo AND a.hi
      LEFT JOIN x ON x.audit_key = a.audit_key AND x.record_identifier = CAST(src.id AS VARCHAR)),
g AS (SELECT entity_key, month, count(*) AS window_rows, count(DISTINCT id) AS window_records,
             count(DISTINCT id) FILTER (failed) AS failing_records, count(DISTINCT id) FILTER (rejected) AS rejected_records
      FROM w GROUP BY ALL),
m AS (SELECT entity_key, month, count(*) AS audit_count,
             sum((SELECT count(*) FROM error_event_log v WHERE v.audit_key = a.audit_key AND record_identifier = 'Not Applicable')) AS whole
      FROM a GROUP BY ALL)
SELECT m.entity_key, m.month, audit_count, coalesce(window_rows, 0) AS window_rows, coalesce(window_records, 0) AS window_records,
       coalesce(failing_records, 0) AS failing_records, coalesce(rejected_records, 0) AS rejected_records,
       CASE WHEN window_records > 0 THEN rejected_records / window_records END AS reject_rate, whole AS audit_level_events
FROM m LEFT JOIN g ON g.entity_key = m.entity_key AND g.month IS NOT DISTINCT FROM m.month
"""
