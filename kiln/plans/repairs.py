"""Going over orders again: late rows, the whole audited history, and suspended records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.columns import PASSED
from kiln.operators import audit as A
from kiln.operators import scd as D
from kiln.operators import staging as Q
from kiln.operators.events import events_to_append
from kiln.operators.screening import own_failures, own_score, screen_events
from kiln.plans import suites
from kiln.plans.audits import late_orders
from kiln.plans.common import DEFAULTS, ErpFolder, RunParameters, local_copy
from kiln.plans.staging import STAGED_AUDITS, scored_windows, stage_completed, staged_rows, staging_name, suspended_orders
from kiln.sources.entities import ORDERS
from kiln.sources.schemas import AUDIT, ERP_ORDERS, ERROR_EVENT
from kiln.sources.warehouse import Warehouse

ROW = [ORDERS.record_id, ORDERS.cdc]
REPAIRED = T.StructType([ERP_ORDERS[ORDERS.record_id], ERP_ORDERS[ORDERS.cdc], T.StructField("audit_key", T.LongType())])
STAGED_ORDERS = T.StructType([
    *ERP_ORDERS.fields, T.StructField("audit_key", T.LongType()),
    T.StructField("row_quality_score", T.StringType()), T.StructField("audit_quality_score", T.StringType()),
])


# -- rows that landed below the audited mark -----------------------------------

def _repair_audit(spark: SparkSession, ledger: DataFrame, params: RunParameters) -> DataFrame:
    """The open repair audit, or a new one keyed above every audit.

    A repair audit owns a set of rows, not a range: its bounds are null, so it
    neither moves the entity's high-water mark nor claims rows of other audits.
    """
    open_ = ledger.where(
        (F.col("entity_key") == ORDERS.entity_key) & (F.col("audit_status") == A.IN_PROCESS) & F.col("highest_cdc").isNull()
    ).collect()
    if open_:
        return spark.createDataFrame(open_[:1], AUDIT)
    key = (ledger.agg(F.max("audit_key")).first()[0] or 0) + 1
    return spark.createDataFrame(
        [(key, A.IN_PROCESS, ORDERS.cdc.upper(), ORDERS.entity_type, ORDERS.entity_key, ORDERS.schema, ORDERS.database,
          params.release, params.engine_version, params.app_version, None, None)],
        AUDIT,
    )


def repair_late_orders(spark: SparkSession, wh: Warehouse, folder: ErpFolder, params: RunParameters = DEFAULTS) -> int | None:
    """Screen and stage the late order rows not repaired yet, as one audit; return its key.

    The ledger is written first (In Process) and last (Completed).  A repair
    stopped in between goes on under the same audit: its logged events are
    not logged again, its list of rows is replaced, and its rows are staged
    unless they already are.  Without late rows there is no audit.
    """
    ledger = wh.read_snapshot("audit_ledger", AUDIT)
    audit = _repair_audit(spark, ledger, params)
    key = audit.first()["audit_key"]
    done = wh.read_partitions("repaired_orders", REPAIRED).where(F.col("audit_key") != key)
    late = late_orders(folder, ledger).join(done.select(*ROW), ROW, "left_anti").select(*ERP_ORDERS.fieldNames())
    late = late.withColumn("audit_key", F.lit(key).cast("long")).cache()
    if late.isEmpty():
        return None
    others = ledger.where(F.col("audit_key") != key)
    wh.write_snapshot("audit_ledger", others.unionByName(audit))

    screens = suites.orders_screens()
    events = screen_events(late, screens, ORDERS)
    wh.append_partitions("error_event_log", events_to_append(wh.read_partitions("error_event_log", ERROR_EVENT), events, [key]))
    wh.write_partitions("repaired_orders", late.select(*ROW, "audit_key").distinct())
    staged = wh.read_parts(staging_name(ORDERS))
    if staged is None or staged.where(F.col("audit_key") == key).isEmpty():
        scored = late.withColumn("row_quality_score", own_score(screens)).withColumn("audit_quality_score", F.lit(PASSED))
        wh.append_part(staging_name(ORDERS), Q.supersede(scored, ORDERS.record_id, [ORDERS.cdc]))
    wh.write_snapshot("audit_ledger", others.unionByName(audit.withColumn("audit_status", F.lit(A.COMPLETED))))
    late.unpersist()
    return key


def orders_late_repair(spark, data_dir):
    """The newest late row of each order that no regular audit will pick up, screened and staged."""
    wh = Warehouse.fresh(spark, "orders_late_repair", seed_dir=data_dir)
    key = repair_late_orders(spark, wh, ErpFolder(spark, data_dir))
    staged = spark.createDataFrame([], STAGED_ORDERS) if key is None else wh.read_parts(staging_name(ORDERS))
    return staged.where(F.col("audit_key").eqNullSafe(F.lit(key))).drop("audit_quality_score")


# -- the audited history under today's rules ------------------------------------

def rescreen_orders(spark: SparkSession, wh: Warehouse, folder: ErpFolder) -> DataFrame:
    """Screen every completed order audit anew and replace the staged orders.

    The findings of all audits are written before anything else changes: the
    log then takes those it lacks, and the staged table is replaced in one
    write.  Events of earlier runs stay logged but don't count.
    """
    audits = local_copy(spark, A.audits_of(wh.read_snapshot("audit_ledger", AUDIT), ORDERS.entity_key, [A.COMPLETED]))
    tagged = A.tag_windows(folder.raw(ORDERS), ORDERS.cdc, audits)
    wh.write_snapshot("rescreened_orders", screen_events(tagged, suites.orders_rescreen_screens(), ORDERS))
    found = wh.read_snapshot("rescreened_orders")
    wh.append_partitions("error_event_log", events_to_append(wh.read_partitions("error_event_log", ERROR_EVENT), found))

    kept = Q.with_audit_score(Q.reject(scored_windows(folder, ORDERS, audits, found)), found, audits)
    wh.replace_parts(staging_name(ORDERS), Q.supersede(kept, ORDERS.record_id, ["audit_key", ORDERS.cdc]))
    wh.write_snapshot(f"{staging_name(ORDERS)}_{STAGED_AUDITS}", audits.select("audit_key"))
    return staged_rows(wh, ORDERS)


def orders_history_rescreen(spark, data_dir):
    """The staged orders rebuilt from the whole audited history under today's screens."""
    wh = Warehouse.fresh(spark, "orders_history_rescreen", seed_dir=data_dir)
    return rescreen_orders(spark, wh, ErpFolder(spark, data_dir)).drop("audit_quality_score")


# -- suspended records ------------------------------------------------------------

def reprocess_suspense(spark: SparkSession, wh: Warehouse, folder: ErpFolder) -> DataFrame:
    """Judge the suspended orders on their newest source row; release those that pass.

    Each record is in ``suspense_erp_orders`` once, with the screens it fails
    now and whether it was released.  Released rows are staged first, unless
    staging holds that very row, then the new state is written, so a stopped
    run releases nothing twice.  Returns the records judged by this run.
    """
    suspended = wh.read_snapshot("suspense_erp_orders")
    if "released" in suspended.columns:
        settled, waiting = suspended.where("released"), suspended.where("NOT released")
    else:
        settled, waiting = None, suspended
    waiting = waiting.groupBy("id").agg(F.max("audit_key").alias("audit_key"))
    orders = folder.raw(ORDERS)
    newest = D.newest_per_record(orders.join(waiting.select("id"), "id", "left_semi").select(*orders.columns), "id", ORDERS.cdc)
    judged = newest.join(waiting, "id").withColumn("failed_screens", own_failures(suites.orders_screens(), ORDERS))
    judged = judged.withColumn("released", F.size("failed_screens") == 0).cache()

    release = judged.where("released").select(
        *ERP_ORDERS.fieldNames(), "audit_key", F.lit(PASSED).alias("row_quality_score"), F.lit(PASSED).alias("audit_quality_score")
    )
    staged = wh.read_parts(staging_name(ORDERS))
    if staged is not None:
        release = release.join(staged.select(*ROW, "audit_key"), [*ROW, "audit_key"], "left_anti").select(*release.columns)
    wh.append_part(staging_name(ORDERS), release)
    state = judged.select("id", "audit_key", ORDERS.cdc, "failed_screens", "released")
    wh.write_snapshot("suspense_erp_orders", state if settled is None else settled.unionByName(state))
    return state


def suspense_reprocess(spark, data_dir):
    """The suspended orders judged again on their newest source row, and which of them are released."""
    folder = ErpFolder(spark, data_dir)
    wh = Warehouse.fresh(spark, "suspense_reprocess")
    stage_completed(spark, wh, folder, ORDERS, folder.ledger(), folder.events())
    wh.write_snapshot("suspense_erp_orders", suspended_orders(folder))
    return reprocess_suspense(spark, wh, folder)


# -- reference SQL (DuckDB) for the tests -----------------------------------

# The six order screens as conditions on one row: name within the entity, condition.
_SCREENS = {
    "CURRENCY_VALID_VALUES": "currency NOT IN ('USD', 'EUR', 'GBP', 'CAD')",
    "QUANTITY_RANGE": "quantity NOT BETWEEN 1 AND 100",
    "SHIPPED_AT_COLUMN_ORDER": "shipped_at <= ordered_at",
    "SHIPPING_NOTE_LENGTH_VALUE": "length(shipping_note) > 500",
    "STATUS_VALID_VALUES": "status NOT IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned')",
    "USER_ID_NULL": "user_id IS NULL",
}
_FAILS = " OR ".join(f"coalesce({c}, false)" for c in _SCREENS.values())
_NAMES = ", ".join(f"CASE WHEN {c} THEN 'RAW_ERP_ORDERS_{n}' END" for n, c in _SCREENS.items())

ORDERS_LATE_REPAIR_SQL = f"""
SELECT *, (SELECT max(audit_key) + 1 FROM audit_ledger) AS audit_key, CASE WHEN {_FAILS} THEN 'Flag' ELSE 'Passed' END AS row_quality_score
FROM erp_orders
WHERE ordered_at >= TIMESTAMP '2026-03-02 00:00:00'
  AND xmin__text__bigint <= (SELECT max(TRY_CAST(highest_cdc AS BIGINT)) FROM audit_ledger WHERE entity_key = 'ORDERS')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY xmin__text__bigint DESC) = 1
"""

ORDERS_HISTORY_RESCREEN_SQL = f"""
WITH a AS (SELECT audit_key, TRY_CAST(lowest_cdc AS BIGINT) AS lo, TRY_CAST(highest_cdc AS BIGINT) AS hi
           FROM audit_ledger WHERE entity_key = 'ORDERS' AND audit_status = 'Completed'),
w AS (SELECT o.*, a.audit_key, coalesce({_SCREENS["QUANTITY_RANGE"]}, false) AS rejects, {_FAILS} AS fails
      FROM erp_orders o JOIN a ON o.xmin__text__bigint BETWEEN a.lo AND a.hi),
s AS (SELECT * EXCLUDE (rejects, fails),
             CASE WHEN bool_or(rejects) OVER r THEN 'Reject' WHEN bool_or(fails) OVER r THEN 'Flag' ELSE 'Passed' END AS row_quality_score
      FROM w WINDOW r AS (PARTITION BY audit_key, id))
SELECT * FROM s WHERE row_quality_score <> 'Reject'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY audit_key DESC, xmin__text__bigint DESC) = 1
"""


def suspense_reprocess_sql(suspense_sql: str) -> str:
    """The records of ``suspense_sql`` judged on their newest source row."""
    return f"""
WITH s AS (SELECT id, max(audit_key) AS audit_key FROM ({suspense_sql}) GROUP BY id),
o AS (SELECT * FROM erp_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY xmin__text__bigint DESC) = 1),
j AS (SELECT id, s.audit_key, xmin__text__bigint, list_filter([{_NAMES}], lambda x: x IS NOT NULL) AS failed_screens FROM s JOIN o USING (id))
SELECT *, len(failed_screens) = 0 AS released FROM j
"""
