"""Staging jobs: scored, filtered and superseded rows of completed audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import audit as A
from kiln.operators import staging as Q
from kiln.plans.common import ErpFolder, local_copy
from kiln.sources.entities import FISCAL_CALENDARS, ORDERS, PRODUCTS, USERS, Source
from kiln.sources.warehouse import Warehouse

STAGED_AUDITS = "staged_audits"
# Staged parts are rewritten as one when there are more than this many.
MOST_PARTS = 30


def scored_windows(folder: ErpFolder, source: Source, audits: DataFrame, events: DataFrame) -> DataFrame:
    """Rows of the audits' windows with ``audit_key`` and ``row_quality_score``."""
    tagged = A.tag_windows(folder.raw(source), source.cdc, audits)
    return Q.score_rows(tagged, A.of_audits(events, audits), source.record_id)


def staged_batches(folder: ErpFolder, source: Source, audits: DataFrame, events: DataFrame) -> DataFrame:
    """Batches of the given audits: scored, rejected rows dropped, audit score added."""
    scored = scored_windows(folder, source, audits, events)
    return Q.with_audit_score(Q.reject(scored), A.of_audits(events, audits), audits)


def staging_name(source: Source) -> str:
    return f"staging_{source.table}"


def staged_rows(wh: Warehouse, source: Source) -> DataFrame | None:
    """The staged table of ``source``: each record's newest row over all parts."""
    rows = wh.read_parts(staging_name(source))
    # A single part holds each record once.
    if rows is None or wh.part_count(staging_name(source)) == 1:
        return rows
    return Q.supersede(rows, source.record_id, ["audit_key", source.cdc])


def stage_completed(
    spark: SparkSession, wh: Warehouse, folder: ErpFolder, source: Source, ledger: DataFrame, events: DataFrame
) -> DataFrame:
    """Stage every completed, not yet staged audit of ``source``; return the staged table.

    All pending audits are staged in one pass (equal to staging them one by
    one, oldest first, since superseding keeps the newest audit's row) and
    written as one new part, so a daily load writes only that day's rows.
    The list of staged audits is written after it; a rerun after a stop
    between the two leaves out the audits that the parts hold.
    """
    name = staging_name(source)
    parts = wh.read_parts(name)
    done = wh.read_snapshot(f"{name}_{STAGED_AUDITS}", "audit_key bigint")
    completed = A.audits_of(ledger, source.entity_key, [A.COMPLETED])
    pending = completed if done is None else completed.join(done, "audit_key", "left_anti")
    if parts is not None:
        pending = pending.join(parts.select("audit_key").distinct(), "audit_key", "left_anti")
    # Pending audits are ledger rows: fetched once, then reused without rescans.
    pending = local_copy(spark, pending)
    if pending.isEmpty() and parts is not None:
        return staged_rows(wh, source)
    batch = staged_batches(folder, source, pending, events)
    wh.append_part(name, Q.supersede(batch, source.record_id, ["audit_key", source.cdc]))
    applied = pending.select("audit_key") if done is None else done.unionByName(pending.select("audit_key"))
    wh.write_snapshot(f"{name}_{STAGED_AUDITS}", applied.distinct())
    if wh.part_count(name) > MOST_PARTS:
        wh.replace_parts(name, staged_rows(wh, source))
    return staged_rows(wh, source)


def _stage_job(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    folder = ErpFolder(spark, data_dir)
    wh = Warehouse.fresh(spark, f"stage_{source.table}", seed_dir=None)
    return stage_completed(spark, wh, folder, source, folder.ledger(), folder.events())


def stage_users_quality(spark, data_dir):
    """Every completed user audit staged: scored, rejected rows dropped, newest version per user."""
    return _stage_job(spark, data_dir, USERS)


def stage_orders_quality(spark, data_dir):
    """Every completed order audit staged: scored, rejected rows dropped, newest version per order."""
    return _stage_job(spark, data_dir, ORDERS)


def stage_fiscal_calendar_quality(spark, data_dir):
    """Every completed calendar audit staged: scored, rejected days dropped, newest version per id."""
    return _stage_job(spark, data_dir, FISCAL_CALENDARS)


def stage_row_score(spark, data_dir):
    """Order rows of every order audit's window with their worst event action."""
    folder = ErpFolder(spark, data_dir)
    audits = A.audits_of(folder.ledger(), ORDERS.entity_key)
    return scored_windows(folder, ORDERS, audits, folder.events())


def stage_reject(spark, data_dir):
    """The scored order rows without those whose worst event rejects them."""
    return Q.reject(stage_row_score(spark, data_dir))


def stage_audit_score(spark, data_dir):
    """Per order audit: Flagged when it has an audit-level event, else Passed."""
    folder = ErpFolder(spark, data_dir)
    audits = A.audits_of(folder.ledger(), ORDERS.entity_key)
    return Q.audit_scores(folder.events(), audits)


def append_windows(wh: Warehouse, folder: ErpFolder, audits: DataFrame, events: DataFrame) -> DataFrame:
    """Append every scored, unrejected order row of the audits that ``order_windows`` lacks."""
    held = wh.read_parts("order_windows")
    if held is not None:
        audits = audits.join(held.select("audit_key").distinct(), "audit_key", "left_anti")
    audits = local_copy(folder.spark, audits)
    if held is None or not audits.isEmpty():
        wh.append_part("order_windows", staged_batches(folder, ORDERS, audits, events))
    return wh.read_parts("order_windows")


def stage_append(spark, data_dir):
    """Each completed order audit's scored rows appended to staging exactly once.

    The load is replayed: the second pass scores and writes only audits whose
    window left no row, and adds nothing.
    """
    folder = ErpFolder(spark, data_dir)
    wh = Warehouse.fresh(spark, "stage_append")
    completed = A.audits_of(folder.ledger(), ORDERS.entity_key, [A.COMPLETED])
    append_windows(wh, folder, completed, folder.events())
    return append_windows(wh, folder, completed, folder.events())


def stage_supersede(spark, data_dir):
    """The newest staged version of each product over its completed audits."""
    folder = ErpFolder(spark, data_dir)
    completed = A.audits_of(folder.ledger(), PRODUCTS.entity_key, [A.COMPLETED])
    tagged = A.tag_windows(folder.raw(PRODUCTS), PRODUCTS.cdc, completed)
    return Q.supersede(tagged, PRODUCTS.record_id, ["audit_key", PRODUCTS.cdc])


def stage_latest_batch(spark, data_dir):
    """Rows of the newest staged user audit: the input of a customer dimension load."""
    staged = stage_users_quality(spark, data_dir)
    return Q.latest_batch(
        staged, ["id", "created_at", "updated_at", "last_login_at", "first_name", "last_name", "email_address", "is_anonymous"]
    )


def suspended_orders(folder: ErpFolder) -> DataFrame:
    """Order records that an audit rejected, with the screens they failed in it."""
    audits = A.audits_of(folder.ledger(), ORDERS.entity_key)
    tagged = A.tag_windows(folder.raw(ORDERS).select(ORDERS.record_id, ORDERS.cdc), ORDERS.cdc, audits)
    return Q.suspense(tagged, folder.events(), ORDERS.record_id, ORDERS.cdc)


def stage_suspense(spark, data_dir):
    """Rejected order records with the screens they failed, written as a table."""
    wh = Warehouse.fresh(spark, "stage_suspense")
    wh.write_snapshot("suspense_erp_orders", suspended_orders(ErpFolder(spark, data_dir)))
    return wh.read_snapshot("suspense_erp_orders")


# -- reference SQL (DuckDB) for the tests -----------------------------------

def _scored_sql(table: str, cdc: str, entity: str, statuses: str | None) -> str:
    """Window rows of an entity's audits with their worst event action."""
    status = f"AND a.audit_status IN ({statuses})" if statuses else ""
    return f"""
WITH a AS (SELECT audit_key, TRY_CAST(lowest_cdc AS BIGINT) AS lo, TRY_CAST(highest_cdc AS BIGINT) AS hi
           FROM audit_ledger a WHERE entity_key = '{entity}' {status}),
worst AS (
  SELECT audit_key, record_identifier,
         arg_min(error_event_action, CASE error_event_action WHEN 'Halt' THEN 1 WHEN 'Reject' THEN 2
                                     WHEN 'Flag' THEN 3 WHEN 'Ignore' THEN 4 ELSE 5 END) AS worst
  FROM error_event_log GROUP BY 1, 2
)
SELECT s.*, a.audit_key, coalesce(w.worst, 'Passed') AS row_quality_score
FROM {table} s JOIN a ON s.{cdc} BETWEEN a.lo AND a.hi
LEFT JOIN worst w ON w.audit_key = a.audit_key AND w.record_identifier = CAST(s.id AS VARCHAR)
"""


def _staged_sql(table: str, cdc: str, entity: str) -> str:
    return f"""
WITH scored AS ({_scored_sql(table, cdc, entity, "'Completed'")}),
level AS (SELECT DISTINCT audit_key FROM error_event_log WHERE record_identifier = 'Not Applicable'),
kept AS (
  SELECT scored.*, CASE WHEN level.audit_key IS NULL THEN 'Passed' ELSE 'Flagged' END AS audit_quality_score
  FROM scored LEFT JOIN level USING (audit_key)
  WHERE row_quality_score <> 'Reject'
)
SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY id ORDER BY audit_key DESC, {cdc} DESC) = 1
"""


STAGE_USERS_QUALITY_SQL = _staged_sql("erp_users", "xmin", "DW_USERS_VIEW")
STAGE_ORDERS_QUALITY_SQL = _staged_sql("erp_orders", "xmin__text__bigint", "ORDERS")
STAGE_FISCAL_CALENDAR_QUALITY_SQL = _staged_sql("erp_fiscal_calendars", "xmin__text__bigint", "FISCAL_CALENDARS")
STAGE_ROW_SCORE_SQL = _scored_sql("erp_orders", "xmin__text__bigint", "ORDERS", None)
STAGE_REJECT_SQL = f"SELECT * FROM ({STAGE_ROW_SCORE_SQL}) WHERE row_quality_score <> 'Reject'"
STAGE_AUDIT_SCORE_SQL = """
SELECT a.audit_key,
       CASE WHEN count(x.audit_key) > 0 THEN 'Flagged' ELSE 'Passed' END AS audit_quality_score,
       count(x.audit_key) AS audit_level_event_count
FROM audit_ledger a LEFT JOIN error_event_log x
  ON x.audit_key = a.audit_key AND x.record_identifier = 'Not Applicable'
WHERE a.entity_key = 'ORDERS' GROUP BY a.audit_key
"""
STAGE_APPEND_SQL = f"""
WITH scored AS ({_scored_sql("erp_orders", "xmin__text__bigint", "ORDERS", "'Completed'")}),
level AS (SELECT DISTINCT audit_key FROM error_event_log WHERE record_identifier = 'Not Applicable')
SELECT scored.* EXCLUDE (audit_key, row_quality_score), scored.audit_key, row_quality_score,
       CASE WHEN level.audit_key IS NULL THEN 'Passed' ELSE 'Flagged' END AS audit_quality_score
FROM scored LEFT JOIN level USING (audit_key)
WHERE row_quality_score <> 'Reject'
"""
STAGE_SUPERSEDE_SQL = """
WITH a AS (SELECT audit_key, TRY_CAST(lowest_cdc AS BIGINT) AS lo, TRY_CAST(highest_cdc AS BIGINT) AS hi
           FROM audit_ledger WHERE entity_key = 'PRODUCTS' AND audit_status = 'Completed')
SELECT p.*, a.audit_key FROM erp_products p JOIN a ON p.xmin__text__bigint BETWEEN a.lo AND a.hi
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY a.audit_key DESC, p.xmin__text__bigint DESC) = 1
"""
STAGE_LATEST_BATCH_SQL = f"""
WITH staged AS ({STAGE_USERS_QUALITY_SQL})
SELECT id, created_at, updated_at, last_login_at, first_name, last_name, email_address, is_anonymous
FROM staged WHERE audit_key = (SELECT max(audit_key) FROM staged)
"""
STAGE_SUSPENSE_SQL = """
WITH a AS (SELECT audit_key, TRY_CAST(lowest_cdc AS BIGINT) AS lo, TRY_CAST(highest_cdc AS BIGINT) AS hi
           FROM audit_ledger WHERE entity_key = 'ORDERS'),
w AS (SELECT a.audit_key, o.id, max(o.xmin__text__bigint) AS xmin__text__bigint
      FROM erp_orders o JOIN a ON o.xmin__text__bigint BETWEEN a.lo AND a.hi GROUP BY 1, 2),
r AS (SELECT audit_key, record_identifier FROM error_event_log WHERE error_event_action = 'Reject'
      GROUP BY 1, 2),
s AS (SELECT audit_key, record_identifier, list_sort(list(DISTINCT screen_name)) AS failed_screens
      FROM error_event_log GROUP BY 1, 2)
SELECT w.audit_key, w.id, w.xmin__text__bigint, s.failed_screens
FROM w JOIN r ON r.audit_key = w.audit_key AND r.record_identifier = CAST(w.id AS VARCHAR)
JOIN s ON s.audit_key = w.audit_key AND s.record_identifier = CAST(w.id AS VARCHAR)
"""
