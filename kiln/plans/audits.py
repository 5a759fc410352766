"""Jobs over change-capture windows and the audit ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import audit as A
from kiln.plans.common import DEFAULTS, ErpFolder, RunParameters, local_copy
from kiln.sources.entities import ERP_SOURCES, ORDERS
from kiln.sources.schemas import AUDIT, AUDIT_FACT
from kiln.sources.warehouse import Warehouse


def cdc_window_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest CDC value and row count of each whole source table."""
    folder = ErpFolder(spark, data_dir)
    parts = [
        A.cdc_window_full(folder.raw(s), s.cdc).select(
            F.lit(s.entity_key).alias("entity_key"),
            F.col("lowest_cdc").cast("long"), F.col("highest_cdc").cast("long"), F.col("row_count").cast("long"),
        )
        for s in ERP_SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cdc_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest audited CDC value per database, schema, entity and entity type."""
    hw = A.high_water(ErpFolder(spark, data_dir).ledger())
    return hw.select(*A.LEDGER_KEYS, F.col("high_water").cast("long"), F.col("audit_count").cast("long"))


def entity_marks(ledger: DataFrame) -> dict[str, dict]:
    """Per entity: mark, newest entity type and newest key (a few ledger rows to the driver)."""
    return {
        r["entity_key"]: r.asDict()
        for r in A.entity_marks(ledger).collect()
    }


def cdc_window_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds and count of each source's rows strictly above its audited mark."""
    folder = ErpFolder(spark, data_dir)
    marks = {k: v["mark"] for k, v in entity_marks(folder.ledger()).items()}
    w = A.source_windows(folder.frames(), marks)
    return w.select(
        "entity_key", F.col("lowest_cdc").cast("long"), F.col("highest_cdc").cast("long"),
        F.col("new_row_count").cast("long"),
    )


def open_incremental_audits(spark: SparkSession, folder: ErpFolder, ledger: DataFrame, params: RunParameters) -> DataFrame:
    """Ledger rows opening one audit per entity with rows above its mark."""
    info = entity_marks(ledger)
    marks = {k: v["mark"] for k, v in info.items()}
    windows = A.source_windows(folder.frames(), marks)
    top = ledger.agg(F.max("audit_key")).first()[0]
    types = spark.createDataFrame(
        [(k, v["entity_type"]) for k, v in info.items()] or [("", "Table")], "entity_key string, entity_type string"
    )
    return A.open_audits(
        windows, (top or 99999) + 1, params.release, params.engine_version, params.app_version, entity_types=types
    )


def audit_open_incremental(spark: SparkSession, data_dir: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Open and append one audit per entity covering rows above its high-water mark.

    A rerun with nothing new opens nothing: the appended audits raise the marks.
    """
    folder = ErpFolder(spark, data_dir)
    wh = Warehouse.fresh(spark, "audit_open_incremental", seed_dir=data_dir)
    ledger = wh.read_snapshot("audit_ledger", AUDIT)
    opened = open_incremental_audits(spark, folder, ledger, params).cache()
    new_keys = [r[0] for r in opened.select("audit_key").collect()]
    if new_keys:
        wh.write_snapshot("audit_ledger", ledger.unionByName(opened))
    opened.unpersist()
    return wh.read_snapshot("audit_ledger", AUDIT).where(F.col("audit_key").isin(new_keys))


def audit_open_full_refresh(spark: SparkSession, data_dir: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """A new ledger with one full-refresh audit per entity spanning its whole table."""
    folder = ErpFolder(spark, data_dir)
    windows = A.source_windows(folder.frames(), None)
    opened = A.open_audits(windows, 100000, params.release, params.engine_version, params.app_version)
    wh = Warehouse.fresh(spark, "audit_open_full_refresh")
    wh.write_snapshot("audit_ledger", opened)
    return wh.read_snapshot("audit_ledger", AUDIT)


def cdc_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row tagged with the ledger audit whose window holds it."""
    folder = ErpFolder(spark, data_dir)
    audits = A.audits_of(folder.ledger(), ORDERS.entity_key)
    return A.tag_windows(folder.raw(ORDERS), ORDERS.cdc, audits)


def audit_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest In Process audit of each entity."""
    return A.audit_current(ErpFolder(spark, data_dir).ledger())


def audit_unstaged(spark: SparkSession, data_dir: str, staged_through: int = 103000) -> DataFrame:
    """Completed audits not yet staged, ranked oldest first per entity.

    ``staged_through``: the staging table holds exactly the audits up to this key.
    """
    ledger = ErpFolder(spark, data_dir).ledger()
    staged = ledger.where(F.col("audit_key") <= staged_through).select("audit_key")
    return A.audit_unstaged(ledger, staged)


def tagged_records(folder: ErpFolder, audits: DataFrame) -> DataFrame:
    """``audit_key, id, n`` over the windows of ``audits`` of every entity."""
    parts = []
    for s in ERP_SOURCES:
        mine = audits.where(F.col("entity_key") == s.entity_key)
        tagged = A.tag_windows(folder.raw(s).select(s.record_id, s.cdc), s.cdc, mine)
        parts.append(A.records_per_audit(tagged, s.record_id))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def open_audit_metrics(folder: ErpFolder, ledger: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    open_ = local_copy(folder.spark, ledger.where(F.col("audit_status") == A.IN_PROCESS))
    return A.audit_metrics(open_, tagged_records(folder, open_), A.of_audits(events, open_), as_of)


def audit_metrics(spark: SparkSession, data_dir: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Row, error and clean counts per open audit; changes no table."""
    folder = ErpFolder(spark, data_dir)
    return open_audit_metrics(folder, folder.ledger(), folder.events(), params.as_of)


def close_audits(wh: Warehouse, folder: ErpFolder, params: RunParameters) -> DataFrame:
    """Write fact rows for the open audits, then mark them Completed (last).

    A rerun after a stop adds no second fact row: audits that already have
    one are skipped, and the ledger is rewritten from all fact rows.
    """
    ledger = wh.read_snapshot("audit_ledger", AUDIT)
    events = wh.read_partitions("error_event_log", folder.events().schema)
    facts = wh.read_snapshot("audit_fact", AUDIT_FACT)
    metrics = open_audit_metrics(folder, ledger, events, params.as_of)
    if facts is not None:
        metrics = metrics.join(facts.select("audit_key"), "audit_key", "left_anti")
        all_facts = facts.unionByName(metrics)
    else:
        all_facts = metrics
    wh.write_snapshot("audit_fact", all_facts)
    facts = wh.read_snapshot("audit_fact", AUDIT_FACT)
    wh.write_snapshot("audit_ledger", A.audit_close(ledger, facts))
    return facts


def audit_close_with_metrics(spark: SparkSession, data_dir: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Count each open audit, append its fact row, and mark it Completed."""
    folder = ErpFolder(spark, data_dir)
    wh = Warehouse.fresh(spark, "audit_close_with_metrics", seed_dir=data_dir)
    open_keys = wh.read_snapshot("audit_ledger", AUDIT).where(F.col("audit_status") == A.IN_PROCESS).select("audit_key")
    keys = [r[0] for r in open_keys.collect()]
    facts = close_audits(wh, folder, params)
    return facts.where(F.col("audit_key").isin(keys))


def audit_close(spark: SparkSession, data_dir: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """The ledger rewritten with every audit that has a fact row marked Completed."""
    folder = ErpFolder(spark, data_dir)
    wh = Warehouse.fresh(spark, "audit_close", seed_dir=data_dir)
    close_audits(wh, folder, params)
    return wh.read_snapshot("audit_ledger", AUDIT)


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completed audit's window rows against records flagged, rejected and clean."""
    folder = ErpFolder(spark, data_dir)
    done = folder.ledger().where(F.col("audit_status") == A.COMPLETED)
    return A.audit_reconciliation(done, tagged_records(folder, done), folder.events())


def late_orders(folder: ErpFolder, ledger: DataFrame, landed_after: datetime = datetime(2026, 3, 2)) -> DataFrame:
    """Order rows landed after the last audit run yet at or below the audited mark."""
    mark = A.high_water(A.audits_of(ledger, ORDERS.entity_key), by=["entity_key"]).first()
    orders = folder.raw(ORDERS)
    if mark is None or mark["high_water"] is None:
        return orders.limit(0)
    return orders.where(
        (F.col("ordered_at") >= F.lit(landed_after).cast("timestamp_ntz")) & (F.col(ORDERS.cdc) <= F.lit(mark["high_water"]))
    )


def late_rows_below_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order rows that no regular audit will ever see."""
    folder = ErpFolder(spark, data_dir)
    return late_orders(folder, folder.ledger()).select("id", ORDERS.cdc, "ordered_at", "status")


def audit_window_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks in the tiling of each entity's audit windows: gaps and overlaps."""
    return A.window_continuity(ErpFolder(spark, data_dir).ledger())


# -- reference SQL (DuckDB) for the tests -----------------------------------

# Every source's CDC values under its entity key.
_SOURCE_CDC_SQL = """
    SELECT 'FISCAL_CALENDARS' AS e, id, xmin__text__bigint AS c FROM erp_fiscal_calendars
    UNION ALL SELECT 'PRODUCTS', id, xmin__text__bigint FROM erp_products
    UNION ALL SELECT 'DW_USERS_VIEW', id, xmin FROM erp_users
    UNION ALL SELECT 'ORDERS', id, xmin__text__bigint FROM erp_orders
"""

CDC_WINDOW_FULL_SQL = f"""
SELECT e AS entity_key, min(c) AS lowest_cdc, max(c) AS highest_cdc, count(*) AS row_count
FROM ({_SOURCE_CDC_SQL}) GROUP BY e
"""

CDC_HIGH_WATER_SQL = """
SELECT database_key, schema_key, entity_key, entity_type,
       max(TRY_CAST(highest_cdc AS BIGINT)) AS high_water, count(*) AS audit_count
FROM audit_ledger GROUP BY ALL
"""

_MARKS_SQL = """
    SELECT entity_key, max(TRY_CAST(highest_cdc AS BIGINT)) AS mark, arg_max(entity_type, audit_key) AS etype
    FROM audit_ledger GROUP BY entity_key
"""

CDC_WINDOW_INCREMENTAL_SQL = f"""
SELECT e AS entity_key, min(c) AS lowest_cdc, max(c) AS highest_cdc, count(*) AS new_row_count
FROM ({_SOURCE_CDC_SQL}) s LEFT JOIN ({_MARKS_SQL}) m ON m.entity_key = s.e
WHERE c IS NOT NULL AND (m.mark IS NULL OR c > m.mark)
GROUP BY e
"""

AUDIT_OPEN_INCREMENTAL_SQL = f"""
WITH w AS ({CDC_WINDOW_INCREMENTAL_SQL})
SELECT (SELECT max(audit_key) FROM audit_ledger) + row_number() OVER (ORDER BY w.entity_key) AS audit_key,
       'In Process' AS audit_status,
       CASE w.entity_key WHEN 'DW_USERS_VIEW' THEN 'XMIN' ELSE 'XMIN__TEXT__BIGINT' END AS cdc_target,
       coalesce(m.etype, 'Table') AS entity_type, w.entity_key, 'ERP' AS schema_key, 'RAW' AS database_key,
       '2026.02' AS release, '1.5.2' AS engine_version, '0.9.3' AS app_version,
       CAST(lowest_cdc AS VARCHAR) AS lowest_cdc, CAST(highest_cdc AS VARCHAR) AS highest_cdc
FROM w LEFT JOIN ({_MARKS_SQL}) m ON m.entity_key = w.entity_key
"""

AUDIT_OPEN_FULL_REFRESH_SQL = f"""
WITH w AS (SELECT e, min(c) AS lo, max(c) AS hi FROM ({_SOURCE_CDC_SQL}) WHERE c IS NOT NULL GROUP BY e)
SELECT 99999 + row_number() OVER (ORDER BY e) AS audit_key, 'In Process' AS audit_status,
       CASE e WHEN 'DW_USERS_VIEW' THEN 'XMIN' ELSE 'XMIN__TEXT__BIGINT' END AS cdc_target,
       'Table' AS entity_type, e AS entity_key, 'ERP' AS schema_key, 'RAW' AS database_key,
       '2026.02' AS release, '1.5.2' AS engine_version, '0.9.3' AS app_version,
       CAST(lo AS VARCHAR) AS lowest_cdc, CAST(hi AS VARCHAR) AS highest_cdc
FROM w
"""

CDC_SLICE_SQL = """
SELECT o.*, a.audit_key
FROM erp_orders o JOIN audit_ledger a
  ON a.entity_key = 'ORDERS'
 AND o.xmin__text__bigint BETWEEN TRY_CAST(a.lowest_cdc AS BIGINT) AND TRY_CAST(a.highest_cdc AS BIGINT)
"""

AUDIT_CURRENT_SQL = """
SELECT entity_key, max(audit_key) AS audit_key, arg_max(lowest_cdc, audit_key) AS lowest_cdc,
       arg_max(highest_cdc, audit_key) AS highest_cdc
FROM audit_ledger WHERE audit_status = 'In Process' GROUP BY entity_key
"""

AUDIT_UNSTAGED_SQL = """
SELECT entity_key, audit_key,
       CAST(row_number() OVER (PARTITION BY entity_key ORDER BY audit_key) AS INTEGER) AS pending_rank
FROM audit_ledger WHERE audit_status = 'Completed' AND audit_key > 103000
"""

AUDIT_METRICS_SQL = f"""
WITH a AS (SELECT * FROM audit_ledger WHERE audit_status = 'In Process'),
w AS (
  SELECT a.audit_key, s.id FROM a JOIN ({_SOURCE_CDC_SQL}) s
    ON s.e = a.entity_key AND s.c BETWEEN TRY_CAST(a.lowest_cdc AS BIGINT) AND TRY_CAST(a.highest_cdc AS BIGINT)
),
g AS (SELECT audit_key, count(*) AS n FROM w GROUP BY 1),
ev AS (SELECT audit_key, count(*) AS n FROM error_event_log GROUP BY 1),
cl AS (
  SELECT audit_key, count(*) AS n FROM w
  WHERE NOT EXISTS (SELECT 1 FROM error_event_log x
                    WHERE x.audit_key = w.audit_key AND x.record_identifier = CAST(w.id AS VARCHAR))
  GROUP BY 1
)
SELECT a.audit_key, coalesce(g.n, 0) AS gross_record_count,
       coalesce(g.n, 0) - coalesce(ev.n, 0) AS validated_record_count,
       coalesce(ev.n, 0) AS error_event_count, coalesce(cl.n, 0) AS clean_record_count,
       TIMESTAMP '2026-03-02 03:00:00' AS audit_completed_at, 20260302 AS audit_date_key
FROM a LEFT JOIN g USING (audit_key) LEFT JOIN ev USING (audit_key) LEFT JOIN cl USING (audit_key)
"""

AUDIT_CLOSE_SQL = """
SELECT audit_key, CASE WHEN audit_status = 'In Process' THEN 'Completed' ELSE audit_status END AS audit_status,
       cdc_target, entity_type, entity_key, schema_key, database_key, release, engine_version, app_version,
       lowest_cdc, highest_cdc
FROM audit_ledger
"""

AUDIT_RECONCILIATION_SQL = f"""
WITH a AS (SELECT * FROM audit_ledger WHERE audit_status = 'Completed'),
w AS (
  SELECT a.audit_key, s.id FROM a JOIN ({_SOURCE_CDC_SQL}) s
    ON s.e = a.entity_key AND s.c BETWEEN TRY_CAST(a.lowest_cdc AS BIGINT) AND TRY_CAST(a.highest_cdc AS BIGINT)
),
ids AS (SELECT DISTINCT audit_key, id FROM w),
marks AS (
  SELECT ids.audit_key, ids.id,
         bool_or(x.error_event_action = 'Reject') AS rejected, count(x.audit_key) > 0 AS has_event
  FROM ids LEFT JOIN error_event_log x
    ON x.audit_key = ids.audit_key AND x.record_identifier = CAST(ids.id AS VARCHAR)
  GROUP BY 1, 2
),
orphans AS (
  SELECT x.audit_key, count(*) AS n FROM error_event_log x
  WHERE x.record_identifier <> 'Not Applicable'
    AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.audit_key = x.audit_key AND CAST(ids.id AS VARCHAR) = x.record_identifier)
  GROUP BY 1
)
SELECT a.audit_key, a.entity_key,
       (SELECT count(*) FROM w WHERE w.audit_key = a.audit_key) AS window_rows,
       (SELECT count(*) FROM ids WHERE ids.audit_key = a.audit_key) AS window_ids,
       (SELECT count(*) FROM marks WHERE marks.audit_key = a.audit_key AND marks.rejected) AS rejected_ids,
       (SELECT count(*) FROM marks WHERE marks.audit_key = a.audit_key AND marks.has_event) AS event_ids,
       coalesce((SELECT n FROM orphans WHERE orphans.audit_key = a.audit_key), 0) AS orphan_events
FROM a
"""

LATE_ROWS_BELOW_HIGH_WATER_SQL = """
SELECT id, xmin__text__bigint, ordered_at, status FROM erp_orders
WHERE ordered_at >= TIMESTAMP '2026-03-02 00:00:00'
  AND xmin__text__bigint <= (SELECT max(TRY_CAST(highest_cdc AS BIGINT)) FROM audit_ledger WHERE entity_key = 'ORDERS')
"""

AUDIT_WINDOW_CONTINUITY_SQL = """
WITH a AS (SELECT entity_key, audit_key, TRY_CAST(lowest_cdc AS BIGINT) AS lo, TRY_CAST(highest_cdc AS BIGINT) AS hi
           FROM audit_ledger WHERE TRY_CAST(lowest_cdc AS BIGINT) IS NOT NULL AND TRY_CAST(highest_cdc AS BIGINT) IS NOT NULL),
p AS (SELECT entity_key, lag(audit_key) OVER w AS previous_audit_key, audit_key AS next_audit_key,
             lag(hi) OVER w AS previous_highest_cdc, lo AS next_lowest_cdc
      FROM a WINDOW w AS (PARTITION BY entity_key ORDER BY lo, audit_key))
SELECT *, next_lowest_cdc - previous_highest_cdc - 1 AS gap FROM p
WHERE previous_audit_key IS NOT NULL AND next_lowest_cdc - previous_highest_cdc - 1 <> 0
"""
