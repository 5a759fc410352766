"""One daily load, end to end.

Open audits above each entity's mark, screen the new windows, log events,
close the audits with fact rows, stop if any new audit carries a Halt event,
stage every completed audit not staged yet, and bring the customer dimension
up to date with the users they staged.

The audits a run opens are recorded before anything else is written, and the
record is cleared at the end.  A run stopped after any write is resumed by the
next call, which screens, closes and stages the recorded audits; events already
logged are not logged again.  A halted run stays on record too, so it halts again
until its audits are released.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import audit as A
from kiln.operators import staging as Q
from kiln.operators.events import events_to_append, raise_on_halt
from kiln.operators.screening import EVENT_COLUMNS, screen_events
from kiln.plans import audits, screening, suites
from kiln.plans.audits import close_audits, open_incremental_audits
from kiln.plans.common import DEFAULTS, ErpFolder, RunParameters, run_concurrently
from kiln.plans.customers import apply_staged
from kiln.plans.staging import stage_completed
from kiln.sources.entities import ERP_SOURCES, FISCAL_CALENDARS, ORDERS, PRODUCTS, USERS, Source
from kiln.sources.schemas import AUDIT, ERROR_EVENT
from kiln.sources.warehouse import Warehouse

RUN_SCREENS = {
    USERS.entity_key: lambda p: suites.users_screens(p.history_start, p.screen_as_of),
    ORDERS.entity_key: lambda p: suites.orders_screens(),
    PRODUCTS.entity_key: lambda p: suites.products_screens(),
}


#: The audits of a run that has not ended.
CURRENT_RUN = "current_run"


def run_daily_load(
    spark: SparkSession, wh: Warehouse, folder: ErpFolder, params: RunParameters = DEFAULTS, released: Collection[int] = ()
) -> list[dict]:
    """Run one load into ``wh``, or end the one that was stopped; return its audits (ledger rows as dicts).

    Audits with a Halt event are not staged unless ``released`` names them:
    this run's own raise :class:`HaltedLoad`, older ones are passed over.
    """
    ledger = wh.read_snapshot("audit_ledger", AUDIT)
    stopped = wh.read_snapshot(CURRENT_RUN, AUDIT)
    # One row per source entity.
    opened = stopped.collect() if stopped is not None else []
    if not opened:
        opened = open_incremental_audits(spark, folder, ledger, params).collect()
        if opened:
            wh.write_snapshot(CURRENT_RUN, spark.createDataFrame([r.asDict() for r in opened], AUDIT))
    if opened:
        new = spark.createDataFrame([r.asDict() for r in opened], AUDIT).join(ledger.select("audit_key"), "audit_key", "left_anti")
        if not new.isEmpty():
            wh.write_snapshot("audit_ledger", ledger.unionByName(new))

    found = []
    for row in opened:
        screens = RUN_SCREENS.get(row["entity_key"])
        if screens is None:
            continue
        src = next(s for s in ERP_SOURCES if s.entity_key == row["entity_key"])
        full = folder.raw(src)
        window = A.cdc_slice(full, src.cdc, int(row["lowest_cdc"]), int(row["highest_cdc"]), row["audit_key"])
        found.append(screen_events(window, screens(params), src, full=full))
    if found:
        allfound = found[0]
        for f in found[1:]:
            allfound = allfound.unionByName(f)
        log = wh.read_partitions("error_event_log", ERROR_EVENT)
        keys = [r["audit_key"] for r in opened]
        wh.append_partitions("error_event_log", events_to_append(log, allfound, keys))

    close_audits(wh, folder, params)

    events = wh.read_partitions("error_event_log", ERROR_EVENT)
    if opened:
        keys = spark.createDataFrame([(r["audit_key"],) for r in opened], "audit_key bigint")
        raise_on_halt(events, keys.where(~F.col("audit_key").isin(list(released))))

    halted = events.where((F.col("error_event_action") == "Halt") & ~F.col("audit_key").isin(list(released)))
    ledger = wh.read_snapshot("audit_ledger", AUDIT).join(halted.select("audit_key").distinct(), "audit_key", "left_anti")
    ledger = ledger.select(*AUDIT.fieldNames())
    # Each entity stages into its own tables, so the four run side by side.
    entities = (FISCAL_CALENDARS, PRODUCTS, USERS, ORDERS)
    staged = run_concurrently(*[
        (lambda src=src: stage_completed(spark, wh, folder, src, ledger, events)) for src in entities
    ])
    staged_users = staged[entities.index(USERS)]

    apply_staged(wh, staged_users, ledger, params.as_of.date())
    if opened:
        wh.write_snapshot(CURRENT_RUN, spark.createDataFrame([], AUDIT))
    return [r.asDict() for r in opened]


def load_summary(spark: SparkSession, wh: Warehouse, folder: ErpFolder, opened: list[dict]) -> DataFrame:
    """Per opened audit: bounds, window rows, distinct events logged and records staged."""
    schema = ("entity_key string, lowest_cdc bigint, highest_cdc bigint, gross_record_count bigint, "
              "error_event_count bigint, staged_rows bigint")
    if not opened:
        return spark.createDataFrame([], schema)
    audits = spark.createDataFrame(
        [(r["audit_key"], r["entity_key"], int(r["lowest_cdc"]), int(r["highest_cdc"])) for r in opened],
        "audit_key bigint, entity_key string, lowest_cdc bigint, highest_cdc bigint",
    )
    events = wh.read_partitions("error_event_log", ERROR_EVENT).join(audits.select("audit_key"), "audit_key", "left_semi")
    windows = None
    for r in opened:
        src: Source = next(s for s in ERP_SOURCES if s.entity_key == r["entity_key"])
        w = A.cdc_slice(
            folder.raw(src).select(F.col(src.record_id).alias("id"), src.cdc), src.cdc,
            int(r["lowest_cdc"]), int(r["highest_cdc"]), r["audit_key"],
        ).select("audit_key", "id")
        windows = w if windows is None else windows.unionByName(w)
    records = A.records_per_audit(windows)
    kept = Q.reject(Q.score_rows(records, events, "id"))
    gross = records.groupBy("audit_key").agg(F.sum("n").alias("gross_record_count"))
    staged = kept.groupBy("audit_key").agg(F.count(F.lit(1)).alias("staged_rows"))
    logged = events.select(*EVENT_COLUMNS).distinct().groupBy("audit_key").agg(F.count(F.lit(1)).alias("error_event_count"))
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("gross_record_count", "error_event_count", "staged_rows")]
    return (
        audits.join(gross, "audit_key", "left").join(logged, "audit_key", "left").join(staged, "audit_key", "left")
        .select("entity_key", "lowest_cdc", "highest_cdc", *z)
    )


def daily_load_run(spark: SparkSession, data_dir: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """One daily load into a fresh warehouse seeded from ``data_dir``; one row per audit opened."""
    folder = ErpFolder(spark, data_dir)
    wh = Warehouse.fresh(spark, "daily_load_run", seed_dir=data_dir)
    opened = run_daily_load(spark, wh, folder, params)
    return load_summary(spark, wh, folder, opened)


# -- reference SQL (DuckDB) for the tests -----------------------------------

def _daily_load_sql() -> str:
    def in_window(suite_sql: str, cdc: str, entity: str) -> str:
        mark = f"(SELECT max(TRY_CAST(highest_cdc AS BIGINT)) FROM audit_ledger WHERE entity_key = '{entity}')"
        return suite_sql.replace(f"WHERE {cdc} IS NOT NULL AND", f"WHERE {cdc} > coalesce({mark}, -9223372036854775808) AND")

    users = in_window(screening.SCREEN_USERS_SUITE_SQL, "xmin", "DW_USERS_VIEW")
    orders = in_window(screening.SCREEN_ORDERS_SUITE_SQL, "xmin__text__bigint", "ORDERS")
    products = in_window(screening.SCREEN_PRODUCTS_SUITE_SQL, "xmin__text__bigint", "PRODUCTS")
    return f"""
WITH w AS ({audits.CDC_WINDOW_INCREMENTAL_SQL}),
ev AS (
  SELECT 'DW_USERS_VIEW' AS entity_key, * FROM ({users})
  UNION ALL SELECT 'ORDERS', * FROM ({orders})
  UNION ALL SELECT 'PRODUCTS', * FROM ({products})
),
marks AS ({audits._MARKS_SQL}),
rows AS (
  SELECT e AS entity_key, id, c FROM ({audits._SOURCE_CDC_SQL}) s LEFT JOIN marks m ON m.entity_key = s.e
  WHERE c IS NOT NULL AND (m.mark IS NULL OR c > m.mark)
),
staged AS (
  SELECT entity_key, count(DISTINCT id) AS n FROM rows r
  WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.entity_key = r.entity_key AND ev.record_identifier = CAST(r.id AS VARCHAR)
                    AND ev.error_event_action = 'Reject')
  GROUP BY 1
)
SELECT w.entity_key, w.lowest_cdc, w.highest_cdc, w.new_row_count AS gross_record_count,
       (SELECT count(*) FROM ev WHERE ev.entity_key = w.entity_key) AS error_event_count,
       coalesce(staged.n, 0) AS staged_rows
FROM w LEFT JOIN staged USING (entity_key)
"""


DAILY_LOAD_RUN_SQL = _daily_load_sql()
