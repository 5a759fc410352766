"""Customer dimension jobs, the order fact, and surrogate keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.columns import NO_DATE_KEY, OPEN_DATE_KEY, date_key
from kiln.functions.skew import salted_join
from kiln.operators import audit as A
from kiln.operators import scd as D
from kiln.operators import staging as Q
from kiln.operators.checks import check_primary_key
from kiln.operators.keys import issue_keys, keep_or_issue
from kiln.operators.metadata import annotate_dimension, data_dictionary as dictionary_of
from kiln.plans.common import DEFAULTS, ErpFolder, RunParameters, local_copy, run_concurrently
from kiln.plans.staging import scored_windows, stage_completed, stage_orders_quality, stage_users_quality
from kiln.sources.entities import ORDERS, USERS
from kiln.sources.warehouse import Warehouse

CUSTOMER = D.CUSTOMER
CUSTOMER_BATCH = [CUSTOMER.record_id, *CUSTOMER.attributes]
# Day of the first load when replaying the user history; load n runs n days later.
REPLAY_START = date(2023, 1, 1)
APPLIED = f"audit_key bigint, {D.LOAD} bigint, {D.AS_OF} date, snapshot int"
# Changes landed at or below this CDC value form the first of two example batches.
FIRST_BATCH_CDC = 1_500_000_000


def newest_users(users: DataFrame, upto: int | None = None) -> DataFrame:
    """Per user id, its row with the largest xmin (at most ``upto`` when given)."""
    rows = users if upto is None else users.where(F.col(USERS.cdc) <= upto)
    return D.newest_per_record(rows, USERS.record_id, USERS.cdc).select(*CUSTOMER_BATCH)


def require_primary_key(dim: DataFrame, key: str) -> None:
    """Raise when ``key`` is null or repeated in ``dim``."""
    bad = check_primary_key(dim, key).limit(5).collect()
    if bad:
        raise ValueError(f"{key} is not a primary key: {bad}")


def write_dimension(wh: Warehouse, dim: DataFrame, name: str = "dim_customer") -> DataFrame:
    wh.write_snapshot(name, dim)
    out = wh.read_snapshot(name)
    require_primary_key(out, CUSTOMER.key)
    return out


def scd_initial_load(spark: SparkSession, data_dir: str, as_of: date = date(2026, 3, 1)) -> DataFrame:
    """First load of the customer dimension: each user's newest row becomes one version."""
    users = ErpFolder(spark, data_dir).raw(USERS)
    dim = D.scd_initial_load(newest_users(users), CUSTOMER, as_of)
    return write_dimension(Warehouse.fresh(spark, "scd_initial_load"), dim)


def merged_example(spark: SparkSession, data_dir: str, first: date = date(2025, 1, 1), second: date = date(2026, 3, 1)) -> DataFrame:
    """Batch 1 (rows up to the first-batch mark) loaded, then batch 2 (newest rows) merged."""
    users = ErpFolder(spark, data_dir).raw(USERS)
    wh = Warehouse.fresh(spark, "scd_merge")
    dim1 = write_dimension(wh, D.scd_initial_load(newest_users(users, FIRST_BATCH_CDC), CUSTOMER, first))
    return write_dimension(wh, D.scd_merge(dim1, newest_users(users), CUSTOMER, second))


def scd_merge(spark, data_dir):
    """A second batch merged into the customer dimension with type 0, 1 and 2 rules."""
    return merged_example(spark, data_dir)


def scd_type2_versions(spark, data_dir):
    """Versions and validity of the tracked name, email and anonymity columns."""
    return merged_example(spark, data_dir).select(
        "id", *D.VALIDITY, "first_name", "last_name", "email_address", "is_anonymous"
    )


def scd_type1_overwrite(spark, data_dir):
    """Update and login times per version after the second batch."""
    return merged_example(spark, data_dir).select("id", "effective_date_key", "updated_at", "last_login_at")


def scd_type0_inherit(spark, data_dir):
    """Creation time per version after the second batch."""
    return merged_example(spark, data_dir).select("id", "effective_date_key", "created_at")


def dim_customer_load(spark, data_dir, as_of: date = date(2026, 3, 2), transform=None):
    """The customer model: the newest staged user audit, passed through
    ``transform`` (identity by default), loaded into the dimension."""
    staged = stage_users_quality(spark, data_dir)
    batch = Q.latest_batch(staged, CUSTOMER_BATCH)
    if transform is not None:
        batch = batch.transform(transform)
    wh = Warehouse.fresh(spark, "dim_customer_load")
    existing = wh.read_snapshot("dim_customer")
    return write_dimension(wh, D.scd_merge(existing, batch, CUSTOMER, as_of))


def applied_audits(wh: Warehouse) -> DataFrame | None:
    """Which audit went into the customer dimension by which load, and the load's date.

    Loads are recorded just before the dimension snapshot that holds them, so
    those whose snapshot was never completed don't count.
    """
    record = wh.read_snapshot("dim_customer_applied", APPLIED)
    if record is None:
        return None
    written = F.col("snapshot").isNull() | F.col("snapshot").isin(wh.versions("dim_customer"))
    return record.where(written).drop("snapshot")


def next_load(applied: DataFrame | None) -> int:
    last = None if applied is None else applied.agg(F.max(D.LOAD)).first()[0]
    return 0 if last is None else last + 1


def write_applied(wh: Warehouse, dim: DataFrame, loads: DataFrame) -> DataFrame:
    """Write ``dim`` as a new snapshot together with the record of the ``loads`` it adds.

    A load stopped at any write is either in both or in neither.
    """
    before = applied_audits(wh)
    number = F.lit(wh.next_version("dim_customer")).cast("int")
    record = loads.select("audit_key", D.LOAD, D.AS_OF, number.alias("snapshot"))
    if before is not None:
        record = record.unionByName(before.withColumn("snapshot", F.lit(None).cast("int")))
    wh.write_snapshot("dim_customer_applied", record.coalesce(1))
    return write_dimension(wh, dim)


def pending_loads(folder: ErpFolder, ledger: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Completed user audits not applied yet, numbered after the applied loads, oldest first.

    Load ``n`` is dated ``REPLAY_START + n`` days.  An audit that completes
    late gets the next number, so earlier loads keep theirs.
    """
    completed = A.audits_of(ledger, USERS.entity_key, [A.COMPLETED]).select("audit_key", "lowest_cdc", "highest_cdc")
    if applied is not None:
        completed = completed.join(applied, "audit_key", "left_anti")
    # The ledger holds one row per audit run: a small table, numbered in one task.
    number = F.lit(next_load(applied) - 1) + F.row_number().over(Window.orderBy("audit_key"))
    numbered = completed.withColumn(D.LOAD, number.cast("long"))
    return local_copy(folder.spark, numbered.withColumn(D.AS_OF, F.date_add(F.lit(REPLAY_START), F.col(D.LOAD).cast("int"))))


def replay_batches(folder: ErpFolder, loads: DataFrame, events: DataFrame) -> DataFrame:
    """The batch of each load in ``loads`` (audits with their bounds, load number and date).

    A batch is, per user id, the largest-xmin row of the audit's window that
    its events do not reject.  A row of an audit applied late is left out if
    an earlier load holds the id from a newer audit, so old values never
    replace newer ones.
    """
    kept = Q.reject(scored_windows(folder, USERS, loads, events))
    rows = kept.groupBy("audit_key", USERS.record_id).agg(
        F.max_by(F.struct(*CUSTOMER_BATCH), F.col(USERS.cdc)).alias("__r")
    ).select("audit_key", "__r.*").join(F.broadcast(loads.select("audit_key", D.LOAD, D.AS_OF)), "audit_key")
    keys = [r[0] for r in loads.orderBy(D.LOAD).select("audit_key").collect()]
    if keys != sorted(keys):
        earlier = Window.partitionBy(USERS.record_id).orderBy(D.LOAD).rowsBetween(Window.unboundedPreceding, -1)
        newest = F.coalesce(F.max("audit_key").over(earlier), F.lit(-1))
        rows = rows.withColumn("__newest", newest).where(F.col("audit_key") > F.col("__newest")).drop("__newest")
    return rows.select(D.LOAD, D.AS_OF, "audit_key", *CUSTOMER_BATCH)


def with_bounds(loads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Applied loads with the window bounds of their audits."""
    return loads.join(ledger.select("audit_key", "lowest_cdc", "highest_cdc"), "audit_key")


def replay_history(spark: SparkSession, wh: Warehouse, folder: ErpFolder, ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Apply every completed, unapplied user audit to the stored dimension.

    The pending loads are applied in one set-based pass and written as one
    snapshot with the record of applied audits, so a stopped replay resumes
    at the first audit that is not in the dimension.
    """
    applied = applied_audits(wh)
    dim = wh.read_snapshot("dim_customer")
    pending = pending_loads(folder, ledger, applied)
    first, oldest = pending.agg(F.min(D.LOAD), F.min("audit_key")).first()
    if first is None and dim is not None:
        return dim
    loads = pending
    if applied is not None and oldest is not None:
        # Newer audits already applied decide which rows of a late one still count.
        newer = with_bounds(applied.where(F.col("audit_key") > oldest), ledger)
        loads = local_copy(spark, pending.unionByName(newer))
    batches = replay_batches(folder, loads, events).where(F.col(D.LOAD) >= (first or 0)).cache()
    result = write_applied(wh, D.scd_apply(dim, batches.drop("audit_key"), CUSTOMER), pending)
    batches.unpersist()
    return result


def dim_customer_history_replay(spark, data_dir):
    """The customer dimension rebuilt by replaying every completed user audit, oldest first."""
    folder = ErpFolder(spark, data_dir)
    wh = Warehouse.fresh(spark, "dim_customer_history_replay")
    return replay_history(spark, wh, folder, folder.ledger(), folder.events())


def version_spans(dim: DataFrame, batches: DataFrame, loads: DataFrame) -> DataFrame:
    """Every state of every customer version with the first and last load after which it stood.

    ``batches`` are the rows of all replayed ``loads`` and ``dim`` the
    dimension after the last one.  A version's state changes when a later
    version expires it, or when a batch overwrites its type 1 columns, so one
    row per change replaces one copy of the dimension per load.
    """
    rid, t1 = CUSTOMER.record_id, list(CUSTOMER.type_1)
    final = loads.agg(F.max(D.LOAD)).first()[0]
    by_load = Window.partitionBy(rid).orderBy(D.LOAD)
    known = batches.select(rid, D.LOAD, F.struct(
        *[F.last(c, ignorenulls=True).over(by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(c) for c in t1]
    ).alias("__t1"))
    points = known.select("*", (~F.col("__t1").eqNullSafe(F.lag("__t1").over(by_load))).alias("__overwritten"))

    load_of = F.broadcast(loads.select(date_key(D.AS_OF).alias("effective_date_key"), F.col(D.LOAD).alias("__start")).distinct())
    fixed = [c for c in CUSTOMER.columns if c not in t1 and c not in ("expiration_date_key", "current_row_indicator")]
    versions = dim.join(load_of, "effective_date_key").select(
        *fixed, "__start", F.col("expiration_date_key").alias("__expires"),
        F.lead("__start").over(Window.partitionBy(rid).orderBy("__start")).alias("__next"),
    )
    load, start, nxt = F.col(D.LOAD), F.col("__start"), F.col("__next")
    states = versions.join(points, rid).where((load >= start) & (F.col("__overwritten") | (load == start) | load.eqNullSafe(nxt)))
    expired = F.coalesce(load >= nxt, F.lit(False))
    after = F.lead(D.LOAD).over(Window.partitionBy(CUSTOMER.key).orderBy(D.LOAD))
    return states.select(
        load.cast("int").alias("first_load"),
        F.coalesce(after - 1, F.lit(final)).cast("int").alias("last_load"),
        *fixed, F.when(expired, F.col("__expires")).otherwise(F.lit(OPEN_DATE_KEY)).cast("int").alias("expiration_date_key"),
        (~expired).alias("current_row_indicator"), "__t1.*",
    ).select("first_load", "last_load", *CUSTOMER.columns)


def dimension_after(spans: DataFrame, load: int) -> DataFrame:
    """The customer dimension as it stood after ``load``."""
    return spans.where(F.lit(load).between(F.col("first_load"), F.col("last_load"))).select(*CUSTOMER.columns)


def snapshot_history(spark: SparkSession, wh: Warehouse, folder: ErpFolder, ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Replay the pending user audits, then write the dimension's whole history as load spans."""
    dim = replay_history(spark, wh, folder, ledger, events)
    loads = local_copy(spark, with_bounds(applied_audits(wh), ledger))
    wh.write_snapshot("dim_customer_spans", version_spans(dim, replay_batches(folder, loads, events), loads))
    return wh.read_snapshot("dim_customer_spans")


def dim_customer_history_snapshots(spark, data_dir):
    """The customer dimension as it stood after every replayed load, as spans of loads."""
    folder = ErpFolder(spark, data_dir)
    wh = Warehouse.fresh(spark, "dim_customer_history_snapshots")
    return snapshot_history(spark, wh, folder, folder.ledger(), folder.events())


def apply_staged(wh: Warehouse, staged: DataFrame, ledger: DataFrame, as_of: date) -> DataFrame:
    """Merge the staged users of every completed audit not applied yet, as one load.

    The staged table keeps each user's row of the newest audit, so an old
    audit that completed late brings only users that no newer one staged.
    """
    dim, applied = wh.read_snapshot("dim_customer"), applied_audits(wh)
    pending = A.audits_of(ledger, USERS.entity_key, [A.COMPLETED]).select("audit_key")
    if applied is not None:
        pending = pending.join(applied, "audit_key", "left_anti")
    pending = local_copy(wh.spark, pending)
    if dim is not None and pending.isEmpty():
        return dim
    rows = staged.join(F.broadcast(pending), "audit_key", "left_semi").where(F.col(CUSTOMER.record_id).isNotNull())
    merged = D.scd_merge(dim, rows.select(*CUSTOMER_BATCH), CUSTOMER, as_of)
    return write_applied(wh, merged, D.dated_batch(pending, as_of, next_load(applied)))


def catch_up(
    spark: SparkSession, wh: Warehouse, folder: ErpFolder, ledger: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Stage the completed user audits of ``ledger`` and bring the dimension up to date with them."""
    return apply_staged(wh, stage_completed(spark, wh, folder, USERS, ledger, events), ledger, as_of)


def dim_customer_catch_up(
    spark, data_dir, completed_before: date = date(2026, 1, 1), as_of: date = date(2026, 3, 2)
):
    """The customer dimension loaded from the user audits completed by ``completed_before``,
    then brought up to date with those that completed later, however old they are."""
    folder = ErpFolder(spark, data_dir)
    ledger, events = folder.ledger(), folder.events()
    in_time = folder.completions().where(F.col("audit_completed_at") < F.lit(completed_before).cast("timestamp_ntz"))
    wh = Warehouse.fresh(spark, "dim_customer_catch_up")
    catch_up(spark, wh, folder, ledger.join(in_time, "audit_key", "left_semi"), events, completed_before)
    return catch_up(spark, wh, folder, ledger, events, as_of)


def dim_customer_as_of(spark, data_dir, day_key: int = 20240601):
    """Each customer's version valid on ``day_key``."""
    return D.valid_on(dim_customer_history_replay(spark, data_dir), day_key)


def orders_fact_load(spark, data_dir):
    """Order facts keyed to the customer version valid on the order date, written by date.

    Staging the orders and replaying the customer history write different
    tables, so they run side by side.  The result returned is the fact table
    as written, so the orders are joined to their customers once.
    """
    staged_orders, customers = run_concurrently(
        lambda: stage_orders_quality(spark, data_dir), lambda: dim_customer_history_replay(spark, data_dir)
    )
    orders = staged_orders.select(
        "id", "user_id", "status", "quantity", "order_total", "row_quality_score",
        date_key("ordered_at").alias("order_date_key"),
        F.coalesce(date_key("shipped_at"), F.lit(NO_DATE_KEY)).alias("ship_date_key"),
    )
    dim = customers.select(
        F.col("id").alias("__cid"), "customer_key", "effective_date_key", "expiration_date_key"
    )
    within = (F.col("order_date_key") >= F.col("effective_date_key")) & (F.col("order_date_key") <= F.col("expiration_date_key"))
    joined = salted_join(orders, dim, "user_id", "__cid", condition=within, how="left", row_hash=["id"])
    fact = joined.select(
        "id", "customer_key", "order_date_key", "ship_date_key", "status", "quantity", "order_total", "row_quality_score"
    )
    wh = Warehouse.fresh(spark, "orders_fact_load")
    wh.write_snapshot("fact_orders", fact.hint("rebalance", "order_date_key"), partition_by=["order_date_key"])
    return wh.read_snapshot("fact_orders", fact.schema).select(*fact.columns)


def surrogate_keys(spark, data_dir):
    """A key per order id: ids keyed earlier keep theirs, new ids get unused ones."""
    orders = ErpFolder(spark, data_dir).raw(ORDERS)
    earlier = orders.where(F.col(ORDERS.cdc) <= FIRST_BATCH_CDC).select("id").distinct()
    keyed = issue_keys(earlier, ["id"], "order_key")
    return keep_or_issue(orders.select("id").distinct(), keyed, "id", "order_key")


# Definitions of the customer dimension's columns.
CUSTOMER_DEFINITIONS = {
    "customer_key": "Surrogate key of one version of a customer.",
    "effective_date_key": "First day (yyyymmdd) on which this version is valid.",
    "expiration_date_key": "Last day (yyyymmdd) on which this version is valid; 99991231 while current.",
    "current_row_indicator": "True for the customer's current version.",
    "id": "Customer id in the source system.",
    "created_at": "When the customer account was created.",
    "updated_at": "When the source record last changed.",
    "last_login_at": "The customer's latest login.",
    "first_name": "Given name.",
    "last_name": "Family name.",
    "email_address": "Contact email address.",
    "is_anonymous": "True for anonymous accounts.",
}


def annotated_customer(dim: DataFrame, version: str) -> DataFrame:
    return annotate_dimension(dim, CUSTOMER, "CUSTOMER", CUSTOMER_DEFINITIONS, "One row per customer version", version)


def annotate_metadata(spark, data_dir, params: RunParameters = DEFAULTS):
    """The customer dimension (first load of the users) with a JSON description on every column."""
    users = ErpFolder(spark, data_dir).raw(USERS)
    dim = D.scd_initial_load(newest_users(users), CUSTOMER, params.as_of.date())
    return annotated_customer(dim, params.app_version)


def data_dictionary(spark, data_dir, params: RunParameters = DEFAULTS):
    """The customer dimension's columns, types and slowly changing roles as a table."""
    dim = dim_customer_load(spark, data_dir)
    return dictionary_of(spark, annotated_customer(dim, params.app_version), "CUSTOMER")


# -- reference SQL (DuckDB) for the tests -----------------------------------

_NEWEST_USERS = "SELECT * FROM erp_users {where} QUALIFY row_number() OVER (PARTITION BY id ORDER BY xmin DESC) = 1"
_DIM_COLUMNS = "id, created_at, updated_at, last_login_at, first_name, last_name, email_address, is_anonymous"

SCD_INITIAL_LOAD_SQL = f"""
WITH b AS ({_NEWEST_USERS.format(where="")})
SELECT 99999 + row_number() OVER (ORDER BY id) AS customer_key, 20260301 AS effective_date_key,
       99991231 AS expiration_date_key, true AS current_row_indicator, {_DIM_COLUMNS}
FROM b
"""

def _merge_sql(first: str, second: str, start: int, day_before: int, as_of: int) -> str:
    """``second`` merged as of ``as_of`` into a dimension loaded from ``first`` as of ``start``."""
    return f"""
WITH b1 AS ({first}),
b2 AS ({second}),
d1 AS (SELECT 99999 + row_number() OVER (ORDER BY id) AS customer_key, {_DIM_COLUMNS} FROM b1),
j AS (
  SELECT d1.*, b2.id AS bid, b2.created_at AS b_created, b2.updated_at AS b_updated, b2.last_login_at AS b_login,
         b2.first_name AS bf, b2.last_name AS bl, b2.email_address AS be, b2.is_anonymous AS ba,
         (d1.first_name IS DISTINCT FROM b2.first_name OR d1.last_name IS DISTINCT FROM b2.last_name
          OR d1.email_address IS DISTINCT FROM b2.email_address OR d1.is_anonymous IS DISTINCT FROM b2.is_anonymous)
           AND b2.id IS NOT NULL AS changed
  FROM d1 LEFT JOIN b2 ON d1.id = b2.id
),
kept AS (
  SELECT customer_key, {start} AS effective_date_key,
         CASE WHEN changed THEN {day_before} ELSE 99991231 END AS expiration_date_key,
         NOT changed AS current_row_indicator, id, created_at,
         coalesce(b_updated, updated_at) AS updated_at, coalesce(b_login, last_login_at) AS last_login_at,
         first_name, last_name, email_address, is_anonymous
  FROM j
),
fresh AS (
  SELECT id, coalesce(created_at, b_created) AS created_at, coalesce(b_updated, updated_at) AS updated_at,
         coalesce(b_login, last_login_at) AS last_login_at, bf AS first_name, bl AS last_name,
         be AS email_address, ba AS is_anonymous
  FROM j WHERE changed
  UNION ALL
  SELECT {_DIM_COLUMNS} FROM b2 WHERE id NOT IN (SELECT id FROM b1)
)
SELECT * FROM kept
UNION ALL
SELECT coalesce((SELECT max(customer_key) FROM d1), 99999) + row_number() OVER (ORDER BY id), {as_of}, 99991231, true,
       {_DIM_COLUMNS}
FROM fresh
"""


SCD_MERGE_SQL = _merge_sql(
    _NEWEST_USERS.format(where="WHERE xmin <= 1500000000"), _NEWEST_USERS.format(where=""), 20250101, 20260228, 20260301
)
SCD_TYPE2_VERSIONS_SQL = f"""
SELECT id, effective_date_key, expiration_date_key, current_row_indicator, first_name, last_name, email_address,
       is_anonymous
FROM ({SCD_MERGE_SQL})
"""
SCD_TYPE1_OVERWRITE_SQL = f"SELECT id, effective_date_key, updated_at, last_login_at FROM ({SCD_MERGE_SQL})"
SCD_TYPE0_INHERIT_SQL = f"SELECT id, effective_date_key, created_at FROM ({SCD_MERGE_SQL})"

SURROGATE_KEYS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM erp_orders),
early AS (SELECT DISTINCT id FROM erp_orders WHERE xmin__text__bigint <= 1500000000),
ek AS (SELECT id, 99999 + row_number() OVER (ORDER BY id) AS order_key FROM early)
SELECT id, order_key FROM ek
UNION ALL
SELECT id, coalesce((SELECT max(order_key) FROM ek), 99999) + row_number() OVER (ORDER BY id)
FROM ids WHERE id NOT IN (SELECT id FROM early)
"""


def dim_customer_catch_up_sql(staged_sql: str) -> str:
    """The merge of late audits; ``staged_sql`` stages all completed user audits of ``audit_ledger``."""
    in_time = """(SELECT l.* FROM audit_ledger l JOIN audit_completions c USING (audit_key)
                  WHERE c.audit_completed_at < TIMESTAMP '2026-01-01')"""
    late = f"SELECT * FROM ({staged_sql}) WHERE audit_key NOT IN (SELECT audit_key FROM {in_time})"
    return _merge_sql(staged_sql.replace("FROM audit_ledger", f"FROM {in_time}"), late, 20260101, 20260301, 20260302)


def dim_customer_load_sql(latest_batch_sql: str) -> str:
    """A first load, as of 2026-03-02, of the rows of ``latest_batch_sql``."""
    return f"""
SELECT 99999 + row_number() OVER (ORDER BY id) AS customer_key, 20260302 AS effective_date_key,
       99991231 AS expiration_date_key, true AS current_row_indicator, {_DIM_COLUMNS}
FROM ({latest_batch_sql})
"""


DATA_DICTIONARY_SQL = """
SELECT 'CUSTOMER' AS table_name, column_name, data_type, scd_type, false AS additive
FROM (VALUES ('customer_key', 'BIGINT', NULL), ('effective_date_key', 'INT', NULL), ('expiration_date_key', 'INT', NULL),
             ('current_row_indicator', 'BOOLEAN', NULL), ('id', 'BIGINT', NULL), ('created_at', 'TIMESTAMP_NTZ', 0),
             ('updated_at', 'TIMESTAMP_NTZ', 1), ('last_login_at', 'TIMESTAMP_NTZ', 1), ('first_name', 'STRING', 2),
             ('last_name', 'STRING', 2), ('email_address', 'STRING', 2), ('is_anonymous', 'BOOLEAN', 2))
     AS t(column_name, data_type, scd_type)
"""
