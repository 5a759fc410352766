"""Audits: change-capture windows, the audit ledger, and audit facts.

An audit owns the closed interval ``[lowest_cdc, highest_cdc]`` of one
entity's CDC column.  The ledger stores the bounds as decimal text; every
comparison here reads them as numbers first, so ``'1000'`` beats ``'999'``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.columns import date_key_of, decimal_long
from kiln.sources.entities import Source
from kiln.sources.schemas import AUDIT

IN_PROCESS = "In Process"
COMPLETED = "Completed"
AUDIT_COLUMNS = AUDIT.fieldNames()
LEDGER_KEYS = ("database_key", "schema_key", "entity_key", "entity_type")

# Largest number of range buckets a window-tagging join spreads the audits over.
TAG_BUCKETS = 4096
# Up to this many windows are pushed to the scan as separate ranges.
PUSHED_RANGES = 32
# Up to this many audit keys are applied as a literal IN list (partition pruning).
LITERAL_KEYS = 1000


def bound(text: str, cdc_type: str = "bigint"):
    """A ledger bound read as a number (the column type of the CDC value)."""
    return F.col(text).try_cast(cdc_type)


# -- windows -----------------------------------------------------------------

def cdc_window_full(df: DataFrame, cdc: str) -> DataFrame:
    """Lowest and highest CDC value of the whole table, and its row count."""
    return df.agg(
        F.min(cdc).alias("lowest_cdc"), F.max(cdc).alias("highest_cdc"), F.count(F.lit(1)).alias("row_count")
    )


def high_water(ledger: DataFrame, by: Sequence[str] = LEDGER_KEYS, cdc_type: str = "bigint") -> DataFrame:
    """Largest audited CDC value per group, whatever the audit's status."""
    return ledger.groupBy(*by).agg(
        F.max(bound("highest_cdc", cdc_type)).alias("high_water"),
        F.count(F.lit(1)).alias("audit_count"),
    )


def entity_marks(ledger: DataFrame, cdc_type: str = "bigint") -> DataFrame:
    """Per entity: its mark over every audit, newest audit's entity type, newest key."""
    return ledger.groupBy("entity_key").agg(
        F.max(bound("highest_cdc", cdc_type)).alias("mark"),
        F.max_by("entity_type", "audit_key").alias("entity_type"),
        F.max("audit_key").alias("newest_audit_key"),
    )


def cdc_window_above(df: DataFrame, cdc: str, mark) -> DataFrame:
    """Bounds and count of rows strictly above ``mark`` (all non-null rows if None).

    ``mark`` is a literal, so the filter reaches the Parquet scan and row
    groups below the mark are skipped by their statistics.
    """
    rows = df.where(F.col(cdc).isNotNull()) if mark is None else df.where(F.col(cdc) > F.lit(mark))
    return rows.agg(
        F.min(cdc).alias("lowest_cdc"), F.max(cdc).alias("highest_cdc"), F.count(F.lit(1)).alias("new_row_count")
    )


def source_windows(frames: dict[Source, DataFrame], marks: dict[str, object] | None) -> DataFrame:
    """One row per source with new rows: entity_key, cdc_target, bounds and count.

    ``marks`` maps entity keys to their high-water mark; None (or a missing
    entity) means a full refresh with no floor.
    """
    parts = []
    for src, df in frames.items():
        mark = None if marks is None else marks.get(src.entity_key)
        w = cdc_window_above(df, src.cdc, mark).select(
            F.lit(src.entity_key).alias("entity_key"),
            F.lit(src.cdc.upper()).alias("cdc_target"),
            "lowest_cdc",
            "highest_cdc",
            "new_row_count",
        )
        parts.append(w)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("new_row_count") > 0)


def open_audits(
    windows: DataFrame,
    first_key: int,
    release: str,
    engine_version: str,
    app_version: str,
    entity_types: DataFrame | None = None,
    default_entity_type: str = "Table",
    schema_key: str = "ERP",
    database_key: str = "RAW",
) -> DataFrame:
    """Ledger rows for new windows: keyed from ``first_key`` in entity order, In Process.

    ``windows`` has one row per entity (a handful of rows), so the key
    numbering window below runs over that small table only.
    """
    w = windows
    if entity_types is not None:
        w = w.join(F.broadcast(entity_types.select("entity_key", "entity_type")), "entity_key", "left")
        etype = F.coalesce(F.col("entity_type"), F.lit(default_entity_type))
    else:
        etype = F.lit(default_entity_type)
    order = Window.orderBy("entity_key")
    return w.select(
        (F.lit(first_key - 1) + F.row_number().over(order)).cast("long").alias("audit_key"),
        F.lit(IN_PROCESS).alias("audit_status"),
        F.col("cdc_target"),
        etype.alias("entity_type"),
        F.col("entity_key"),
        F.lit(schema_key).alias("schema_key"),
        F.lit(database_key).alias("database_key"),
        F.lit(release).alias("release"),
        F.lit(engine_version).alias("engine_version"),
        F.lit(app_version).alias("app_version"),
        F.col("lowest_cdc").cast("string").alias("lowest_cdc"),
        F.col("highest_cdc").cast("string").alias("highest_cdc"),
    )


# -- slicing rows into audits ------------------------------------------------

def cdc_slice(df: DataFrame, cdc: str, lowest, highest, audit_key: int) -> DataFrame:
    """Rows of one audit's window, both ends inclusive, tagged with ``audit_key``.

    The bounds are literals of the column's own type, so the range is pushed
    to the scan; a null CDC value is in no window.
    """
    c = F.col(cdc)
    return df.where(c.between(F.lit(lowest), F.lit(highest))).withColumn("audit_key", F.lit(audit_key).cast("long"))


def _ordinal(c: F.Column, dtype: T.DataType) -> F.Column | None:
    """An order-preserving BIGINT of a CDC value, or None for text.

    Timestamps count microseconds (monotone when the session time zone has
    no daylight-saving shifts, as with UTC), dates count days.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    return None


def tag_windows(df: DataFrame, cdc: str, audits: DataFrame) -> DataFrame:
    """Tag each row with the audit whose window holds its CDC value.

    ``audits`` has ``audit_key, lowest_cdc, highest_cdc`` (bounds as text or
    values of the CDC column's type) for non-overlapping windows of one
    entity.  For a numeric, timestamp or date CDC column this is a range
    join turned into an equi-join: the CDC axis is cut into at most
    ``TAG_BUCKETS`` equal buckets plus one per audit, each audit is listed
    once per bucket it touches, and rows join on their bucket before the
    exact range test.  The listed audits are therefore bounded by the number
    of audits plus ``TAG_BUCKETS`` and go to every task as a broadcast; the
    row side is never shuffled.  A text CDC column is range-joined against
    the broadcast audits directly.  Rows outside every window and null CDC
    values drop out.
    """
    dtype = df.schema[cdc].dataType
    c = F.col(cdc)
    typed = audits.select(
        F.col("audit_key").cast("long").alias("__audit_key"),
        F.col("lowest_cdc").cast("string").try_cast(dtype).alias("__lo_v"),
        F.col("highest_cdc").cast("string").try_cast(dtype).alias("__hi_v"),
    ).where(F.col("__lo_v").isNotNull() & F.col("__hi_v").isNotNull() & (F.col("__lo_v") <= F.col("__hi_v")))
    few = typed.select("__lo_v", "__hi_v").limit(PUSHED_RANGES + 1).collect()
    if not few:
        return df.withColumn("audit_key", F.lit(None).cast("long")).limit(0)
    if len(few) <= PUSHED_RANGES:
        # A few windows (a daily load's audits): push each range to the scan,
        # so row groups outside every window are skipped.
        pushed = None
        for r in few:
            one = c.between(F.lit(r[0]).cast(dtype), F.lit(r[1]).cast(dtype))
            pushed = one if pushed is None else pushed | one
    else:
        stats = typed.agg(F.min("__lo_v"), F.max("__hi_v")).first()
        pushed = c.between(F.lit(stats[0]).cast(dtype), F.lit(stats[1]).cast(dtype))
    rows = df.where(pushed)
    inside = c.between(F.col("__lo_v"), F.col("__hi_v"))
    ordinal = _ordinal(c, dtype)
    if ordinal is None:
        joined = rows.join(F.broadcast(typed), inside)
        return joined.drop("__lo_v", "__hi_v").withColumnRenamed("__audit_key", "audit_key")
    a = typed.select(
        "__audit_key", "__lo_v", "__hi_v",
        _ordinal(F.col("__lo_v"), dtype).alias("__lo"), _ordinal(F.col("__hi_v"), dtype).alias("__hi"),
    )
    span = a.agg(F.min("__lo"), F.max("__hi")).first()
    width = max(1, -(-(span[1] - span[0] + 1) // TAG_BUCKETS))
    listed = a.select(
        "__audit_key", "__lo_v", "__hi_v",
        F.explode(F.sequence(F.floor(F.col("__lo") / width), F.floor(F.col("__hi") / width))).alias("__b"),
    )
    keyed = rows.withColumn("__b", F.floor(ordinal / width))
    joined = keyed.join(F.broadcast(listed), "__b").where(inside)
    return joined.drop("__b", "__lo_v", "__hi_v").withColumnRenamed("__audit_key", "audit_key")


def of_audits(df: DataFrame, audits: DataFrame) -> DataFrame:
    """Rows of ``df`` (e.g. error events) belonging to the audits listed in ``audits``.

    A few keys become a literal ``IN`` list, which prunes a table partitioned
    by ``audit_key`` down to those folders; many keys fall back to a semi-join.
    """
    keys = audits.select("audit_key").distinct().limit(LITERAL_KEYS + 1).collect()
    if len(keys) <= LITERAL_KEYS:
        return df.where(F.col("audit_key").isin([r[0] for r in keys]))
    return df.join(audits.select("audit_key").distinct(), "audit_key", "left_semi")


def audits_of(ledger: DataFrame, entity_key: str, statuses: Iterable[str] | None = None) -> DataFrame:
    """Ledger rows of one entity, optionally of the given statuses."""
    out = ledger.where(F.col("entity_key") == entity_key)
    if statuses is not None:
        out = out.where(F.col("audit_status").isin(list(statuses)))
    return out


# -- choosing audits ---------------------------------------------------------

def audit_current(ledger: DataFrame) -> DataFrame:
    """Per entity, its newest In Process audit (older open ones are ignored)."""
    open_ = ledger.where(F.col("audit_status") == IN_PROCESS)
    newest = open_.groupBy("entity_key").agg(F.max_by(F.struct("audit_key", "lowest_cdc", "highest_cdc"), "audit_key").alias("a"))
    return newest.select("entity_key", "a.audit_key", "a.lowest_cdc", "a.highest_cdc")


def audit_unstaged(ledger: DataFrame, staged_keys: DataFrame) -> DataFrame:
    """Completed audits not yet staged, with their rank among the entity's pending ones."""
    pending = ledger.where(F.col("audit_status") == COMPLETED).join(
        staged_keys.select("audit_key").distinct(), "audit_key", "left_anti"
    )
    # One partition per entity, each holding at most the entity's ledger rows.
    order = Window.partitionBy("entity_key").orderBy("audit_key")
    return pending.select("entity_key", "audit_key", F.row_number().over(order).cast("int").alias("pending_rank"))


# -- metrics and closing -----------------------------------------------------

def records_per_audit(tagged: DataFrame, id_col: str = "id") -> DataFrame:
    """``audit_key, id, n``: rows per record in each window.

    Copies of a record collapse in the map-side partial aggregate, so a record
    with very many copies never lands in one task as raw rows.
    """
    return tagged.groupBy("audit_key", F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n"))


def event_records(events: DataFrame) -> DataFrame:
    """``audit_key, id``: records named by an audit's events (decimal text ids only)."""
    return (
        events.select("audit_key", decimal_long("record_identifier").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )


def audit_metrics(audits: DataFrame, records: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Counts for each audit in ``audits``.

    ``records`` is :func:`records_per_audit` over the audits' windows.
    ``gross_record_count`` counts window rows; ``error_event_count`` the
    audit's logged events, repeats included; ``validated_record_count`` is
    gross minus events and may be negative; ``clean_record_count`` counts
    window rows whose record has no event of its own.
    """
    keys = audits.select("audit_key").distinct()
    gross = records.groupBy("audit_key").agg(F.sum("n").alias("gross"))
    errors = events.join(F.broadcast(keys), "audit_key", "left_semi").groupBy("audit_key").agg(
        F.count(F.lit(1)).alias("errors")
    )
    clean = (
        records.join(event_records(events), ["audit_key", "id"], "left_anti")
        .groupBy("audit_key")
        .agg(F.sum("n").alias("clean"))
    )
    g = F.coalesce(F.col("gross"), F.lit(0)).cast("long")
    e = F.coalesce(F.col("errors"), F.lit(0)).cast("long")
    return (
        keys.join(gross, "audit_key", "left")
        .join(errors, "audit_key", "left")
        .join(clean, "audit_key", "left")
        .select(
            F.col("audit_key").cast("long").alias("audit_key"),
            g.alias("gross_record_count"),
            (g - e).alias("validated_record_count"),
            e.alias("error_event_count"),
            F.coalesce(F.col("clean"), F.lit(0)).cast("long").alias("clean_record_count"),
            F.lit(as_of).cast("timestamp_ntz").alias("audit_completed_at"),
            F.lit(date_key_of(as_of)).cast("int").alias("audit_date_key"),
        )
    )


def audit_close(ledger: DataFrame, fact: DataFrame) -> DataFrame:
    """The ledger with every audit that has a fact row marked Completed."""
    done = fact.select("audit_key").distinct().withColumn("__done", F.lit(True))
    return ledger.join(done, "audit_key", "left").select(
        *[
            (F.when(F.col("__done"), F.lit(COMPLETED)).otherwise(F.col("audit_status")).alias("audit_status"))
            if c == "audit_status"
            else F.col(c)
            for c in AUDIT_COLUMNS
        ]
    )


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def audit_reconciliation(audits: DataFrame, records: DataFrame, events: DataFrame) -> DataFrame:
    """Rows and records of each audit's window against its events.

    ``window_rows`` counts rows, ``window_ids`` distinct records,
    ``rejected_ids`` and ``event_ids`` the window records with a Reject or
    any event of that audit, and ``orphan_events`` the audit's events naming
    neither the whole audit nor a window record.
    """
    per_record_events = (
        events.where(F.col("record_identifier") != "Not Applicable")
        .groupBy("audit_key", "record_identifier")
        .agg(
            F.count(F.lit(1)).alias("m"),
            F.max(F.col("error_event_action") == "Reject").alias("rejected"),
        )
        .withColumn("id", decimal_long("record_identifier"))
    )
    window = records.groupBy("audit_key").agg(F.sum("n").alias("window_rows"), F.count(F.lit(1)).alias("window_ids"))
    matched = records.join(per_record_events.where(F.col("id").isNotNull()), ["audit_key", "id"])
    hit = matched.groupBy("audit_key", "id").agg(F.max("rejected").alias("rejected")).groupBy("audit_key").agg(
        F.count(F.lit(1)).alias("event_ids"), F.count_if(F.col("rejected")).alias("rejected_ids")
    )
    orphans = (
        per_record_events.join(records.select("audit_key", "id"), ["audit_key", "id"], "left_anti")
        .groupBy("audit_key")
        .agg(F.sum("m").alias("orphan_events"))
    )
    return (
        audits.select("audit_key", "entity_key")
        .join(window, "audit_key", "left")
        .join(hit, "audit_key", "left")
        .join(orphans, "audit_key", "left")
        .select(
            F.col("audit_key").cast("long").alias("audit_key"),
            "entity_key",
            *[_zero_if_null(c) for c in ("window_rows", "window_ids", "rejected_ids", "event_ids", "orphan_events")],
        )
    )


def window_continuity(ledger: DataFrame, cdc_type: str = "bigint") -> DataFrame:
    """Consecutive audits of an entity whose windows leave a gap or overlap.

    Windows of one entity should tile the CDC axis: each starts one above
    the previous one's end.  One row per break: the entity, both audits,
    the previous end, the next start and ``gap`` (start minus end minus one;
    negative for an overlap).  The ledger holds one row per audit run, so the
    per-entity window runs over small partitions.
    """
    a = ledger.select(
        "entity_key", "audit_key",
        bound("lowest_cdc", cdc_type).alias("lo"), bound("highest_cdc", cdc_type).alias("hi"),
    ).where(F.col("lo").isNotNull() & F.col("hi").isNotNull())
    order = Window.partitionBy("entity_key").orderBy("lo", "audit_key")
    paired = a.select(
        "entity_key",
        F.lag("audit_key").over(order).alias("previous_audit_key"),
        F.col("audit_key").alias("next_audit_key"),
        F.lag("hi").over(order).alias("previous_highest_cdc"),
        F.col("lo").alias("next_lowest_cdc"),
    ).where(F.col("previous_audit_key").isNotNull())
    gap = F.col("next_lowest_cdc") - F.col("previous_highest_cdc") - 1
    return paired.where(gap != 0).select(
        "entity_key", "previous_audit_key", "next_audit_key", "previous_highest_cdc", "next_lowest_cdc",
        gap.cast("long").alias("gap"),
    )
