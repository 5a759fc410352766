"""Quality staging: score window rows by their events and keep the newest.

A row's ``row_quality_score`` is the worst action among its audit's events
that name its record (Halt, Reject, Flag, Ignore, worst first), or
``Passed``.  Each record is reduced to one worst action *before* the join, so
a record with a Reject and a Flag event is rejected rather than kept under
one of its copies.  ``audit_quality_score`` is ``Flagged`` when the audit
has an audit-level event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.columns import FLAGGED, NOT_APPLICABLE, PASSED, action_rank, decimal_long


def worst_actions(events: DataFrame) -> DataFrame:
    """``audit_key, __rid, __worst``: one worst action per record and audit."""
    return (
        events.select(
            "audit_key",
            decimal_long("record_identifier").alias("__rid"),
            "error_event_action",
            action_rank("error_event_action").alias("__rank"),
        )
        .where(F.col("__rid").isNotNull())
        .groupBy("audit_key", "__rid")
        .agg(F.min_by("error_event_action", "__rank").alias("__worst"))
    )


def score_rows(window: DataFrame, events: DataFrame, id_col: str = "id") -> DataFrame:
    """``window`` rows (tagged with ``audit_key``) plus ``row_quality_score``.

    The per-record worst actions are an aggregate of the audits' events.
    Adaptive execution measures it after its shuffle and broadcasts it when
    it is under the broadcast threshold, so the window's rows are not
    shuffled and a record with very many rows cannot overload one task;
    beyond the threshold it is a shuffle join whose skewed partitions
    adaptive execution splits.
    """
    worst = worst_actions(events).withColumnRenamed("audit_key", "__ak")
    joined = window.join(
        worst, (window["audit_key"] == worst["__ak"]) & (window[id_col] == worst["__rid"]), "left"
    )
    return joined.withColumn("row_quality_score", F.coalesce(F.col("__worst"), F.lit(PASSED))).drop(
        "__ak", "__rid", "__worst"
    )


def audit_scores(events: DataFrame, audits: DataFrame) -> DataFrame:
    """Per audit: ``Flagged`` with any audit-level event, else ``Passed``."""
    level = events.where(F.col("record_identifier") == NOT_APPLICABLE).groupBy("audit_key").agg(
        F.count(F.lit(1)).alias("audit_level_event_count")
    )
    n = F.coalesce(F.col("audit_level_event_count"), F.lit(0)).cast("long")
    return audits.select("audit_key").distinct().join(level, "audit_key", "left").select(
        F.col("audit_key").cast("long").alias("audit_key"),
        F.when(n > 0, F.lit(FLAGGED)).otherwise(F.lit(PASSED)).alias("audit_quality_score"),
        n.alias("audit_level_event_count"),
    )


def with_audit_score(rows: DataFrame, events: DataFrame, audits: DataFrame) -> DataFrame:
    """Add ``audit_quality_score``; the per-audit table is one row per audit."""
    scores = audit_scores(events, audits).select(F.col("audit_key").alias("__ak"), "audit_quality_score")
    joined = rows.join(F.broadcast(scores), rows["audit_key"] == scores["__ak"], "left")
    return joined.select(*rows.columns, F.coalesce(F.col("audit_quality_score"), F.lit(PASSED)).alias("audit_quality_score"))


def reject(scored: DataFrame) -> DataFrame:
    """Drop rows scored ``Reject``; their events stay in the log."""
    return scored.where(~F.col("row_quality_score").eqNullSafe(F.lit("Reject")))


def supersede(staged: DataFrame, id_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Keep per record the row that is largest in ``order_cols``.

    Uses an aggregate (``max_by``) rather than a window, so the copies of one
    record are reduced in each task before the shuffle.  Rows with a null id
    are not records and pass through unchanged.
    """
    cols = staged.columns
    keyed = staged.where(F.col(id_col).isNotNull())
    newest = keyed.groupBy(id_col).agg(
        F.max_by(F.struct(*cols), F.struct(*order_cols)).alias("__r")
    ).select("__r.*")
    return newest.unionByName(staged.where(F.col(id_col).isNull()))


def latest_batch(staged: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of the newest audit present in ``staged`` (one scalar reaches the driver)."""
    newest = staged.agg(F.max("audit_key")).first()[0]
    out = staged.where(F.col("audit_key") == F.lit(newest)) if newest is not None else staged.limit(0)
    return out.select(*columns) if columns else out


def suspense(window: DataFrame, events: DataFrame, id_col: str, cdc: str) -> DataFrame:
    """Rejected records with the sorted screens they failed in that audit."""
    ev = events.select(
        "audit_key", decimal_long("record_identifier").alias("id"), "screen_name", "error_event_action"
    ).where(F.col("id").isNotNull())
    per_record = ev.groupBy("audit_key", "id").agg(
        F.max(F.col("error_event_action") == "Reject").alias("__rejected"),
        F.sort_array(F.collect_set("screen_name")).alias("failed_screens"),
    ).where(F.col("__rejected"))
    rows = window.groupBy("audit_key", F.col(id_col).alias("id")).agg(F.max(cdc).alias(cdc))
    return rows.join(per_record, ["audit_key", "id"]).select(
        F.col("audit_key").cast("long").alias("audit_key"), F.col("id").cast("long").alias("id"), cdc, "failed_screens"
    )
