"""The error event log.

Events are keyed with unused keys above the largest one in the log and
appended partitioned by ``audit_key``.  Events already in the log (equal in
every column but the key) are not appended again, so replaying an audit's
screening adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.keys import KEY_START, issue_keys, max_key
from kiln.operators.screening import EVENT_COLUMNS


def new_events(log: DataFrame, found: DataFrame) -> DataFrame:
    """Distinct found events that the log does not hold yet."""
    return found.select(*EVENT_COLUMNS).distinct().join(log.select(*EVENT_COLUMNS), EVENT_COLUMNS, "left_anti")


def key_events(events: DataFrame, after: int | None) -> DataFrame:
    """Give events keys after ``after`` in (audit, screen, record, action) order."""
    keyed = issue_keys(events, EVENT_COLUMNS, "error_event_key", KEY_START - 1 if after is None else after)
    return keyed.select("error_event_key", *EVENT_COLUMNS)


def events_to_append(log: DataFrame, found: DataFrame, audit_keys: list[int] | None = None) -> DataFrame:
    """The keyed rows to append to ``log`` for the events ``found``.

    With ``audit_keys`` (the audits ``found`` belongs to), only those audits'
    partitions of the log are read to drop events already logged.
    """
    logged = log if audit_keys is None else log.where(F.col("audit_key").isin(list(audit_keys)))
    return key_events(new_events(logged, found), max_key(log, "error_event_key"))


def audit_level_events(events: DataFrame) -> DataFrame:
    """Collapse events to one per audit and screen with the audit-level sentinel."""
    return events.withColumn("record_identifier", F.lit("Not Applicable")).select(*EVENT_COLUMNS).distinct()


def halt_gate(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Audits with a Halt event: their entity, Halt rows and distinct records."""
    halts = events.where(F.col("error_event_action") == "Halt").groupBy("audit_key").agg(
        F.count(F.lit(1)).alias("halt_event_count"),
        F.countDistinct("record_identifier").alias("halt_record_count"),
    )
    return halts.join(ledger.select("audit_key", "entity_key"), "audit_key", "left").select(
        F.col("audit_key").cast("long").alias("audit_key"), "entity_key",
        F.col("halt_event_count").cast("long").alias("halt_event_count"),
        F.col("halt_record_count").cast("long").alias("halt_record_count"),
    )


class HaltedLoad(RuntimeError):
    """A load met audits carrying Halt events and stopped before staging."""

    def __init__(self, audit_keys):
        self.audit_keys = sorted(audit_keys)
        super().__init__(f"load halted: audits {self.audit_keys} carry Halt events")


def raise_on_halt(events: DataFrame, audit_keys: DataFrame) -> None:
    """Stop a load before staging when any of the given audits has a Halt event.

    Only the halting audit keys reach the driver.
    """
    halted = (
        events.where(F.col("error_event_action") == "Halt")
        .join(audit_keys.select("audit_key").distinct(), "audit_key", "left_semi")
        .select("audit_key").distinct().collect()
    )
    if halted:
        raise HaltedLoad([r[0] for r in halted])


def counts_by_screen(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Events per entity, screen and action for the data-quality report.

    Repeated findings are counted once per (audit, screen, action, record)
    before the ledger join, so the join and the final grouping see one row
    per finding rather than one per logged repeat.
    """
    findings = events.groupBy("audit_key", "screen_name", "error_event_action", "record_identifier").agg(
        F.count(F.lit(1)).alias("n")
    )
    tagged = findings.join(ledger.select("audit_key", "entity_key"), "audit_key", "left")
    return tagged.groupBy("entity_key", "screen_name", "error_event_action").agg(
        F.sum("n").cast("long").alias("event_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_findings"),
        F.countDistinct("audit_key").cast("long").alias("audit_count"),
        F.sum(F.when(F.col("record_identifier") == "Not Applicable", F.col("n")).otherwise(0)).cast("long").alias("audit_level_events"),
    )
