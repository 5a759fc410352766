"""Running a suite of screens over audit windows.

All row screens of a suite are evaluated in **one scan** of the window: each
row yields an array holding one event struct per failing screen (null for a
passing one), which is exploded and cleared of nulls.  ``unique`` screens add
one aggregate over the whole table per column, joined back by value; audit
screens run their own small aggregates.  The union is de-duplicated, so a
record failing a screen twice, or copies of one record, give one event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.columns import ACTIONS, DEFAULT_ACTION, NOT_APPLICABLE, PASSED, id_text
from kiln.functions.screens import Screen
from kiln.sources.entities import Source

EVENT_COLUMNS = ["audit_key", "screen_name", "error_subject", "record_identifier", "error_event_action"]


def _duplicated_values(full: DataFrame, column: str, flag: str) -> DataFrame:
    """Values of ``column`` found in more than one row of the whole table.

    A partial aggregate runs before the shuffle, so a value held by a third
    of the table arrives at its reducer as one count per task.
    """
    return (
        full.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(flag + "_v"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(flag + "_v", F.lit(True).alias(flag))
    )


def screen_events(
    window: DataFrame,
    screens: Sequence[Screen],
    source: Source,
    full: DataFrame | None = None,
    default_action: str = DEFAULT_ACTION,
) -> DataFrame:
    """Error events of ``screens`` over ``window`` (rows tagged with ``audit_key``).

    ``full`` is the whole source table, needed by ``unique`` and aggregate
    screens; it defaults to the window.  The action is the screen's own,
    else ``default_action``.  Returns distinct rows of
    ``audit_key, screen_name, error_subject, record_identifier, error_event_action``.
    """
    if full is None:
        full = window
    prefix = source.prefix
    augmented = window
    flags: dict[int, str] = {}
    for i, s in enumerate(screens):
        if s.unique:
            flag = f"__dup{i}"
            dups = _duplicated_values(full, s.column, flag)
            augmented = augmented.join(dups, augmented[s.column] == dups[flag + "_v"], "left").drop(flag + "_v")
            flags[i] = flag

    rid = id_text(source.record_id)
    structs = []
    for i, s in enumerate(screens):
        if s.audit_rule is not None:
            continue
        fails = F.col(flags[i]) if s.unique else s.predicate()
        ev = F.struct(
            F.lit(s.name(prefix)).alias("screen_name"),
            F.lit(s.subject()).alias("error_subject"),
            (F.lit(NOT_APPLICABLE) if s.audit_level else rid).alias("record_identifier"),
            F.lit(s.action or default_action).alias("error_event_action"),
        )
        structs.append(F.when(fails, ev))

    parts = []
    if structs:
        parts.append(
            augmented.select("audit_key", F.explode(F.array(*structs)).alias("__e"))
            .where(F.col("__e").isNotNull())
            .select("audit_key", "__e.*")
        )
    for s in screens:
        if s.audit_rule is None:
            continue
        failing = s.audit_rule(window, full)
        parts.append(
            failing.select(
                F.col("audit_key").cast("long").alias("audit_key"),
                F.lit(s.name(prefix)).alias("screen_name"),
                F.lit(s.subject()).alias("error_subject"),
                F.lit(NOT_APPLICABLE).alias("record_identifier"),
                F.lit(s.action or default_action).alias("error_event_action"),
            )
        )
    if not parts:
        return window.sparkSession.createDataFrame(
            [], "audit_key bigint, screen_name string, error_subject string, record_identifier string, error_event_action string"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("audit_key").cast("long").alias("audit_key"), *EVENT_COLUMNS[1:]).distinct()


def own_score(screens: Sequence[Screen], default_action: str = DEFAULT_ACTION) -> Column:
    """The worst action among the row screens that a row itself fails, else ``Passed``.

    Unlike a score taken from logged events, which name records, it does not
    depend on other versions of the record.
    """
    score = F.lit(PASSED)
    for action in reversed(ACTIONS):
        for s in screens:
            if (s.action or default_action) == action:
                score = F.when(s.predicate(), F.lit(action)).otherwise(score)
    return score


def own_failures(screens: Sequence[Screen], source: Source) -> Column:
    """The sorted names of the row screens that a row itself fails."""
    names = [F.when(s.predicate(), F.lit(s.name(source.prefix))) for s in screens]
    return F.sort_array(F.array_compact(F.array(*names)))
