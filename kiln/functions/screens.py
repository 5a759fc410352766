"""Declared quality screens.

A screen selects the *failing* rows of an audit window.  A predicate that is
null passes, so nulls pass every screen but ``not_null`` unless a custom rule
tests for them.  Each constructor returns a :class:`Screen`; the suite runner
in :mod:`kiln.operators.screening` evaluates all of them in one pass.
``screen_name`` replaces the last part of a screen's logged name, so several
screens of one type (a warning limit and a rejecting one) can watch one column.

Three shapes exist:

* row screens: a boolean column over the window's rows;
* ``unique``: the value occurs more than once in the *whole* table, found by
  an aggregate over the table joined back to the window by value;
* audit screens: a function of the window (and the whole table) returning
  the ``audit_key`` values that fail, each giving one audit-level event.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.columns import ACTIONS, typed_literal

AuditRule = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Screen:
    column: str
    suffix: str
    predicate: Callable[[], Column] | None = None
    audit_rule: AuditRule | None = None
    unique: bool = False
    action: str | None = None
    audit_level: bool = False
    aggregate_subject: bool = False

    def __post_init__(self):
        if self.action is not None and self.action not in ACTIONS:
            raise ValueError(f"unknown exception action {self.action!r}; expected one of {ACTIONS}")
        shapes = sum([self.predicate is not None, self.audit_rule is not None, self.unique])
        if shapes != 1:
            raise ValueError("a screen has exactly one of a predicate, an audit rule or uniqueness")

    def name(self, prefix: str) -> str:
        return f"{prefix}_{self.column}_{self.suffix}".upper()

    def subject(self) -> str:
        s = self.column.upper()
        return f"{s} - aggregate" if self.aggregate_subject else s


def _c(name: str) -> Column:
    return F.col(name)


# -- column screens ------------------------------------------------------------

def not_null(column: str, action: str | None = None, audit_level: bool = False, screen_name: str | None = None) -> Screen:
    """Fails a null value; empty and blank text pass."""
    return Screen(column, screen_name or "NULL", lambda: _c(column).isNull(), action=action, audit_level=audit_level)


def unique(column: str, action: str | None = None, audit_level: bool = False, screen_name: str | None = None) -> Screen:
    """Fails a value that occurs in more than one row of the whole table."""
    return Screen(column, screen_name or "UNIQUE", unique=True, action=action, audit_level=audit_level)


def valid_values(
    column: str, values: Sequence, value_type: str | None = None, action: str | None = None, audit_level: bool = False,
    screen_name: str | None = None,
) -> Screen:
    """Fails a non-null value outside ``values`` (compared exactly)."""
    listed = [typed_literal(v, value_type) for v in values if v is not None]
    return Screen(
        column, screen_name or "VALID_VALUES", lambda: _c(column).isNotNull() & ~_c(column).isin(*listed),
        action=action, audit_level=audit_level,
    )


def blacklist(
    column: str, values: Sequence, value_type: str | None = None, action: str | None = None, audit_level: bool = False,
    screen_name: str | None = None,
) -> Screen:
    """Fails a value in the forbidden list."""
    listed = [typed_literal(v, value_type) for v in values if v is not None]
    return Screen(column, screen_name or "BLACKLIST", lambda: _c(column).isin(*listed), action=action, audit_level=audit_level)


def range_(
    column: str, start, end, cast_as: str | None = None, action: str | None = None, audit_level: bool = False,
    screen_name: str | None = None,
) -> Screen:
    """Fails a value outside ``[start, end]``; both ends pass."""
    def pred():
        c = _c(column).cast(cast_as) if cast_as else _c(column)
        return ~c.between(typed_literal(start, cast_as), typed_literal(end, cast_as))
    return Screen(column, screen_name or "RANGE", pred, action=action, audit_level=audit_level)


def values_at_least(column: str, provided_value, action: str | None = None, audit_level: bool = False, screen_name: str | None = None) -> Screen:
    """Fails a value strictly below ``provided_value``."""
    return Screen(column, screen_name or "VALUES_AT_LEAST", lambda: _c(column) < F.lit(provided_value), action=action, audit_level=audit_level)


def _length(column: str) -> Column:
    return F.length(_c(column).cast("string"))


def exact_length(column: str, length_value: int, action: str | None = None, audit_level: bool = False, screen_name: str | None = None) -> Screen:
    """Fails when the value written as text does not have ``length_value`` characters."""
    return Screen(column, screen_name or "LENGTH_VALUE", lambda: _length(column) != length_value, action=action, audit_level=audit_level)


def min_length(column: str, length_value: int, action: str | None = None, audit_level: bool = False, screen_name: str | None = None) -> Screen:
    """Fails text shorter than ``length_value`` characters (code points)."""
    return Screen(column, screen_name or "LENGTH_VALUE", lambda: _length(column) < length_value, action=action, audit_level=audit_level)


def max_length(column: str, length_value: int, action: str | None = None, audit_level: bool = False, screen_name: str | None = None) -> Screen:
    """Fails text longer than ``length_value`` characters (code points)."""
    return Screen(column, screen_name or "LENGTH_VALUE", lambda: _length(column) > length_value, action=action, audit_level=audit_level)


# Whole-string pattern of a valid name: ASCII letters, white space, apostrophes, hyphens.
VALID_NAME_PATTERN = r"\A[\sA-Za-z'-]*\z"


def valid_name(column: str, action: str | None = None, audit_level: bool = False, screen_name: str | None = None) -> Screen:
    """Fails text holding anything but ASCII letters, white space, ``'`` and ``-``."""
    return Screen(column, screen_name or "VALID_NAME", lambda: ~_c(column).rlike(VALID_NAME_PATTERN), action=action, audit_level=audit_level)


def date_range_within_history(
    column: str, start: date | datetime, as_of: date | datetime, action: str | None = None, audit_level: bool = False,
    screen_name: str | None = None,
) -> Screen:
    """Fails a time before ``start`` or after the start of the day after ``as_of``."""
    lo = datetime(start.year, start.month, start.day)
    hi = datetime(as_of.year, as_of.month, as_of.day) + timedelta(days=1)

    def pred():
        c = _c(column).cast("timestamp_ntz")
        return ~c.between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))
    return Screen(column, screen_name or "DATE_RANGE_WITHIN_HISTORY", pred, action=action, audit_level=audit_level)


def column_order(
    column: str, lesser_column: str, data_type: str | None = None, equal: bool = False,
    action: str | None = None, audit_level: bool = False, screen_name: str | None = None,
) -> Screen:
    """Fails when ``column`` is not after ``lesser_column``; with ``equal`` ties pass."""
    def pred():
        a = _c(column).cast(data_type) if data_type else _c(column)
        b = _c(lesser_column).cast(data_type) if data_type else _c(lesser_column)
        return a < b if equal else a <= b
    return Screen(column, screen_name or "COLUMN_ORDER", pred, action=action, audit_level=audit_level)


def association(
    column: str, column_value, depending_column: str, depending_value,
    column_data_type: str | None = None, depending_data_type: str | None = None,
    not_equal: bool = False, action: str | None = None, audit_level: bool = False, screen_name: str | None = None,
) -> Screen:
    """When ``column`` holds ``column_value``, ``depending_column`` must hold
    ``depending_value`` (or, with ``not_equal``, must not)."""
    def pred():
        c = _c(column).cast(column_data_type) if column_data_type else _c(column)
        d = _c(depending_column).cast(depending_data_type) if depending_data_type else _c(depending_column)
        trigger = c == typed_literal(column_value, column_data_type)
        other = typed_literal(depending_value, depending_data_type)
        return trigger & ((d == other) if not_equal else (d != other))
    return Screen(column, screen_name or f"ASSOCIATION_{column_value}", pred, action=action, audit_level=audit_level)


def static_value_after(
    column: str, date_column: str, before, column_value=None, column_data_type: str | None = None,
    action: str | None = None, audit_level: bool = False, screen_name: str | None = None,
) -> Screen:
    """After ``before`` in ``date_column``, ``column`` must stay at ``column_value``
    (null-safe), or be null when no value is given.  Only ``None`` means no value."""
    def pred():
        after = _c(date_column) > F.lit(before)
        c = _c(column).cast(column_data_type) if column_data_type else _c(column)
        if column_value is None:
            return after & c.isNotNull()
        return after & ~c.eqNullSafe(typed_literal(column_value, column_data_type))
    return Screen(column, screen_name or "STATIC_VALUE_AFTER", pred, action=action, audit_level=audit_level)


def custom(column: str, screen_name: str, sql_where: str | Column, action: str | None = None, audit_level: bool = False) -> Screen:
    """A user rule: a SQL predicate or a boolean column; it applies inside the window only."""
    def pred():
        return F.expr(sql_where) if isinstance(sql_where, str) else sql_where
    return Screen(column, screen_name, pred, action=action, audit_level=audit_level)


def matches_pattern(column: str, regex: str, action: str | None = None, audit_level: bool = False, screen_name: str | None = None) -> Screen:
    """Fails text that does not match ``regex`` as a whole."""
    anchored = rf"\A(?:{regex})\z"
    return Screen(column, screen_name or "MATCHES_PATTERN", lambda: ~_c(column).rlike(anchored), action=action, audit_level=audit_level)


# -- audit-level screens -------------------------------------------------------

def custom_aggregate(
    column: str, screen_name: str, violations: Callable[[DataFrame], DataFrame] | str,
    on: Sequence[str] = (), action: str | None = None,
) -> Screen:
    """One audit-level event when any window row belongs to a violating group.

    ``violations`` maps the whole table to the key values (columns ``on``)
    of groups that break the rule, e.g. fiscal years whose holiday codes do
    not sum to 55.  It is an aggregate, so it is small and joins as a
    semi-join.  It may also be a SQL predicate over the window's rows, which
    can hold subqueries over registered tables
    (``fiscal_year IN (SELECT ... GROUP BY ... HAVING ...)``).
    """
    def rule(window: DataFrame, full: DataFrame) -> DataFrame:
        if isinstance(violations, str):
            return window.where(F.expr(violations)).select("audit_key").distinct()
        bad = violations(full).select(*on).distinct()
        return window.join(bad, list(on), "left_semi").select("audit_key").distinct()
    return Screen(column, screen_name, audit_rule=rule, action=action, audit_level=True, aggregate_subject=True)


def frequency_distribution(column: str, expected: dict, tolerance: float, action: str | None = None) -> Screen:
    """One audit-level event when a value's share of the window's non-null values
    differs from its expected share by more than ``tolerance``.  Values not
    listed expect 0; a listed value that never occurs has share 0."""
    def rule(window: DataFrame, full: DataFrame) -> DataFrame:
        listed = F.array(*[F.struct(F.lit(k).alias("value"), F.lit(float(v)).alias("expected")) for k, v in expected.items()])
        counts = (
            window.where(F.col(column).isNotNull())
            .groupBy("audit_key", F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        totals = counts.groupBy("audit_key").agg(F.sum("n").alias("total"))
        grid = totals.select("audit_key", F.inline(listed))
        shares = (
            counts.join(totals, "audit_key")
            .select("audit_key", "value", (F.col("n") / F.col("total")).alias("share"))
            .join(grid, ["audit_key", "value"], "full")
        )
        off = F.abs(F.coalesce(F.col("share"), F.lit(0.0)) - F.coalesce(F.col("expected"), F.lit(0.0)))
        return shares.where(off > F.lit(tolerance)).select("audit_key").distinct()
    return Screen(column, "FREQUENCY_DISTRIBUTION", audit_rule=rule, action=action, audit_level=True, aggregate_subject=True)


def row_count_range(low: int, high: int, action: str | None = None, audits: DataFrame | None = None) -> Screen:
    """One audit-level event per audit whose window holds fewer than ``low``
    or more than ``high`` rows.  Pass ``audits`` (column ``audit_key``) so
    that audits with empty windows are tested too."""
    def rule(window: DataFrame, full: DataFrame) -> DataFrame:
        counts = window.groupBy("audit_key").agg(F.count(F.lit(1)).alias("n"))
        if audits is not None:
            counts = audits.select("audit_key").distinct().join(counts, "audit_key", "left")
        n = F.coalesce(F.col("n"), F.lit(0))
        return counts.where((n < low) | (n > high)).select("audit_key")
    return Screen("row_count", "RANGE", audit_rule=rule, action=action, audit_level=True, aggregate_subject=True)
