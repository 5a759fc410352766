"""Small column expressions used throughout the loader.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record identifier logged for an event about the audit as a whole.
NOT_APPLICABLE = "Not Applicable"

# Date keys standing for "no date" and "not yet known / open ended".
NO_DATE_KEY = 0
OPEN_DATE_KEY = 99991231

# Exception actions, worst first.  A record's score is its worst action.
ACTIONS = ("Halt", "Reject", "Flag", "Ignore")
DEFAULT_ACTION = "Flag"
PASSED = "Passed"
FLAGGED = "Flagged"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(value: str | Column) -> Column:
    """A date, timestamp or date text as the integer ``yyyymmdd``."""
    d = F.to_date(col(value))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_of(value: date | datetime) -> int:
    """``date_key`` of a Python date, computed on the driver."""
    return value.year * 10000 + value.month * 100 + value.day


def id_text(c: str | Column) -> Column:
    """A record id as event text; a null id becomes the audit-level sentinel."""
    return F.coalesce(col(c).cast("string"), F.lit(NOT_APPLICABLE))


def decimal_long(text: str | Column) -> Column:
    """The BIGINT whose decimal text is exactly ``text``, else null.

    Events name records by text.  Joining on this value instead of casting
    every source id to text keeps the join on a long key and still matches
    only text that is the id written in decimal.
    """
    t = col(text)
    n = t.try_cast("bigint")
    return F.when(n.cast("string") == t, n)


def action_rank(action: str | Column) -> Column:
    """1 for Halt, 2 Reject, 3 Flag, 4 Ignore; other labels rank last."""
    a = col(action)
    expr = F.when(a == ACTIONS[0], F.lit(1))
    for i, name in enumerate(ACTIONS[1:], start=2):
        expr = expr.when(a == name, F.lit(i))
    return expr.otherwise(F.lit(len(ACTIONS) + 1))


def typed_literal(value, data_type: str | None = None) -> Column:
    """A literal, cast to ``data_type`` when one is named."""
    lit = F.lit(value)
    return lit.cast(data_type) if data_type else lit
