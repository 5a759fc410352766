"""Slowly changing dimensions of types 0, 1 and 2.

A dimension row is one version of a record, valid in whole days from
``effective_date_key`` to ``expiration_date_key`` inclusive; the open end is
``99991231``.  For each incoming batch row of a record:

* type 2 columns are compared null-safely with the record's current version;
  on any change the current version expires the day before the batch date
  and a new current version starts on it;
* type 1 columns take the batch's non-null values on *every* version;
* type 0 columns never change on stored versions; a new version inherits the
  current version's value, or takes the batch's when that is null.

Records missing from a batch stay as they are; new records get a first
version.  :func:`scd_apply` applies any number of dated batches in one
set-based pass: a record's batch rows are ordered by load, a version starts
at its first row and wherever a type 2 value differs from the row before, and
type 1 values resolve to the last non-null one.  That equals applying the
batches one after another, oldest first, except that several loads on the
same day count as one (the last), which keeps a day's history to one version.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.columns import OPEN_DATE_KEY, date_key
from kiln.operators.keys import KEY_START, issue_keys, max_key

LOAD = "load_seq"
AS_OF = "as_of"
VALIDITY = ["effective_date_key", "expiration_date_key", "current_row_indicator"]


@dataclass(frozen=True)
class ScdSpec:
    """Which columns of a dimension are of which type."""

    name: str
    record_id: str
    type_0: tuple[str, ...] = ()
    type_1: tuple[str, ...] = ()
    type_2: tuple[str, ...] = ()

    def __post_init__(self):
        seen: dict[str, str] = {}
        for kind, cols in (("0", self.type_0), ("1", self.type_1), ("2", self.type_2)):
            for c in cols:
                if c in seen or c == self.record_id:
                    raise ValueError(f"column {c!r} is declared twice (types {seen.get(c, 'id')} and {kind})")
                seen[c] = kind

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def attributes(self) -> list[str]:
        return [*self.type_0, *self.type_1, *self.type_2]

    @property
    def columns(self) -> list[str]:
        return [self.key, *VALIDITY, self.record_id, *self.attributes]

    def scd_type(self, column: str) -> int | None:
        for t, cols in ((0, self.type_0), (1, self.type_1), (2, self.type_2)):
            if column in cols:
                return t
        return None


# The customer dimension: creation time fixed, activity times overwritten,
# names, email and anonymity tracked as versions.
CUSTOMER = ScdSpec(
    "customer",
    "id",
    type_0=("created_at",),
    type_1=("updated_at", "last_login_at"),
    type_2=("first_name", "last_name", "email_address", "is_anonymous"),
)


def dated_batch(batch: DataFrame, as_of: date, load_seq: int = 0) -> DataFrame:
    """A single batch marked with its load number and date."""
    return batch.withColumn(LOAD, F.lit(load_seq).cast("long")).withColumn(AS_OF, F.lit(as_of).cast("date"))


def _day_before_key(d) -> F.Column:
    return date_key(F.date_sub(d, 1))


def check_as_of(dim: DataFrame | None, batches: DataFrame) -> None:
    """Refuse batches dated before the newest version already in ``dim``."""
    if dim is None:
        return
    newest = dim.agg(F.max("effective_date_key")).first()[0]
    first = batches.agg(F.min(date_key(F.col(AS_OF)))).first()[0]
    if newest is not None and first is not None and first < newest:
        raise ValueError(f"batch dated {first} is older than the dimension's newest version {newest}")


def scd_apply(dim: DataFrame | None, batches: DataFrame, spec: ScdSpec) -> DataFrame:
    """The whole dimension after applying ``batches`` to ``dim`` (None: no dimension yet).

    ``batches`` holds ``load_seq``, ``as_of`` (date) and the spec's columns,
    one row per record and load; a second one fails the job.  Stored versions keep their keys; new
    versions get unused keys in (load, record id) order.
    """
    rid, t0, t1, t2 = spec.record_id, list(spec.type_0), list(spec.type_1), list(spec.type_2)
    attrs = spec.attributes
    b = batches.select(F.col(LOAD).cast("long").alias("__load"), F.col(AS_OF).cast("date").alias("__as_of"), rid, *attrs)
    # A record has one row per load, so all its steps run where its rows are dealt once.
    b = b.repartition(rid)

    # Type 1: the last non-null batch value of each record (null orderings are skipped).
    last_t1 = b.groupBy(rid).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("__load"))).alias(f"__t1_{c}") for c in t1]
    )
    # Several loads on one day count as their last.
    days = b.groupBy(rid, "__as_of").agg(
        F.max_by(F.struct("__load", *t0, *t2), "__load").alias("__r"), F.collect_list("__load").alias("__loads")
    )
    once = F.size("__loads") == F.size(F.array_distinct("__loads"))
    repeated = F.concat(F.lit(f"a batch holds more than one row of {spec.name} "), F.coalesce(F.col(rid).cast("string"), F.lit("null")))
    days = days.where(F.when(once, True).otherwise(F.raise_error(repeated))).select(rid, "__as_of", "__r.*")

    seq = days.select(
        rid, "__load", "__as_of", *t0, *t2,
        F.lit(False).alias("__stored"), F.lit(None).cast("long").alias("__key"), F.lit(None).cast("int").alias("__eff"),
    )
    if dim is not None:
        cur = dim.where(F.col("current_row_indicator")).select(
            rid, F.lit(-1).cast("long").alias("__load"), F.lit(None).cast("date").alias("__as_of"), *t0, *t2,
            F.lit(True).alias("__stored"), F.col(spec.key).alias("__key"), F.col("effective_date_key").alias("__eff"),
        )
        seq = cur.unionByName(seq)

    # A record's rows: its stored current version and its batch days, in load order.
    by_load = Window.partitionBy(rid).orderBy("__load")
    changed = F.lit(False)
    for c in t2:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_load))
    first_row = F.lag("__load").over(by_load).isNull()
    starts = seq.withColumn("__start", ~F.col("__stored") & (first_row | changed)).where(
        F.col("__stored") | F.col("__start")
    )
    upto = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = starts.select(
        rid, "__load", "__as_of", "__stored", "__key", "__eff", *t2,
        *[F.first(c, ignorenulls=True).over(upto).alias(c) for c in t0],
        F.lead("__as_of").over(by_load).alias("__next"),
    )
    versions = versions.withColumn(
        "__next_key", F.when(F.col("__next").isNotNull(), date_key(F.col("__next")))
    ).withColumn(
        # A new version dated the day the stored one began replaces it in place.
        "__replaces", F.col("__stored") & (F.col("__next_key") == F.col("__eff"))
    )

    stored_t1 = None
    if dim is not None:
        stored_t1 = dim.where(F.col("current_row_indicator")).select(rid, *[F.col(c).alias(f"__s1_{c}") for c in t1])

    # New versions.
    new = versions.where(~F.col("__stored")).withColumn(
        "effective_date_key", date_key(F.col("__as_of"))
    ).withColumn(
        "expiration_date_key",
        F.when(F.col("__next").isNotNull(), _day_before_key(F.col("__next"))).otherwise(F.lit(OPEN_DATE_KEY)).cast("int"),
    ).withColumn("current_row_indicator", F.col("__next").isNull())
    new = new.join(last_t1, rid, "left")
    if stored_t1 is not None:
        new = new.join(stored_t1, rid, "left")
        t1_new = [F.coalesce(F.col(f"__t1_{c}"), F.col(f"__s1_{c}")).alias(c) for c in t1]
        replaced = (
            versions.where(F.col("__replaces")).select(rid, F.col("__key").alias("__old_key"), F.col("__next_key").alias("effective_date_key"))
        )
        new = new.join(replaced, [rid, "effective_date_key"], "left")
    else:
        t1_new = [F.col(f"__t1_{c}").alias(c) for c in t1]
        new = new.withColumn("__old_key", F.lit(None).cast("long"))
    new = new.select("__load", "__old_key", *VALIDITY, rid, *t0, *t1_new, *t2)

    top = max_key(dim, spec.key) if dim is not None else None
    fresh = issue_keys(
        new.where(F.col("__old_key").isNull()).drop("__old_key"), ["__load", rid], spec.key,
        KEY_START - 1 if top is None else top,
    )
    kept_keys = new.where(F.col("__old_key").isNotNull()).withColumn(spec.key, F.col("__old_key")).drop("__old_key")
    new_rows = fresh.unionByName(kept_keys).select(*spec.columns)
    if dim is None:
        return new_rows

    # Stored versions: type 1 overwritten; the current one may expire or be replaced.
    fate = versions.where(F.col("__stored")).select(
        rid, F.col("__key").alias(spec.key), "__next", "__replaces"
    )
    old = dim.join(last_t1, rid, "left").join(fate, [rid, spec.key], "left")
    expiring = F.col("current_row_indicator") & F.col("__next").isNotNull()
    old = old.where(~F.coalesce(F.col("__replaces"), F.lit(False))).select(
        F.col(spec.key),
        F.col("effective_date_key"),
        F.when(expiring, _day_before_key(F.col("__next"))).otherwise(F.col("expiration_date_key")).cast("int").alias("expiration_date_key"),
        F.when(expiring, F.lit(False)).otherwise(F.col("current_row_indicator")).alias("current_row_indicator"),
        rid,
        *t0,
        *[F.coalesce(F.col(f"__t1_{c}"), F.col(c)).alias(c) for c in t1],
        *t2,
    )
    return old.select(*spec.columns).unionByName(new_rows)


def scd_initial_load(batch: DataFrame, spec: ScdSpec, as_of: date) -> DataFrame:
    """Every batch record becomes one current version from ``as_of``."""
    return scd_apply(None, dated_batch(batch, as_of), spec)


def scd_merge(dim: DataFrame | None, batch: DataFrame, spec: ScdSpec, as_of: date) -> DataFrame:
    """Apply one batch as of ``as_of``; with no dimension yet this is the initial load."""
    dated = dated_batch(batch, as_of)
    check_as_of(dim, dated)
    return scd_apply(dim, dated, spec)


def valid_on(dim: DataFrame, day_key: int) -> DataFrame:
    """The versions valid on the day ``day_key`` (inclusive at both ends)."""
    return dim.where((F.col("effective_date_key") <= day_key) & (F.col("expiration_date_key") >= day_key))


def newest_per_record(rows: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Per record, its row largest in ``order_col`` (equal rows are copies)."""
    return rows.groupBy(id_col).agg(F.max_by(F.struct(*rows.columns), F.col(order_col)).alias("__r")).select("__r.*")
