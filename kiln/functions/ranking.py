"""Global running counts without a single-partition window.

A window ``ORDER BY`` with no ``PARTITION BY`` moves every row to one task.
``global_running_sum`` instead range-partitions the rows on the order keys,
sums within each range, and adds the totals of the earlier ranges, which form
a table of one row per range.  The result equals the global running sum
whatever the partitioning.  Order keys should be unique (aggregate first),
since one key value cannot be split across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__kiln_range"
_WEIGHT = "__kiln_weight"
_RUN = "__kiln_run"
_OFFSET = "__kiln_offset"


def default_ranges(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_running_sum(
    df: DataFrame,
    order_cols: Sequence[str],
    out: str,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the running sum of ``weight`` (1 per row if None) in order.

    The sum is inclusive of the row and restarts for each ``group_cols``
    value, so with unit weights ``out`` is the 1-based row number.
    """
    n = ranges or default_ranges(df)
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    # The range id must be fixed once: both uses below read the same
    # materialised rows, so sampled range bounds cannot differ between them.
    ranged = (
        df.repartitionByRange(n, *group_cols, *order_cols)
        .withColumn(_BUCKET, F.spark_partition_id())
        .withColumn(_WEIGHT, w)
        .checkpoint(eager=True)
    )
    within = Window.partitionBy(_BUCKET, *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = ranged.withColumn(_RUN, F.sum(_WEIGHT).over(within))
    totals = ranged.groupBy(_BUCKET, *group_cols).agg(F.sum(_WEIGHT).alias("__t"))
    earlier = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per (range, group): bounded by the number of ranges times groups.
    offsets = totals.select(
        _BUCKET, *group_cols, F.coalesce(F.sum("__t").over(earlier), F.lit(0)).alias(_OFFSET)
    )
    return (
        running.join(F.broadcast(offsets), [_BUCKET, *group_cols])
        .withColumn(out, F.col(_OFFSET) + F.col(_RUN))
        .drop(_BUCKET, _WEIGHT, _RUN, _OFFSET)
    )
