"""Remove passages of three or more lines that occurred before.

Every three neighbouring lines form a window.  Where a window's hash occurs
more than once in the corpus, its first place stays and the lines under all
later ones go; lines under several such windows are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import table

LINES = 3


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut from the text, plus ``n_lines`` and ``n_removed``.

    Order is by id, then place in the text.  Blank lines are passed over and
    stay; other lines are compared without outer blanks.  Texts with fewer than
    three lines stay whole, null texts stay null.  A window that overlaps its own
    first place loses only the lines beyond it.  Rows with the same id and text count as one
    document; a null id comes first.  Columns named ``n_lines`` or ``n_removed``
    are replaced.
    """
    text_hash = F.xxhash64(F.lit(1), F.col(text_col))
    numbered = F.transform(F.split(text_col, "\n"), lambda x, i: F.struct(i.alias("at"), F.trim(x).alias("line")))
    lines = docs.select(
        F.col(id_col).alias("id"), text_hash.alias("version"), F.filter(numbered, lambda x: x["line"] != "").alias("lines")
    ).where(F.size("lines") >= LINES)

    def window(i):
        own = [F.get("lines", i + k) for k in range(LINES)]
        parts = [x["line"] for x in own]
        # Two hashes in different orders: 128 bits keep chance meetings out.
        return F.struct(
            F.xxhash64(*parts).alias("h"), F.xxhash64(F.lit(7), *parts[::-1]).alias("g"),
            i.alias("at"), F.array(*(x["at"] for x in own)).alias("covers"),
        )

    starts = F.sequence(F.lit(0), F.size("lines") - LINES)
    windows = lines.select("id", "version", F.inline(F.transform(starts, window)))
    first = windows.groupBy("h", "g").agg(
        F.min(F.struct("id", "version", "at", "covers")).alias("first"), F.count("*").alias("n")
    ).where("n > 1").drop("n")
    place = F.struct("id", "version", "at", "covers")
    own_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    later = windows.join(first, ["h", "g"]).where(place > F.col("first")).select(
        "id", "version", F.explode(F.when(own_first, F.array_except("covers", "first.covers")).otherwise(F.col("covers"))).alias("at")
    )
    gone = later.groupBy(F.col("id").alias("__kiln_id"), F.col("version").alias("__kiln_version")).agg(
        F.collect_set("at").alias("__kiln_gone")
    )
    joined = docs.drop("n_lines", "n_removed").join(
        gone, docs[id_col].eqNullSafe(F.col("__kiln_id")) & (text_hash == F.col("__kiln_version")), "left"
    )
    removed = F.coalesce("__kiln_gone", F.array().cast("array<int>"))
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains(removed, i))
    out = {text_col: F.when(F.size(removed) > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col))}
    counts = {"n_lines": F.coalesce(F.size(F.split(text_col, "\n")), F.lit(0)), "n_removed": F.size(removed)}
    return joined.withColumns(counts | out).drop("__kiln_id", "__kiln_version", "__kiln_gone")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that earlier ones hold."""
    return without_repeated_lines(table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")
