"""Mix sources to target weights by repeating or thinning their documents.

Each source's words are counted, its share of the mix gives a repetition
rate, and each document is taken ``floor(rate)`` times, plus once more with
the chance left over, decided by a hash of its id.  All of it is built-in
Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import Scratch, table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources in order of their names' code points, null last, weigh
    ``weights`` in turn and share ``share`` times all words.  No target exceeds
    ``most`` times its source's size; what is above goes to the others by
    weight.  One row per source is ordered in one task; rows of documents never are.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = totals.select(
        "source", "source_size", (F.col("source_size") * float(most)).alias("limit"),
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int") + 1).alias("weight"),
    )
    # Sources reach their limit in order of limit / weight.  The level is what
    # a unit of weight gets once all sources before some point are at theirs.
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_ = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    level = F.min(fits).over(all_)["level"]
    return levels.select(
        "source", "source_size",
        F.coalesce(F.least(F.col("limit"), level * F.col("weight")), F.col("limit")).alias("target"),
    )


def draw(id_: Column, text: Column, seed: int) -> Column:
    """A document's number in [0, 1), the same for every run with ``seed``; without an id it comes from the text."""
    hashed = F.when(id_.isNull(), F.xxhash64(text, F.lit(seed))).otherwise(F.xxhash64(id_, F.lit(seed)))
    return F.pmod(hashed, F.lit(1 << 52)) / float(1 << 52)


def copies(chance: Column, rate: Column) -> Column:
    """How often a document that drew ``chance`` is taken at ``rate``."""
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def mix_counts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17, **mix
) -> DataFrame:
    """Per document: size, its source's size and target, and ``copies`` that the mix takes.

    Documents without words have size 0; rows with a null source form a source
    of their own.  Rows that repeat an id are taken equally often, and so are rows
    without an id that repeat a text.
    """
    with Scratch(docs.sparkSession) as scratch:
        sizes = scratch.store(docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
            draw(F.col(id_col), F.col(text_col), seed).alias("chance"),
        ))
        targets = scratch.store(source_targets(sizes, **mix)).withColumnRenamed("source", "name")
        rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
        return scratch.result(
            sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
                F.col("id").alias(id_col), "source", "size", "source_size", "target",
                copies(F.col("chance"), rate).alias("copies"),
            )
        )


def mixed(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17, **mix
) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the mix takes them, with their own columns."""
    sizes = docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    rates = source_targets(sizes, **mix).select(
        F.col("source").alias("__kiln_source"),
        F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("__kiln_rate"),
    )
    # One row per source, computed first so that Spark knows its size when it plans the join.
    rates = Scratch.result(rates)
    taken = docs.join(rates, docs[source_col].eqNullSafe(F.col("__kiln_source")))
    times = copies(draw(docs[id_col], docs[text_col], seed), F.col("__kiln_rate"))
    return taken.withColumn("__kiln_copy", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select(*(docs[c] for c in docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document."""
    counts = mix_counts(table(spark, folder, "documents"))
    return counts.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
