"""From raw documents to a tokenized training mix, one stage after the other.

Each stage is a function of ``(spark, docs, folder)``.  Its result is written
as Parquet in the shared folder and read again as the next stage's ``docs``.
All but the last stage return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import Scratch, table
from kiln.llm.decontamination import without_overlaps
from kiln.llm.language import identify, train_languages
from kiln.llm.mixing import mixed
from kiln.llm.shingle_join import shingle_components
from kiln.llm.token_files import default_tokenizer, write_token_files

#: Most files whose numbers are sent to all tasks; more are joined by a shuffle.
BROADCAST_FILES = 100_000


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and those whose language is too uncertain."""
    model = train_languages(docs)
    return docs.where(identify(model, F.col("text"))["accepted"])


def numbered(docs: DataFrame) -> DataFrame:
    """Rows of a table read from files with ``__kiln_row``: the number of their file, then their place in it.

    Unlike a number given while a job runs, it is the same however often and on
    however many executors the table is read, so texts need no copy to keep it.
    """
    place = docs.metadataColumn("_metadata")
    files = docs.select(place["file_path"].alias("__kiln_file")).distinct()
    files = Scratch.result(files.withColumn("__kiln_first", (F.row_number().over(Window.orderBy("__kiln_file")) - 1) * F.lit(1 << 40)))
    if files.count() <= BROADCAST_FILES:
        files = F.broadcast(files)
    rows = docs.select("*", place["file_path"].alias("__kiln_file"), place["row_index"].alias("__kiln_at")).join(files, "__kiln_file")
    return rows.select(*docs.columns, (F.col("__kiln_first") + F.col("__kiln_at")).alias("__kiln_row"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Each row of the stored table ``docs`` is a document of its own, so copies that
    repeat an id leave one row and different texts under one id all stay.  Null
    ids come last in a group.
    """
    rows = numbered(docs)
    groups = shingle_components(rows, id_col="__kiln_row")
    # Most documents are alone in their group and always stay.
    shared = groups.where("__kiln_row <> component_id").select("component_id").distinct()
    members = groups.join(shared, "component_id", "left_semi").join(rows.select("__kiln_row", "doc_id"), "__kiln_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__kiln_row"))
    with Scratch(spark) as scratch:
        members = scratch.store(members)
        kept = members.groupBy("component_id").agg(first.alias("first")).select("first.__kiln_row")
        gone = scratch.result(members.select("__kiln_row").join(kept, "__kiln_row", "left_anti"))
    return rows.join(gone, "__kiln_row", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_overlaps(docs, table(spark, folder, "benchmark"))


def to_target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin each source's documents to its target."""
    return mixed(docs)


def to_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as seekable token files and list them."""
    target = f"{spark.sparkContext.getCheckpointDir()}/tokens-{uuid.uuid4().hex}"
    return write_token_files(docs, target, default_tokenizer())


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("source_mix", to_target_mix),
    ("token_files", to_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result lists the token files."""
    docs = table(spark, folder, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            docs = scratch.store(stage(spark, docs, folder))
        return scratch.result(docs)
