"""Stages of the corpus pipeline on rows with null and repeated ids."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_stays_of_each_group_whatever_its_ids(spark, tmp_path):
    text = {k: " ".join(f"{k}{n}" for n in range(40)) for k in "abcde"}
    rows = [
        (None, text["a"]), (4, text["b"]), (4, text["b"]), (None, text["c"]), (7, text["c"]), (9, text["c"] + " more"),
        (None, text["d"]), (None, text["d"]), (4, text["e"]), (5, None), (None, None),
    ]
    # A column of the table's own named like a helper's stays as it is.
    made = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("own"))
    made.repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(None, text["a"]), (4, text["b"]), (7, text["c"]), (None, text["d"]), (4, text["e"]), (5, None), (None, None)]
    assert sorted(map(tuple, kept.where("row = 'own'").drop("row").collect()), key=str) == sorted(expected, key=str)


def test_language_stage_without_labelled_text_rejects_all(spark):
    schema = "doc_id long, text string, lang string, source string"
    for rows in ([], [(1, "some words", None, "a"), (2, None, "en", "a")]):
        docs = spark.createDataFrame(rows, schema)
        assert corpus_pipeline.known_language(spark, docs, "").collect() == []
