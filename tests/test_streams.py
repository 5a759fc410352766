"""Streaming loads: restart from the checkpoint, several micro-batches."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from kiln.plans.common import ErpFolder
from kiln.sources.entities import USERS
from kiln.sources.warehouse import Warehouse
from kiln.streaming import users as stream_users
from tests.compare import assert_same_rows
from tests.conftest import duck, scale_dir


def _landing(spark, df, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix="kiln-landing-", dir="/tmp")
    df.repartition(parts).write.mode("append").parquet(folder)
    return folder


def test_user_stream_one_audit_per_batch(spark):
    users = ErpFolder(spark, scale_dir("sf0.001")).raw(USERS)
    landing = _landing(spark, users, 4)
    wh = Warehouse.fresh(spark, "test-user-stream")
    staged = stream_users.run_user_load(spark, landing, "*.parquet", wh)
    ledger = wh.read_snapshot("audit_ledger")
    assert ledger.count() == 4
    assert {r[0] for r in ledger.select("audit_status").collect()} == {"Completed"}
    assert wh.read_snapshot("audit_fact").count() == 4
    ids = [r[0] for r in staged.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert staged.where(F.col("row_quality_score") == "Reject").count() == 0
    # How the rows fall into batches changes nothing.
    assert_same_rows(staged, duck(scale_dir("sf0.001")), stream_users.STREAM_USERS_LOAD_SQL)
    # A rerun on the same checkpoint finds nothing new and changes nothing.
    again = stream_users.run_user_load(spark, landing, "*.parquet", wh)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, staged.collect()))
    assert wh.read_snapshot("audit_ledger").count() == 4
