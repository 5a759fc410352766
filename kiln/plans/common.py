"""Shared pieces of the jobs: reading the ERP folder and run parameters."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import audit as A
from kiln.sources.entities import ERP_SOURCES, Source
from kiln.sources.schemas import AUDIT, AUDIT_COMPLETION, ERROR_EVENT
from kiln.sources.tables import read_declared

# Audit key of a one-off full-refresh screening run over a whole table.
FULL_REFRESH_AUDIT_KEY = 200000


@dataclass(frozen=True)
class RunParameters:
    """Stamps and dates of one load run."""

    release: str = "2026.02"
    engine_version: str = "1.5.2"
    app_version: str = "0.9.3"
    as_of: datetime = datetime(2026, 3, 2, 3, 0, 0)
    history_start: date = date(2007, 4, 1)
    screen_as_of: date = date(2026, 7, 1)


DEFAULTS = RunParameters()


class ErpFolder:
    """The raw and control tables of one folder, read under declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._raw: dict[str, DataFrame] = {}

    def raw(self, source: Source) -> DataFrame:
        """The source table; its schema is checked once per folder object."""
        if source.table not in self._raw:
            self._raw[source.table] = read_declared(self.spark, self.data_dir, source.table)
        return self._raw[source.table]

    def frames(self, sources=ERP_SOURCES) -> dict[Source, DataFrame]:
        return {s: self.raw(s) for s in sources}

    def ledger(self) -> DataFrame:
        return self.spark.read.schema(AUDIT).parquet(f"{self.data_dir}/audit_ledger.parquet")

    def events(self) -> DataFrame:
        return self.spark.read.schema(ERROR_EVENT).parquet(f"{self.data_dir}/error_event_log.parquet")

    def completions(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_COMPLETION).parquet(f"{self.data_dir}/audit_completions.parquet")


def full_refresh_window(df: DataFrame, source: Source, audit_key: int = FULL_REFRESH_AUDIT_KEY) -> DataFrame:
    """The whole table as one audit window: every row with a CDC value.

    The bounds are the table's own minimum and maximum (one small scalar
    query), then the window is an ordinary pushed-down range.
    """
    bounds = df.agg(F.min(source.cdc), F.max(source.cdc)).first()
    if bounds[0] is None:
        return A.cdc_slice(df.limit(0), source.cdc, 0, -1, audit_key)
    return A.cdc_slice(df, source.cdc, bounds[0], bounds[1], audit_key)


def entity_window(folder: ErpFolder, source: Source, audits: DataFrame) -> DataFrame:
    """Rows of ``source`` tagged with the audit (of ``audits``) whose window holds them."""
    return A.tag_windows(folder.raw(source), source.cdc, audits)


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps from separate driver threads and return their results.

    Spark schedules jobs submitted from several threads side by side, so
    steps that write different tables overlap instead of queueing; an error
    in any step is raised here.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def local_copy(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A small table (ledger rows) brought to the driver once and reused.

    Later collects and broadcasts of the copy run without scanning storage
    again; use it only for tables bounded by the number of audits.
    """
    return spark.createDataFrame(df.collect(), df.schema)
