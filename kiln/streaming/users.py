"""Load users as they land, one audit per micro-batch.

Each micro-batch opens an audit over its own rows, runs the user row
screens, logs the events, scores and rejects rows, appends the survivors to
the staged batches (a table partitioned by audit) and closes the audit.
Every write is keyed by the audit key, which is derived from the batch id:
ledger and fact rows are replaced, and events and staged rows overwrite
their audit's partition, so a batch replayed after a restart changes
nothing twice and each batch writes only its own rows.  The staged users
table (newest accepted version per user by CDC value) is the staged batches
superseded when read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators import audit as A
from kiln.operators import staging as Q
from kiln.operators.events import key_events
from kiln.operators.keys import max_key
from kiln.operators.screening import own_score, screen_events
from kiln.plans import suites
from kiln.plans.common import DEFAULTS, RunParameters
from kiln.sources.entities import USERS
from kiln.sources.schemas import AUDIT, AUDIT_FACT, ERP_USERS, ERROR_EVENT
from kiln.sources.warehouse import Warehouse

STAGED_BATCHES = "staging_erp_users_batches"
STAGED_SCHEMA = T.StructType(
    [*ERP_USERS.fields, T.StructField("audit_key", T.LongType()), T.StructField("row_quality_score", T.StringType())]
)
FIRST_STREAM_AUDIT_KEY = 300000


def user_stream(spark: SparkSession, folder: str, file_glob: str, max_files: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(ERP_USERS)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


class UserBatchLoader:
    """The ``foreachBatch`` body of the users load."""

    def __init__(self, wh: Warehouse, params: RunParameters = DEFAULTS, first_key: int = FIRST_STREAM_AUDIT_KEY):
        self.wh = wh
        self.params = params
        self.first_key = first_key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh, spark = self.wh, batch.sparkSession
        audit_key = self.first_key + int(batch_id)
        rows = batch.where(F.col(USERS.cdc).isNotNull()).withColumn("audit_key", F.lit(audit_key).cast("long")).cache()
        bounds = rows.agg(F.min(USERS.cdc), F.max(USERS.cdc)).first()
        if bounds[0] is None:
            rows.unpersist()
            return
        p = self.params
        audit = spark.createDataFrame(
            [(audit_key, A.IN_PROCESS, USERS.cdc.upper(), USERS.entity_type, USERS.entity_key, USERS.schema,
              USERS.database, p.release, p.engine_version, p.app_version, str(bounds[0]), str(bounds[1]))],
            AUDIT,
        )
        ledger = wh.read_snapshot("audit_ledger", AUDIT)
        ledger = audit if ledger is None else ledger.where(F.col("audit_key") != audit_key).unionByName(audit)
        wh.write_snapshot("audit_ledger", ledger)

        screens = suites.users_row_screens(p.history_start, p.screen_as_of)
        events = screen_events(rows, screens, USERS)
        log = wh.read_partitions("error_event_log", ERROR_EVENT)
        # Keys follow every other audit's keys, so a replayed batch gets the same ones.
        others = log.where(F.col("audit_key") != audit_key)
        wh.write_partitions("error_event_log", key_events(events, max_key(others, "error_event_key")))
        logged = wh.read_partitions("error_event_log", ERROR_EVENT).where(F.col("audit_key") == audit_key)

        # Events name users, not versions, so each row is scored by its own failures:
        # a rejected version does not take the user's other versions with it.
        kept = Q.reject(rows.withColumn("row_quality_score", own_score(screens)))
        wh.write_partitions(STAGED_BATCHES, kept.select(*STAGED_SCHEMA.fieldNames()))

        now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        fact = A.audit_metrics(audit, A.records_per_audit(rows, USERS.record_id), logged, now)
        facts = wh.read_snapshot("audit_fact", AUDIT_FACT)
        facts = fact if facts is None else facts.where(F.col("audit_key") != audit_key).unionByName(fact)
        wh.write_snapshot("audit_fact", facts)
        wh.write_snapshot("audit_ledger", A.audit_close(wh.read_snapshot("audit_ledger", AUDIT), fact))
        rows.unpersist()


def run_user_load(spark: SparkSession, source_dir: str, file_glob: str, wh: Warehouse, params: RunParameters = DEFAULTS) -> DataFrame:
    """Process every available user file and return the staged users."""
    query = (
        user_stream(spark, source_dir, file_glob)
        .writeStream.foreachBatch(UserBatchLoader(wh, params))
        .option("checkpointLocation", f"{wh.root}/_checkpoint_users")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return staged_users(wh)


def staged_users(wh: Warehouse) -> DataFrame:
    """The newest accepted version of each user over all staged batches."""
    batches = wh.read_partitions(STAGED_BATCHES, STAGED_SCHEMA)
    return Q.supersede(batches, USERS.record_id, [USERS.cdc]).select(*ERP_USERS.fieldNames(), "row_quality_score")


def stream_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users staged from reading the user table as a stream."""
    wh = Warehouse.fresh(spark, "stream_users_load")
    return run_user_load(spark, data_dir, f"{USERS.table}.parquet", wh)


# -- reference SQL (DuckDB) for the tests -----------------------------------

# Per user, the newest version that is not rejected, scored by the screens it fails itself.
STREAM_USERS_LOAD_SQL = """
SELECT *, CASE WHEN first_name IS NULL OR length(first_name) < 3 OR NOT regexp_full_match(first_name, '[\\sA-Za-z''-]*')
                 OR created_at < TIMESTAMP '2007-04-01 00:00:00' OR created_at > TIMESTAMP '2026-07-02 00:00:00'
                 OR (first_name = 'Ann' AND NOT is_anonymous) OR (is_anonymous AND last_login_at IS NOT NULL)
               THEN 'Flag' ELSE 'Passed' END AS row_quality_score
FROM erp_users WHERE first_name IS NULL OR first_name NOT IN ('test', 'R2D2')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY xmin DESC) = 1
"""
