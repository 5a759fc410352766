"""Customer dimension, key and profile jobs against their reference SQL."""

from __future__ import annotations

import pytest

from kiln.plans import customers as D
from kiln.plans import profiling as P
from kiln.plans import staging as Q
from tests.compare import assert_same_rows
from tests.conftest import duck, scale_dir

CASES = {
    "scd_initial_load": (D.scd_initial_load, D.SCD_INITIAL_LOAD_SQL),
    "scd_merge": (D.scd_merge, D.SCD_MERGE_SQL),
    "scd_type2_versions": (D.scd_type2_versions, D.SCD_TYPE2_VERSIONS_SQL),
    "scd_type1_overwrite": (D.scd_type1_overwrite, D.SCD_TYPE1_OVERWRITE_SQL),
    "scd_type0_inherit": (D.scd_type0_inherit, D.SCD_TYPE0_INHERIT_SQL),
    "surrogate_keys": (D.surrogate_keys, D.SURROGATE_KEYS_SQL),
    "dim_customer_load": (D.dim_customer_load, D.dim_customer_load_sql(Q.STAGE_LATEST_BATCH_SQL)),
    "profile_columns": (P.profile_columns, P.PROFILE_COLUMNS_SQL),
    "profile_frequencies": (P.profile_frequencies, P.PROFILE_FREQUENCIES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = scale_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_data_dictionary(spark):
    folder = scale_dir("sf0.001")
    df = D.data_dictionary(spark, folder).drop("definition")
    assert_same_rows(df, duck(folder), D.DATA_DICTIONARY_SQL)
