"""Column descriptions and the per-entity profile."""

from __future__ import annotations

import json

from kiln.plans import customers, profiling
from tests.conftest import duck, scale_dir


def test_descriptions_keep_false_and_zero(spark):
    dim = customers.annotate_metadata(spark, scale_dir("sf0.001"))
    docs = {f.name: json.loads(f.metadata["comment"]) for f in dim.schema.fields}
    assert docs["created_at"]["scd_type"] == 0 and docs["created_at"]["additive"] is False
    assert docs["first_name"]["scd_type"] == 2 and docs["updated_at"]["scd_type"] == 1
    assert "scd_type" not in docs["customer_key"]
    assert all(d["introduced_in_version"] == "0.9.3" and d["definition"] for d in docs.values())
    table = json.loads(dim.schema["id"].metadata["kiln.table"])
    assert table["table"] == "CUSTOMER" and table["grain"]
    assert dim.count() == duck(scale_dir("sf0.001")).execute("SELECT count(DISTINCT id) FROM erp_users").fetchone()[0]


def test_profile_entity_rates_follow_size(spark):
    folder = scale_dir("sf0.01")
    rows = profiling.profile_entity(spark, folder).collect()
    con = duck(folder)
    by_entity = {}
    for r in rows:
        by_entity.setdefault(r["entity_key"], r)
    sizes = {
        "ORDERS": "erp_orders", "DW_USERS_VIEW": "erp_users", "PRODUCTS": "erp_products",
        "FISCAL_CALENDARS": "erp_fiscal_calendars",
    }
    for entity, table in sizes.items():
        n = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        r = by_entity[entity]
        assert r["table_rows"] == n
        assert r["sample_rate"] == (1.0 if n <= 1000 else 0.1 if n <= 100000 else 0.01)
        assert r["row_count"] <= n
