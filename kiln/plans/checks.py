"""Constraint checks and schema-checked reads of the ERP tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kiln.operators import checks as C
from kiln.plans.common import ErpFolder
from kiln.plans.suites import CURRENCIES, ORDER_CHANNELS, ORDER_STATUSES
from kiln.sources.entities import FISCAL_CALENDARS, ORDERS, PRODUCTS, USERS
from kiln.sources.tables import read_declared


def read_entity(spark: SparkSession, data_dir: str):
    """The order table read in full under its declared schema."""
    return read_declared(spark, data_dir, ORDERS.table)


def check_not_null(spark, data_dir):
    """Null counts of every order column."""
    return C.check_not_null(ErpFolder(spark, data_dir).raw(ORDERS))


def check_unique(spark, data_dir):
    """Repeated product SKUs and names."""
    return C.check_unique(ErpFolder(spark, data_dir).raw(PRODUCTS), ["sku", "name"])


def check_accepted_values(spark, data_dir):
    """Order statuses, currencies and channels outside their domains."""
    domains = {"status": ORDER_STATUSES, "currency": CURRENCIES, "channel": ORDER_CHANNELS}
    return C.check_accepted_values(ErpFolder(spark, data_dir).raw(ORDERS), domains)


def check_primary_key(spark, data_dir):
    """Calendar ids that are null or repeated."""
    return C.check_primary_key(ErpFolder(spark, data_dir).raw(FISCAL_CALENDARS), "id")


def check_foreign_key(spark, data_dir):
    """Order references to users and products with no parent row."""
    folder = ErpFolder(spark, data_dir)
    orders = folder.raw(ORDERS)
    return C.union_checks([
        C.check_foreign_key(orders, "user_id", folder.raw(USERS), "id"),
        C.check_foreign_key(orders, "product_id", folder.raw(PRODUCTS), "id"),
    ])


# -- reference SQL (DuckDB) for the tests -----------------------------------

# The 13 declared columns of the order table.
_ORDER_COLUMNS = [
    "id", "xmin__text__bigint", "user_id", "product_id", "status", "quantity", "unit_price", "order_total",
    "currency", "channel", "ordered_at", "shipped_at", "shipping_note",
]
READ_ENTITY_SQL = "SELECT " + ", ".join(_ORDER_COLUMNS) + " FROM erp_orders"
CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count FROM erp_orders"
    for c in _ORDER_COLUMNS
)
CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM erp_products "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for c in ("sku", "name")
)
CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'status' AS column_name, status AS value, count(*) AS row_count FROM erp_orders
WHERE status NOT IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned') GROUP BY status
UNION ALL
SELECT 'currency', currency, count(*) FROM erp_orders WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'CAD') GROUP BY currency
UNION ALL
SELECT 'channel', channel, count(*) FROM erp_orders
WHERE channel NOT IN ('web', 'mobile', 'store', 'partner_api') GROUP BY channel
"""
CHECK_PRIMARY_KEY_SQL = """
SELECT id, count(*) AS row_count FROM erp_fiscal_calendars GROUP BY id HAVING count(*) > 1 OR id IS NULL
"""
CHECK_FOREIGN_KEY_SQL = """
SELECT 'user_id' AS column_name, user_id AS value, count(*) AS child_row_count FROM erp_orders o
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM erp_users u WHERE u.id = o.user_id) GROUP BY user_id
UNION ALL
SELECT 'product_id', product_id, count(*) FROM erp_orders o
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM erp_products p WHERE p.id = o.product_id) GROUP BY product_id
"""
