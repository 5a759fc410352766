"""Declared schemas of the raw sources and the control tables."""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
BOOLEAN = T.BooleanType()
DATE = T.DateType()
TIMESTAMP_NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ERP_ORDERS = _struct(
    ("id", BIGINT), ("xmin__text__bigint", BIGINT), ("user_id", BIGINT), ("product_id", BIGINT),
    ("status", STRING), ("quantity", INT), ("unit_price", T.DecimalType(12, 2)),
    ("order_total", T.DecimalType(14, 2)), ("currency", STRING), ("channel", STRING),
    ("ordered_at", TIMESTAMP_NTZ), ("shipped_at", TIMESTAMP_NTZ), ("shipping_note", STRING),
)
ERP_USERS = _struct(
    ("id", BIGINT), ("xmin", BIGINT), ("created_at", TIMESTAMP_NTZ), ("updated_at", TIMESTAMP_NTZ),
    ("last_login_at", TIMESTAMP_NTZ), ("first_name", STRING), ("last_name", STRING),
    ("email_address", STRING), ("is_anonymous", BOOLEAN),
)
ERP_PRODUCTS = _struct(
    ("id", BIGINT), ("xmin__text__bigint", BIGINT), ("sku", STRING), ("name", STRING), ("category", STRING),
    ("list_price", T.DecimalType(10, 2)), ("is_active", BOOLEAN), ("discontinued_at", DATE),
    ("weight_grams", INT), ("updated_at", TIMESTAMP_NTZ),
)
ERP_FISCAL_CALENDARS = _struct(
    ("id", BIGINT), ("date", DATE), ("day_of_week", STRING), ("week_day_number", INT), ("fiscal_year", INT),
    ("fiscal_qtr", INT), ("fiscal_period", INT), ("fiscal_week", INT), ("is_first_day_fiscal_period", BOOLEAN),
    ("iso_year", INT), ("iso_qtr", INT), ("iso_month", INT), ("iso_week", INT), ("hol_ind", INT),
    ("holiday", STRING), ("xmin__text__bigint", BIGINT),
)
AUDIT = _struct(
    ("audit_key", BIGINT), ("audit_status", STRING), ("cdc_target", STRING), ("entity_type", STRING),
    ("entity_key", STRING), ("schema_key", STRING), ("database_key", STRING), ("release", STRING),
    ("engine_version", STRING), ("app_version", STRING), ("lowest_cdc", STRING), ("highest_cdc", STRING),
)
ERROR_EVENT = _struct(
    ("error_event_key", BIGINT), ("audit_key", BIGINT), ("screen_name", STRING), ("error_subject", STRING),
    ("record_identifier", STRING), ("error_event_action", STRING),
)
AUDIT_COMPLETION = _struct(("audit_key", BIGINT), ("audit_completed_at", TIMESTAMP_NTZ))
AUDIT_FACT = _struct(
    ("audit_key", BIGINT), ("gross_record_count", BIGINT), ("validated_record_count", BIGINT),
    ("error_event_count", BIGINT), ("clean_record_count", BIGINT), ("audit_completed_at", TIMESTAMP_NTZ),
    ("audit_date_key", INT),
)

DECLARED = {
    "erp_orders": ERP_ORDERS,
    "erp_users": ERP_USERS,
    "erp_products": ERP_PRODUCTS,
    "erp_fiscal_calendars": ERP_FISCAL_CALENDARS,
    "audit_ledger": AUDIT,
    "error_event_log": ERROR_EVENT,
}
