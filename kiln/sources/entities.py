"""Declared source entities.

A source entity is a raw table with a change-data-capture column whose value
rises as rows land, and a record identifier.  Screens and audits address it
as ``database.schema.entity``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Source:
    """A raw table as the loader sees it."""

    entity_key: str
    table: str
    cdc: str
    record_id: str = "id"
    database: str = "RAW"
    schema: str = "ERP"
    entity_type: str = "Table"

    @property
    def prefix(self) -> str:
        """Prefix of every screen name on this entity."""
        return f"{self.database}_{self.schema}_{self.entity_key}".upper()


# The four ERP sources of the raw zone: entity key, table, CDC column.
FISCAL_CALENDARS = Source("FISCAL_CALENDARS", "erp_fiscal_calendars", "xmin__text__bigint")
PRODUCTS = Source("PRODUCTS", "erp_products", "xmin__text__bigint")
USERS = Source("DW_USERS_VIEW", "erp_users", "xmin")
ORDERS = Source("ORDERS", "erp_orders", "xmin__text__bigint")

ERP_SOURCES: tuple[Source, ...] = (FISCAL_CALENDARS, PRODUCTS, USERS, ORDERS)


def source_for(entity_key: str, sources=ERP_SOURCES) -> Source:
    for s in sources:
        if s.entity_key == entity_key:
            return s
    raise KeyError(f"unknown entity {entity_key!r}")
