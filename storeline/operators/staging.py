"""Typed staging of raw feeds: one select of casts, renames, blank-to-NULL ids and defaults per feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions import blank_to_null


@dataclass(frozen=True)
class Field:
    """One staged column: its source column, Spark type, whether a blank value becomes NULL, and a default
    for NULL (a SQL literal)."""

    name: str
    source: str | None = None
    type: str | None = None
    blank_null: bool = False
    default: str | None = None


def _column(f: Field) -> Column:
    c = F.col(f.source or f.name)
    if f.blank_null:
        c = blank_to_null(c)
    if f.type:
        c = c.cast(f.type)
    if f.default is not None:
        c = F.coalesce(c, F.expr(f.default))
    return c.alias(f.name)


def typed_staging(raw: DataFrame, spec: Sequence[Field]) -> DataFrame:
    """Stages ``raw`` by ``spec``. A value that cannot be cast fails the job (strict casts), so bad feeds
    stop before publishing."""
    return raw.select(*[_column(f) for f in spec])


# Staging specifications of the feeds that are used as they arrive, apart from types and blanks.
STAGING_SPECS: dict[str, list[Field]] = {
    "support_interactions": [
        Field("interaction_id", type="bigint"), Field("order_id", type="bigint"), Field("csr_id", type="bigint"),
        Field("interaction_ts", type="timestamp_ntz"), Field("channel"),
        Field("resolution_minutes", type="int"), Field("resolution_status"),
    ],
    "shoppers": [
        Field("customer_id", type="bigint"), Field("first_name"), Field("last_name"), Field("email"),
        Field("phone"), Field("address"), Field("signup_date", type="timestamp_ntz"),
    ],
    "csr_badges": [
        Field("csr_id", type="bigint"), Field("badge_type"), Field("awarded_at", type="timestamp_ntz"),
        Field("expires_at", type="timestamp_ntz"),
    ],
    "distributor_master": [
        Field("distributor_id"), Field("distributor_name"), Field("parent_distributor_id", blank_null=True),
        Field("zone"), Field("address_line1"), Field("address_line2"), Field("city"), Field("state"),
        Field("postal_code"), Field("country"), Field("effective_from", type="date"),
        Field("effective_to", type="date"), Field("is_current", type="boolean", default="false"),
    ],
    "stock_snapshots": [
        Field("snapshot_id"), Field("stockist_id"), Field("distributor_id", blank_null=True),
        Field("inventory_date", type="date"), Field("sku_id"), Field("sku_name"),
        Field("on_hand_qty", type="decimal(18,2)"), Field("on_order_qty", type="decimal(18,2)"),
    ],
    "order_items": [
        Field("order_id", type="bigint"), Field("customer_id", type="bigint"),
        Field("product_id", type="bigint"), Field("order_date", type="timestamp_ntz"),
        Field("total_amount", type="decimal(18,2)"), Field("order_status", source="order_level_payment_status"),
    ],
}
