"""Basket jobs: cart state, cart summaries and coupon pricing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from storeline.operators import basket as ops
from storeline.plans.base import Job

COUPON_AS_OF = "2026-01-01 00:00:00"
# The store's coupons: code, kind, value, minimum subtotal, active, valid from, valid until (inclusive).
COUPONS = [
    ("SAVE10", "percent", Decimal("10"), None, True, None, None),
    ("FREESHIP", "fixed", Decimal("5.00"), Decimal("25.00"), True, None, None),
    ("WELCOME15", "percent", Decimal("15"), Decimal("50.00"), True, dt.datetime(2024, 1, 1),
     dt.datetime(2024, 12, 31, 23, 59, 59)),
    ("EXPIRED5", "fixed", Decimal("5.00"), None, False, None, None),
]


def cart_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cart and wishlist lines of every customer."""
    return ops.cart_state(Job(spark, data_dir, "cart_state").tables.app_events)


def cart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced cart and wishlist per customer."""
    t = Job(spark, data_dir, "cart_summary").tables
    return ops.cart_summary(ops.cart_state(t.app_events), t.products)


def coupon_pricing(spark: SparkSession, data_dir: str, coupons: list | None = None,
                   as_of: str = COUPON_AS_OF) -> DataFrame:
    """Each customer's cart priced with the coupon of their latest checkout."""
    t = Job(spark, data_dir, "coupon_pricing").tables
    table = spark.createDataFrame(coupons or COUPONS, ops.COUPON_SCHEMA)
    summary = ops.cart_summary(ops.cart_state(t.app_events), t.products)
    return ops.coupon_pricing(summary, t.app_events, table, as_of)
