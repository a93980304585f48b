"""Stock snapshots: newest line per stockist and SKU, and ERP-versus-warehouse anomaly alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STOCK_COLUMNS = [
    "snapshot_id", "stockist_id", "distributor_id", "area_id", "inventory_date", "snapshot_ts", "sku_id",
    "sku_name", "on_hand_qty", "on_order_qty", "erp_quantity", "warehouse_quantity", "days_on_hand",
]
STOCK_KEY = ["stockist_id", "sku_id"]
# Alert reasons, in the order they are listed.
REASONS = ["negative_stock", "stale_snapshot", "erp_vs_warehouse_mismatch"]


def _winners(stock: DataFrame) -> DataFrame:
    """Per (stockist_id, sku_id), ``_w._row``: the newest row as a struct."""
    rest = [c for c in STOCK_COLUMNS if c not in STOCK_KEY + ["inventory_date", "snapshot_ts", "snapshot_id"]]
    order = [F.col("inventory_date"), F.col("snapshot_ts").isNotNull(), F.col("snapshot_ts"), F.col("snapshot_id"),
             *[F.col(c) for c in rest]]
    row = F.struct(*[F.col(c) for c in STOCK_COLUMNS])
    return stock.groupBy(*STOCK_KEY).agg(F.max(F.struct(*order, row.alias("_row"))).alias("_w"))


def current_stock_lines(stock: DataFrame) -> DataFrame:
    """The newest line per stockist and SKU (the rows ``latest_inventory`` flags), straight from one
    map-side aggregate."""
    return _winners(stock).select(*[F.col(f"_w._row.{c}").alias(c) for c in STOCK_COLUMNS])


def latest_inventory(stock: DataFrame) -> DataFrame:
    """Every snapshot row plus ``is_latest``, true on exactly one row per (stockist_id, sku_id): the newest
    by inventory_date, snapshot_ts (NULLs last), snapshot_id, then the other columns.

    Exact copies are first counted per distinct row (a map-side aggregate, so a group of copies holding a
    large share of the rows collapses before the shuffle); the winner per key is picked from the distinct
    rows, joined back once, and each distinct row is expanded to its count with only the first copy of
    the winning row flagged."""
    row = F.struct(*[F.col(c) for c in STOCK_COLUMNS])
    distinct_rows = stock.groupBy(*STOCK_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    winners = _winners(distinct_rows).select(*STOCK_KEY, F.col("_w._row").alias("_win"))
    tagged = distinct_rows.join(winners, STOCK_KEY).withColumn("_is_win", row.eqNullSafe(F.col("_win")))
    copies = tagged.select(*STOCK_COLUMNS, "_is_win",
                           F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
    return copies.select(*STOCK_COLUMNS, (F.col("_is_win") & (F.col("_copy") == 1)).alias("is_latest"))


def _number(text_col: str):
    """The text as a decimal number; anything else, words for infinity and the like included, counts 0."""
    text = F.trim(text_col)
    number = text.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?\z")
    return F.when(number, text.try_cast("double")).otherwise(0.0)


def stock_alerts(lines: DataFrame, as_of: str, discrepancy: float = 10, stale_minutes: int = 180) -> DataFrame:
    """Per area over current lines (``current_stock_lines``, or the flagged rows of ``latest_inventory``):
    summed ERP and warehouse counts (unparsable text counts 0), the last snapshot, availability and the
    three flags; only flagged areas are kept."""
    if "is_latest" in lines.columns:
        lines = lines.where(F.col("is_latest"))
    current = lines.where(F.col("area_id").isNotNull())
    per_area = current.groupBy("area_id").agg(
        F.sum(_number("erp_quantity")).alias("erp_quantity"),
        F.sum(_number("warehouse_quantity")).alias("warehouse_quantity"),
        F.coalesce(F.max("snapshot_ts"), F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))).alias("last_snapshot"),
    )
    as_of_ts = F.to_timestamp_ntz(F.lit(as_of))
    cutoff = as_of_ts - F.make_dt_interval(mins=F.lit(stale_minutes))
    erp, wh = F.col("erp_quantity"), F.col("warehouse_quantity")
    negative = wh < 0
    stale = F.col("last_snapshot") < cutoff
    mismatch = F.abs(wh - erp) >= discrepancy
    flagged = per_area.select(
        "area_id", "erp_quantity", "warehouse_quantity",
        F.when(erp > 0, F.greatest(wh, F.lit(0.0)) / erp).otherwise(F.lit(0.0)).alias("availability_rate"),
        (wh - erp).alias("discrepancy"),
        negative.alias("is_negative_stock"), stale.alias("is_stale_snapshot"),
        mismatch.alias("is_significant_mismatch"),
        F.when(negative | stale, "critical").otherwise("warning").alias("severity"),
        F.concat_ws(", ", *[F.when(c, F.lit(n)) for n, c in zip(REASONS, [negative, stale, mismatch])]).alias(
            "alert_reason"
        ),
        "last_snapshot", as_of_ts.alias("generated_at"),
    )
    return flagged.where(
        F.col("is_negative_stock") | F.col("is_stale_snapshot") | F.col("is_significant_mismatch")
    )


def stock_alert_digest(alerts: DataFrame) -> DataFrame:
    """One message naming every critical area (sorted as text), or no row when there is none."""
    critical = alerts.where(F.col("severity") == "critical")
    areas = critical.agg(
        F.array_join(F.array_sort(F.collect_set("area_id")), ", ").alias("areas"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0)
    return areas.select(
        "areas",
        F.concat(
            F.lit(":rotating_light: Critical stock anomalies detected in areas "), F.col("areas"),
            F.lit(". Please review the fact_stock_alerts table for details."),
        ).alias("message"),
    )


def inventory_risk(stock: DataFrame, feed: DataFrame, until: str, days: int = 30) -> DataFrame:
    """How many days the stock of each product lasts if it sells as in the ``days`` before ``until``. SKUs that name no product
    are left out; a product that only one side knows has 0 on the other."""
    newest = F.max(F.struct("inventory_date", "snapshot_ts", "on_hand_qty"))  # NULL is the least
    number = F.regexp_extract("sku_id", r"\ASKU-([0-9]{5,})\z", 1)
    product = F.when(number != "", number).try_cast("bigint")
    written_so = F.lpad(product.cast("string"), 5, "0") == number
    written_so = F.when(F.length(product.cast("string")) > 5, product.cast("string") == number).otherwise(written_so)
    on_hand = stock.groupBy(*STOCK_KEY).agg(newest.alias("_n")).where(written_so).groupBy(product.alias("product_id")).agg(
        F.coalesce(F.sum("_n.on_hand_qty"), F.lit(0)).alias("on_hand"))
    end = F.to_timestamp_ntz(F.lit(until))
    lines = feed.where((F.col("order_date") >= end - F.make_dt_interval(days=F.lit(days))) & (F.col("order_date") < end))
    lines = lines.where("product_id is not null").select(
        "order_id", "order_date", "product_id", "product_name", "price", "quantity").distinct()
    demand = lines.groupBy("product_id").agg((F.sum(F.coalesce("quantity", F.lit(1))) / days).alias("daily_demand"))
    both = on_hand.join(demand, "product_id", "full").select(
        "product_id", F.coalesce("on_hand", F.lit(0)).cast("decimal(38,2)").alias("on_hand"),
        F.coalesce("daily_demand", F.lit(0.0)).alias("daily_demand"))
    cover = F.when(F.col("daily_demand") > 0, F.col("on_hand").cast("double") / F.col("daily_demand"))
    return both.select("*", cover.alias("days_of_cover"))
