"""Which visit led to an order, and net revenue by the channel of that visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions import norm_text
from storeline.operators.sales import order_headers

REFUNDED = "refunded"
TAX_RATE = "0.08"


def latest_before(rows: DataFrame, marks: DataFrame, key: str, at: str, period: Column) -> DataFrame:
    """``rows`` with ``mark``: the greatest ``mark`` (a struct that starts with its time) of the same ``key`` whose time is at
    or before the column ``at``, or NULL.

    ``period`` cuts the column ``at`` of both sides into stretches in the order of time. Within a stretch rows and marks are
    sorted together; from earlier stretches only the last mark counts. So a key with most of the rows is dealt to as many
    tasks as it has stretches."""
    time = marks.schema["mark"].dataType.names[0]
    known = marks.where(F.col(key).isNotNull()).select(key, F.col("mark").getField(time).alias(at), "mark")
    both = rows.withColumn("_row", F.lit(True)).unionByName(known, allowMissingColumns=True).withColumn("_period", period)
    so_far = Window.partitionBy(key, "_period").orderBy(at, F.col("_row").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    near = both.withColumn("_near", F.max("mark").over(so_far)).where("_row")
    earlier = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    stretches = both.groupBy(key, "_period").agg(F.max("mark").alias("_last")).withColumn("_before", F.max("_last").over(earlier))
    found = near.drop("mark").join(stretches.select(key, "_period", "_before"), [key, "_period"], "left")
    return found.withColumn("mark", F.coalesce("_near", "_before")).select(*rows.columns, "mark")


def order_attribution(feed: DataFrame, events: DataFrame) -> DataFrame:
    """Each order with the customer's last visit at or before it, however long ago, and the channel of that visit
    ('frontend' if it has none). Orders without such a visit stay, without a channel."""
    orders = order_headers(feed).drop("status")
    visits = events.select("customer_id", F.struct("created_at", "event_id", "session_id", "source").alias("mark"))
    datable = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    found = latest_before(orders.where(datable), visits, "customer_id", "order_date", F.date_trunc("week", "order_date"))
    found = found.unionByName(orders.where(~datable), allowMissingColumns=True)
    source = norm_text("mark.source")
    channel = F.when(F.col("mark").isNotNull(), F.when(source != "", source).otherwise("frontend"))
    return found.select("order_id", "customer_id", "order_date", "total_amount", F.col("mark.created_at").alias("visited_at"),
                        "mark.session_id", channel.alias("channel"))


def net_revenue(feed: DataFrame, products: DataFrame, attribution: DataFrame) -> DataFrame:
    """Gross revenue at catalogue prices less discounts, refunds and taxes, per day and channel of ``order_attribution``. Lines
    that are repeated, also for a second payment, count once."""
    refunded = F.bool_or(F.coalesce(
        (norm_text("order_level_payment_status") == REFUNDED) | (norm_text("transaction_payment_status") == REFUNDED), F.lit(False)))
    status = feed.groupBy("order_id").agg(refunded.alias("refunded"))
    lines = feed.where("price is not null and quantity is not null").select(
        "order_id", "product_id", "product_name", "price", "quantity").distinct()
    catalogue = products.select("product_id", F.col("price").alias("_listed"))
    paid, listed = F.col("price") * F.col("quantity"), F.coalesce("_listed", "price") * F.col("quantity")
    # Sums per order come first, so that an order's date, channel and status are joined once.
    per_order = lines.join(catalogue, "product_id", "left").groupBy("order_id").agg(F.sum(listed).alias("gross"), F.sum(paid).alias("paid"))
    orders = per_order.join(status, "order_id").join(attribution.select("order_id", "order_date", "channel"), "order_id")
    sums = orders.groupBy(F.to_date("order_date").alias("sale_date"), "channel").agg(
        F.sum("gross").alias("gross"), F.sum(F.col("gross") - F.col("paid")).alias("discounts"),
        F.sum(F.when(F.col("refunded"), F.col("paid")).otherwise(0)).alias("refunds"))
    money = lambda c: c.cast("decimal(34,2)")
    sums = sums.select("sale_date", "channel", *[money(F.col(c)).alias(c) for c in ("gross", "discounts", "refunds")])
    kept = money(F.col("gross") - F.col("discounts") - F.col("refunds"))
    taxes = F.round(kept * F.lit(TAX_RATE).cast("decimal(2,2)"), 2)
    whole = lambda c, name: c.cast("decimal(38,2)").alias(name)
    return sums.select(
        "sale_date", "channel", whole(F.col("gross"), "gross_revenue"), whole(F.col("discounts"), "discounts"),
        whole(F.col("refunds"), "refunds"), whole(taxes, "taxes"), whole(kept - taxes, "net_revenue"))


def bundle_affinity(feed: DataFrame) -> DataFrame:
    """Products bought together: for each ordered pair, the number of baskets with both, the share of the first one's baskets
    that hold the second, and how much more often that is than by chance."""
    items = feed.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    baskets = items.groupBy("product_id").agg(F.count("*").alias("_baskets"))
    every = items.agg(F.countDistinct("order_id").alias("_all"))  # one row
    other = items.withColumnRenamed("product_id", "add_on_product_id")
    together = items.join(other, "order_id").where("product_id < add_on_product_id").groupBy("product_id", "add_on_product_id").agg(
        F.count("*").alias("orders_together"))
    both_ways = together.unionByName(together.select(
        F.col("product_id").alias("add_on_product_id"), F.col("add_on_product_id").alias("product_id"), "orders_together"))
    of_other = baskets.select(F.col("product_id").alias("add_on_product_id"), F.col("_baskets").alias("_others"))
    joined = both_ways.join(baskets, "product_id").join(of_other, "add_on_product_id").join(F.broadcast(every), how="cross")
    n = F.col("orders_together").cast("double")
    return joined.select(
        "product_id", "add_on_product_id", "orders_together", (n / F.col("_baskets")).alias("affinity_score"),
        (n * F.col("_all") / (F.col("_baskets").cast("double") * F.col("_others"))).alias("lift"))
