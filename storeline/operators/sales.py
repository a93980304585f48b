"""Order feed normalisation, the order-line fact and category revenue marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeline.functions import asc_nulls_last_key, first_row, money, title_first
from storeline.operators.logistics import delay_days_expr, penalty, sla_met_expr


# What decides which feed row of a product or a payment is its first, NULLs last; these are all the columns used of it.
PRODUCT_ROW = ["order_date", "order_id", "product_name", "category", "price"]
PAYMENT_ROW = ["order_date", "order_id", "payment_method", "transaction_payment_status"]


def first_rows(feed: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key`` and ``columns`` of the first feed row of each non-NULL ``key``, in the order of these columns. First rows
    of several feeds together give those of all rows."""
    picked = feed.where(F.col(key).isNotNull()).groupBy(key).agg(first_row(asc_nulls_last_key(*columns), []).alias("_r"))
    return picked.select(key, *[F.col(f"_r._o{2 * i + 1}").alias(c) for i, c in enumerate(columns)])


def feed_products(feed: DataFrame) -> DataFrame:
    """One row per non-NULL product_id, taken unchanged from its first feed row."""
    return first_rows(feed, "product_id", PRODUCT_ROW).select("product_id", "product_name", "category", "price")


def feed_payments(feed: DataFrame) -> DataFrame:
    """One row per non-NULL payment_id, taken unchanged from its first feed row."""
    return first_rows(feed, "payment_id", PAYMENT_ROW).select(
        "payment_id", "order_id", "payment_method", "transaction_payment_status")


def line_fact(feed: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Every feed row left-joined to its product and to every payment of its order: the order-line fact
    without the customer's name columns. Because shoppers hold one row per customer, the customer join
    of ``fact_order_items`` never adds or drops rows, so marts that need no names use this and save a
    shuffle of the line table by customer. With ``orders`` (order_id) only lines of these orders are joined."""
    lines = feed.select(
        "order_id", "customer_id", "order_date", "total_amount", "product_id",
        F.col("order_level_payment_status").alias("order_status"),
    )
    products = feed_products(feed).select("product_id", "product_name", "category")
    payments = feed_payments(feed).select(
        "order_id", "payment_method", F.col("transaction_payment_status").alias("payment_status")
    )
    if orders is not None:
        lines, payments = (x.join(orders, "order_id", "left_semi") for x in (lines, payments))
    return lines.join(products, "product_id", "left").join(payments, "order_id", "left")


def fact_order_items(feed: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every feed row left-joined to its product, every payment of its order and its customer."""
    people = shoppers.select("customer_id", "first_name", "last_name", "email")
    fact = line_fact(feed).join(people, "customer_id", "left")
    return fact.select(
        "order_id", "customer_id", "first_name", "last_name", "email", "product_id", "product_name", "category",
        "total_amount", "order_status", "payment_method", "payment_status", "order_date",
    )


def order_metrics(fact: DataFrame) -> DataFrame:
    """Distinct orders and summed order amount per category (NULL a group)."""
    return fact.groupBy("category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_revenue"),
    )


def category_delivery_metrics(fact: DataFrame, current: DataFrame) -> DataFrame:
    """Per category over fact rows matched to their orders' current delivery rows: SLA rate, delays,
    unlinked share and penalty. A row without a delivery counts as not met, 0 days late, unlinked."""
    deliveries = current.select(
        "order_id",
        F.lit(True).alias("_matched"),
        sla_met_expr(F.col("actual_delivery_date"), F.col("sla_due_date")).alias("_met"),
        delay_days_expr(F.col("actual_delivery_date"), F.col("sla_due_date")).alias("_delay"),
        F.col("distributor_id").isNull().alias("_unlinked"),
    )
    joined = fact.select("order_id", "category").join(deliveries, "order_id", "left")
    matched = F.col("_matched").isNotNull()
    grouped = joined.groupBy("category").agg(
        F.avg(F.when(matched & F.col("_met"), 1).otherwise(0)).alias("sla_adherence_rate"),
        F.avg(F.when(matched, F.col("_delay")).otherwise(0)).alias("avg_delay_days"),
        F.coalesce(F.sum(F.when(matched, F.col("_delay")).otherwise(0)), F.lit(0)).cast("bigint")
        .alias("total_delay_days"),
        F.avg(F.when(matched & ~F.col("_unlinked"), 0).otherwise(1)).alias("unlinked_order_pct"),
    )
    return grouped.select(
        "category", "sla_adherence_rate", "avg_delay_days", "total_delay_days", "unlinked_order_pct",
        penalty(F.col("total_delay_days")).alias("delay_penalty_amount"),
    )


def order_sums(feed: DataFrame) -> DataFrame:
    """Feed lines and their amount per order and product."""
    return feed.groupBy("order_id", "product_id").agg(F.count("*").alias("lines"), F.sum("total_amount").alias("amount"))


def delivery_sums(current: DataFrame) -> DataFrame:
    """Deliveries of each order, how many were in time, late (and by how many days) and without a distributor."""
    met = sla_met_expr(F.col("actual_delivery_date"), F.col("sla_due_date"))
    delay = delay_days_expr(F.col("actual_delivery_date"), F.col("sla_due_date"))
    return current.groupBy("order_id").agg(
        F.count("*").alias("_deliveries"), F.count_if(met).alias("_met"), F.sum(delay).alias("_delay"),
        F.count(delay).alias("_delays"), F.count_if(F.col("distributor_id").isNull()).alias("_unlinked"),
    )


CATEGORY_SUMS = ("category string, orders bigint, revenue decimal(38,2), fact_rows bigint, met bigint, unlinked bigint, "
                 "delay_days bigint, delays bigint")


def category_sums(lines: DataFrame, payments: DataFrame, categories: DataFrame, deliveries: DataFrame, *by: str) -> DataFrame:
    """What ``kpis_of_sums`` needs of each category, from ``order_sums``, the number of ``payments`` per order, the
    category of each product and ``delivery_sums``. With the columns ``by`` of the lines, one row for each of their
    values; these rows add up if no order has several values.

    The fact repeats a line for each payment of its order, and matching repeats it again for each delivery. Here
    lines, payments and deliveries are first summed up per order and then weighted by these numbers."""
    each = lines.join(categories, "product_id", "left").join(payments, "order_id", "left").join(deliveries, "order_id", "left")
    payments = F.coalesce("payments", F.lit(1))
    weight = F.col("lines") * payments
    total = lambda name, alone: F.sum(weight * F.coalesce(name, F.lit(alone)))  # ``alone``: of an order without deliveries
    return each.groupBy(*by, "category").agg(
        F.countDistinct("order_id").alias("orders"), F.sum(F.col("amount") * payments).cast("decimal(38,2)").alias("revenue"),
        total("_deliveries", 1).alias("fact_rows"), total("_met", 0).alias("met"), total("_unlinked", 1).alias("unlinked"),
        total("_delay", 0).cast("bigint").alias("delay_days"),
        F.sum(weight * F.when(F.col("_deliveries").isNull(), 1).otherwise(F.col("_delays"))).alias("delays"),
    )


def kpis_of_sums(sums: DataFrame) -> DataFrame:
    """``order_metrics``, average order value and ``category_delivery_metrics`` from one row of sums per category."""
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    revenue = F.col("revenue").cast("decimal(28,2)")
    return sums.select(
        "category", "orders", revenue.alias("total_revenue"),
        F.when(F.col("orders") > 0, revenue.cast("double") / F.col("orders")).alias("average_order_value"),
        share("met", "fact_rows").alias("sla_adherence_rate"), share("delay_days", "delays").alias("avg_delay_days"),
        F.col("delay_days").alias("total_delay_days"), share("unlinked", "fact_rows").alias("unlinked_order_pct"),
        penalty(F.col("delay_days")).alias("delay_penalty_amount"),
    )


def category_kpis(feed: DataFrame, current: DataFrame) -> DataFrame:
    """``order_metrics``, average order value and ``category_delivery_metrics`` of each category over the line fact."""
    payments = feed_payments(feed).groupBy("order_id").agg(F.count("*").alias("payments"))
    categories = feed_products(feed).select("product_id", "category")
    return kpis_of_sums(category_sums(order_sums(feed), payments, categories, delivery_sums(current)))


def category_revenue(feed: DataFrame) -> DataFrame:
    """Price times quantity per category (NULL a group), lines that are repeated counted once; 0 without such lines."""
    lines = feed.select("order_id", "product_id", "category", "price", "quantity").distinct()
    return lines.groupBy("category").agg(
        F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def riskiest_categories(delivery_metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest unlinked share (then penalty, then name, NULL last)."""
    top = delivery_metrics.orderBy(
        F.col("unlinked_order_pct").desc(), F.col("delay_penalty_amount").desc(), F.col("category").asc_nulls_last()
    ).limit(k)
    w = Window.orderBy(
        F.col("unlinked_order_pct").desc(), F.col("delay_penalty_amount").desc(), F.col("category").asc_nulls_last()
    )
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "category", "unlinked_order_pct", "delay_penalty_amount"
    )


def daily_revenue(feed: DataFrame, order_delivery: DataFrame) -> DataFrame:
    """Line revenue per sale date, payment method and delivery region of the order's current delivery."""
    lines = feed.distinct().where(
        F.col("order_date").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
    )
    regions = order_delivery.select("order_id", title_first("delivery_zone").alias("region"))
    joined = lines.join(regions, "order_id", "left")
    return joined.groupBy(
        F.to_date("order_date").alias("sale_date"), F.col("payment_method").alias("channel"), "region"
    ).agg(
        money(F.sum(F.col("price") * F.col("quantity"))).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def invoice_totals(feed: DataFrame, tax_rate: str = "0.08") -> DataFrame:
    """Per order: distinct lines, subtotal, tax rounded half up to cents and the payable total (the stored
    total unless it is NULL or 0)."""
    # One shuffle by order: both aggregations below are clustered by order_id, so the second needs no
    # further exchange.
    lines = feed.repartition("order_id").groupBy("order_id", "product_id", "product_name", "price", "quantity").agg(
        F.max("total_amount").alias("_stored")
    )
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        money(F.sum(F.coalesce(F.col("price"), F.lit(0)) * F.coalesce(F.col("quantity"), F.lit(1)))).alias("subtotal"),
        F.max("_stored").alias("stored_total"),
    )
    tax = money(F.round(F.col("subtotal") * F.lit(tax_rate).cast("decimal(4,2)"), 2))
    return per_order.select(
        "order_id", "line_count", "subtotal", tax.alias("tax"), "stored_total",
        F.when(F.col("stored_total").isNull() | (F.col("stored_total") == 0), money(F.col("subtotal") + tax))
        .otherwise(money(F.col("stored_total"))).alias("total"),
    )


def order_headers(feed: DataFrame) -> DataFrame:
    """One entry per order: least order_date, greatest total_amount, status and customer."""
    return feed.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.max("total_amount").alias("total_amount"),
        F.max("order_level_payment_status").alias("status"),
        F.max("customer_id").alias("customer_id"),
    )


def order_documents(feed: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Each order of a known customer with a customer struct, its latest payment and its item array.
    Header fields and items come from one aggregation per order."""
    headers = feed.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.max("total_amount").alias("total_amount"),
        F.max("order_level_payment_status").alias("status"),
        F.max("customer_id").alias("customer_id"),
        F.array_sort(F.collect_set(F.struct("product_id", "product_name", "price", "quantity"))).alias("items"),
    )
    latest_payment = feed_payments(feed).groupBy("order_id").agg(
        F.max(F.struct(
            "payment_id", "payment_method", F.col("transaction_payment_status").alias("transaction_status")
        )).alias("payment")
    )
    people = shoppers.select(
        "customer_id", F.struct("customer_id", "first_name", "last_name", "email").alias("customer")
    )
    docs = headers.join(people, "customer_id").join(latest_payment, "order_id", "left")
    return docs.select("order_id", "order_date", "total_amount", "status", "customer", "payment", "items")

