"""A stored index for the admin order search, so that a search reads candidate orders instead of the whole feed.

Item names are found by their letter trigrams, orders by their item names. Everything that the filters ask of an order is
stored once per order. All four tables are dealt to buckets, of which a search reads only those of its own keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions import norm_text
from storeline.sources.keyed import BUCKETS, KeyedTable

GRAM = 3
TRIGRAMS = "gram string, item string"
ITEM_ORDERS = "item string, order_id bigint"
ENTRIES = (
    "order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(18,2), statuses array<string>, "
    "methods array<string>, transactions array<string>"
)


class OrderIndex:
    """The search index in one folder: ``build`` it after each load of the feed, then ``search`` it."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self.trigrams = KeyedTable(spark, f"{folder}/trigrams", TRIGRAMS, ["gram"], buckets)
        self.item_orders = KeyedTable(spark, f"{folder}/item_orders", ITEM_ORDERS, ["item"], buckets)
        self.entries = KeyedTable(spark, f"{folder}/entries", ENTRIES, ["order_id"], buckets)

    def build(self, feed: DataFrame) -> None:
        """Replace the index by that of ``feed``."""
        values = lambda c: F.collect_set(norm_text(c))  # a few fixed words
        self.entries.replace(feed.groupBy("order_id").agg(
            F.max("customer_id").alias("customer_id"), F.min("order_date").alias("order_date"), F.max("total_amount").alias("total_amount"),
            values("order_level_payment_status").alias("statuses"), values("payment_method").alias("methods"),
            values("transaction_payment_status").alias("transactions")))
        items = feed.where("product_name is not null").select(F.lower("product_name").alias("item"), "order_id").distinct()
        self.item_orders.replace(items)
        starts = F.sequence(F.lit(1), F.greatest(F.length("item") - (GRAM - 1), F.lit(1)))
        grams = F.transform(starts, lambda i: F.substring(F.col("item"), i, F.lit(GRAM)))
        self.trigrams.replace(items.select("item").distinct().select(F.explode(F.array_distinct(grams)).alias("gram"), "item"))

    def items(self, term: str) -> DataFrame:
        """The item names that contain ``term`` (lower case)."""
        grams = sorted({term[i : i + GRAM] for i in range(len(term) - GRAM + 1)})
        if not grams:  # too short for the index: all names are compared
            return self.trigrams.read().select("item").distinct().where(F.col("item").contains(term))
        wanted = self.spark.createDataFrame([(g,) for g in grams], "gram string")
        found = self.trigrams.read(self.trigrams.touched(wanted)).where(F.col("gram").isin(grams)).groupBy("item").count()
        return found.where((F.col("count") == len(grams)) & F.col("item").contains(term)).select("item")

    def candidates(self, term: str) -> DataFrame:
        """Orders whose id is ``term`` or that have an item with it in its name."""
        items = self.items(term.lower())
        orders = self.item_orders.read(self.item_orders.touched(items)).join(items, "item", "left_semi").select("order_id")
        number = F.lit(term).try_cast("bigint")
        own = self.spark.range(1).select(number.alias("order_id")).where(number.cast("string") == term)
        return orders.unionByName(own).distinct()

    def search(self, status: str | None = None, payment_method: str | None = None, date_from: str | None = None,
               date_to: str | None = None, term: str | None = None, customer_id: int | None = None,
               transaction_status: str | None = None) -> DataFrame:
        """The orders that ``operators.store.order_search`` finds in the feed."""
        if term:
            wanted = self.candidates(term)
            entries = self.entries.read(self.entries.touched(wanted)).join(wanted, "order_id", "left_semi")
        else:
            entries = self.entries.read()
        filters: list[Column] = [
            F.array_contains(name, value.strip().lower())
            for name, value in (("statuses", status), ("methods", payment_method), ("transactions", transaction_status)) if value
        ]
        if customer_id is not None:
            filters.append(F.col("customer_id") == customer_id)
        if date_from:
            filters.append(F.col("order_date") >= F.to_timestamp_ntz(F.lit(date_from)))
        if date_to:
            filters.append(F.col("order_date") < F.to_timestamp_ntz(F.lit(date_to)))
        for condition in filters:
            entries = entries.where(condition)
        hits = entries.select("order_id", "customer_id", "order_date", "total_amount")
        return hits.join(F.broadcast(hits.agg(F.count("*").alias("matches"))), how="cross")
