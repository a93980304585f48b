"""Category KPIs kept current as order feed files arrive.

Stored between batches are sums, never read again as lines: lines and amounts per order and product, the number of
payments of each order, the first feed row of each product and payment, and the KPI sums of each range of orders. A
batch adds its own sums and computes the ranges anew that hold its orders, or products whose category it changes. The
checkpoint records which files were committed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import logistics as lg
from storeline.operators import sales
from storeline.sources.keyed import KeyedTable
from storeline.sources.tables import feed_schema
from storeline.sources.versions import replace_part, versions
from storeline.streaming.common import batch_number, feed_stream, run_available

ORDERS_PER_RANGE = 1 << 20  # ids
ORDER_SUMS = "order_id bigint, product_id bigint, lines bigint, amount decimal(38,2), payments bigint"
PRODUCTS = "product_id bigint, order_date timestamp_ntz, order_id bigint, product_name string, category string, price decimal(18,2)"
PAYMENTS = "payment_id bigint, order_date timestamp_ntz, order_id bigint, payment_method string, transaction_payment_status string"


class OrderState:
    """The stored sums of one stream under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, ids_per_range: int):
        table = partial(KeyedTable, spark)
        self.folder = folder
        self.orders = table(f"{folder}/order_sums", ORDER_SUMS, ["order_id"], width=ids_per_range)
        self.products = table(f"{folder}/products", PRODUCTS, ["product_id"], width=ids_per_range)
        self.payments = table(f"{folder}/payments", PAYMENTS, ["payment_id"], width=ids_per_range)
        # Rows lie where their orders do.
        self.categories = table(f"{folder}/category_sums", sales.CATEGORY_SUMS, ["category"])
        self.tables = [self.orders, self.products, self.payments, self.categories]

    def add(self, lines: DataFrame, deliveries: DataFrame, first: int, number: int) -> DataFrame:
        """Add feed ``lines`` to the state as it was before change ``first``, as change ``number``; returns the KPIs."""
        touched = self.products.touched(lines.where("product_id is not null"))
        old = self.products.read(touched, first)
        rows = sales.first_rows(lines.select(old.columns).unionByName(old), "product_id", sales.PRODUCT_ROW)
        self.products.replace(rows, touched, number, first)
        products = self.products.read()
        now = products.select("product_id", F.col("category").alias("_now"))
        moved = old.join(now, "product_id").where(~F.col("category").eqNullSafe(F.col("_now"))).select("product_id")

        touched = self.payments.touched(lines.where("payment_id is not null"))
        old = self.payments.read(touched, first)
        rows = sales.first_rows(lines.select(old.columns).unionByName(old), "payment_id", sales.PAYMENT_ROW)
        self.payments.replace(rows, touched, number, first)
        new = self.payments.read(touched)
        signed = new.select("order_id", F.lit(1).alias("payments")).unionByName(old.select("order_id", F.lit(-1).alias("payments")))
        paid = signed.groupBy("order_id").agg(F.sum("payments").alias("payments")).where("payments <> 0")

        changes = sales.order_sums(lines).unionByName(paid, allowMissingColumns=True)
        touched = self.orders.touched(changes)
        both = changes.unionByName(self.orders.read(touched, first))
        merged = both.groupBy("order_id", "product_id").agg(
            F.sum(F.coalesce("lines", F.lit(0))).alias("lines"), F.sum("amount").alias("amount"),
            F.sum(F.coalesce("payments", F.lit(0))).alias("payments"))
        self.orders.replace(merged, touched, number, first)
        if not moved.isEmpty():
            holding = self.orders.read(placed=True).join(moved, "product_id", "left_semi").select("bucket").distinct()
            touched = sorted({*touched, *(r.bucket for r in holding.collect())})

        orders = self.orders.read(touched, placed=True)
        payments = orders.groupBy("order_id").agg(F.sum("payments").alias("payments")).where("payments > 0")
        # Rows of one delivery may name several orders; the newest one decides.
        near = deliveries.where(self.orders.bucket(deliveries).isin(touched)).select("delivery_id").distinct()
        current = lg.current_deliveries(deliveries.join(near, "delivery_id", "left_semi"))
        sold, categories = orders.where("lines > 0").drop("payments"), products.select("product_id", "category")
        sums = sales.category_sums(sold, payments, categories, sales.delivery_sums(current), "bucket")
        self.categories.replace(sums, touched, number, first)
        names = [f.name for f in self.categories.schema.fields[1:]]
        whole = self.categories.read().groupBy("category").agg(*[F.sum(n).alias(n) for n in names])
        return sales.kpis_of_sums(whole)


def order_refresh_stream(spark: SparkSession, source_dir: str, delivery_status: DataFrame, checkpoint_dir: str,
                         out_dir: str, max_files_per_trigger: int | None = None,
                         ids_per_range: int = ORDERS_PER_RANGE) -> DataFrame:
    """Processes all order feed files available in ``source_dir``; returns the published KPI table.

    ``delivery_status`` is taken as unchanging: orders of ranges that a batch doesn't touch keep the deliveries that they
    had when they were last computed."""
    stream = feed_stream(spark, "order_feed", source_dir, max_files_per_trigger)
    state = OrderState(spark, f"{out_dir}/state", ids_per_range)
    kpi_dir = f"{out_dir}/category_kpis"

    def commit(batch: DataFrame, batch_id: int) -> None:
        # A batch that is replayed after a crash starts from the state before it, as a new change.
        places = [place for table in state.tables for place in table.places()]
        first, number = batch_number(spark, batch_id, (kpi_dir, "v="), *places)
        lines = replace_part(batch, f"{out_dir}/raw_order_lines", f"batch={batch_id}")
        state.add(lines, delivery_status, first, number).write.mode("errorifexists").parquet(f"{kpi_dir}/v={number}")

    run_available(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(commit))
    kpis = current_kpis(spark, out_dir)
    if kpis is None:  # no file has arrived yet
        return sales.category_kpis(spark.createDataFrame([], feed_schema("order_feed")), lg.current_deliveries(delivery_status))
    return kpis


def current_kpis(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The KPI table of the newest committed batch, if there is one."""
    found = versions(spark, f"{out_dir}/category_kpis")
    return spark.read.parquet(f"{out_dir}/category_kpis/v={found[-1]}") if found else None
