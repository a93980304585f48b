"""Jobs that apply keyed changes to stored tables.

Tables that change are kept in hash buckets of their key (``sources.keyed``): a change reads and rewrites only the buckets
that hold its keys, as a new version beside the old one."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import changes as ops
from storeline.sources.keyed import KeyedTable
from storeline.sources.tables import FEED_SCHEMAS
from storeline.sources.versions import next_version, replace_part, versions

log = logging.getLogger(__name__)

# Order fields an admin may change.
ORDER_WRITABLE = ["order_status", "transaction_status"]
ORDER_STATUS = "order_id bigint, order_status string, transaction_status string, changed_by bigint"
SAVED_LINES = "customer_id bigint, product_id bigint, list string, quantity int, updated_at timestamp_ntz"
PAYMENTS = "payment_id bigint, order_id bigint, payment_method string, transaction_payment_status string"


def preference_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Reminder preferences, all of a customer in one bucket."""
    return KeyedTable(spark, folder, FEED_SCHEMAS["reminder_prefs"], ["customer_id"])


def order_status_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The status of each order, and the number of the change that last set it."""
    return KeyedTable(spark, folder, ORDER_STATUS, ["order_id"])


def customer_tables(spark: SparkSession, folder: str) -> dict[str, KeyedTable]:
    """The tables that deleting a customer changes. Anonymous reviews and events are dealt by their own ids."""
    return {
        "shoppers": KeyedTable(spark, f"{folder}/shoppers", FEED_SCHEMAS["shoppers"], ["customer_id"]),
        "reminder_prefs": preference_table(spark, f"{folder}/reminder_prefs"),
        "reviews": KeyedTable(spark, f"{folder}/reviews", FEED_SCHEMAS["reviews"], ["customer_id"], otherwise="review_id"),
        "app_events": KeyedTable(spark, f"{folder}/app_events", FEED_SCHEMAS["app_events"], ["customer_id"], otherwise="event_id"),
    }


# Tables with a customer's data: those that lose their rows, and what else becomes of the others' personal columns.
ERASED_ROWS = ["shoppers", "reminder_prefs", "product_affinity"]
UNLINKED_ROWS = {
    "order_feed": {}, "reviews": {"comment": None}, "app_events": {"payload": None, "session_id": "erased"},
    "support_interactions": {"notes": None},
}


def personal_tables(spark: SparkSession, folder: str) -> dict[str, KeyedTable]:
    """Every table with a customer's data. Rows without a customer are dealt by their own ids."""
    ids = {"order_feed": "order_id", "reviews": "review_id", "app_events": "event_id", "support_interactions": "interaction_id"}
    return {
        name: KeyedTable(spark, f"{folder}/{name}", FEED_SCHEMAS[name], ["customer_id"], otherwise=ids.get(name))
        for name in [*ERASED_ROWS, *UNLINKED_ROWS]
    }


def purge_tables(spark: SparkSession, folder: str) -> dict[str, KeyedTable]:
    """The tables that purging orders and products changes."""
    table = lambda name, schema, key: KeyedTable(spark, f"{folder}/{name}", schema, [key])
    return {
        "orders": table("orders", FEED_SCHEMAS["order_feed"], "order_id"),
        "payments": table("payments", PAYMENTS, "order_id"),
        "products": table("products", FEED_SCHEMAS["products"], "product_id"),
        "reviews": table("reviews", FEED_SCHEMAS["reviews"], "product_id"),
        "saved_lines": table("saved_lines", SAVED_LINES, "product_id"),
    }


def apply_reminder_changes(table: KeyedTable, changes: DataFrame) -> DataFrame:
    """Upserts reminder preference changes into ``table`` and returns its rows."""
    table.change(changes, lambda rows: ops.upsert_reminder_prefs(rows, changes))
    return table.read()


def incremental_prefs_refresh(spark: SparkSession, batch: DataFrame, state_dir: str) -> DataFrame:
    """One incremental run over a delivered batch of reminder preference rows; returns all current preferences.

    Keeps the preferences and numbered high-water marks (``marks/v=N``, the greatest updated_at applied) under
    ``state_dir``. Only rows newer than the mark are applied, as an upsert, so a replayed or late batch adds nothing.
    The preferences are written before the mark; a run that stops in between is repeated safely, because applying
    the same newest changes again gives the same rows."""
    table = preference_table(spark, f"{state_dir}/preferences")
    marks = versions(spark, f"{state_dir}/marks")
    mark = spark.read.parquet(f"{state_dir}/marks/v={marks[-1]}").first()["mark"] if marks else None
    fresh = batch if mark is None else batch.where(F.col("updated_at") > F.lit(mark))
    newest = fresh.agg(F.max("updated_at").alias("mark")).first()["mark"]
    if newest is not None:
        apply_reminder_changes(table, fresh)
        number = next_version(spark, (f"{state_dir}/marks", "v="))
        spark.createDataFrame([(newest,)], "mark timestamp_ntz").write.mode("errorifexists").parquet(f"{state_dir}/marks/v={number}")
    return table.read()


def apply_order_status_changes(spark: SparkSession, table: KeyedTable, changes: DataFrame, out_dir: str) -> DataFrame:
    """Applies admin status changes to the order status ``table``, writes the change keys not found to ``out_dir`` and
    returns all orders; ``changed`` says which of them this change set."""
    number = next_version(spark, *table.places())
    touched = table.touched(changes)
    rows, unknown = ops.patch(table.read(touched), changes, "order_id", ORDER_WRITABLE)
    unknown.write.mode("errorifexists").parquet(f"{out_dir}/unknown_order_ids")
    set_by = F.when(F.col("changed"), F.lit(number)).otherwise(F.col("changed_by")).alias("changed_by")
    table.replace(rows.select("order_id", *ORDER_WRITABLE, set_by), touched, number)
    missing = spark.read.parquet(f"{out_dir}/unknown_order_ids").count()
    if missing:
        log.warning("%d status changes for unknown orders, listed in %s/unknown_order_ids", missing, out_dir)
    changed = F.coalesce(F.col("changed_by") == number, F.lit(False))
    return table.read().select("order_id", *ORDER_WRITABLE, changed.alias("changed"))


def written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` stored at a new ``path``, so that later steps don't compute them again."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path)


def delete_customers(requests: DataFrame, feed: DataFrame, tables: dict[str, KeyedTable], out_dir: str) -> DataFrame:
    """Deletes the requested customers from ``customer_tables``: a customer with orders in ``feed`` is refused; otherwise
    the customer and their preferences go, and reviews and events stay without a customer. Writes a report with a row
    per request and returns it."""
    decided = written(ops.deletable_customers(requests, feed), f"{out_dir}/requests")
    gone = decided.where("deleted").select("customer_id")
    touched = {name: table.touched(gone) for name, table in tables.items()}
    before = {name: table.read(touched[name], placed=True) for name, table in tables.items()}
    counts = ops.counted(gone, "customer_id", prefs_deleted=before["reminder_prefs"], reviews_unlinked=before["reviews"],
                         events_unlinked=before["app_events"])
    report = decided.join(counts, "customer_id", "left").fillna(0)
    report = written(report, f"{out_dir}/deletion_report")
    for name, table in tables.items():
        change = ops.without_keys if name in ("shoppers", "reminder_prefs") else ops.unlinked
        table.replace(change(before[name], gone, "customer_id"), touched[name])
    return report


def erase_customers(requests: DataFrame, tables: dict[str, KeyedTable], out_dir: str) -> DataFrame:
    """Erases the personal data of the requested customers from ``personal_tables``: their own rows go; orders, reviews, events
    and support cases stay without a customer and without personal text, so that totals don't change.

    Writes an audit log with a row per customer and table and returns it: the rows changed, and those that the new
    table still has of the customer, which must be none. Asking again changes nothing."""
    wanted = written(requests.select("customer_id").where("customer_id is not null").distinct(), f"{out_dir}/requests")
    audits = []
    for name, table in tables.items():
        touched = table.touched(wanted)
        before = table.read(touched, placed=True)
        counts = written(ops.counted(wanted, "customer_id", rows_changed=before), f"{out_dir}/changes/{name}")
        if name in ERASED_ROWS:
            after = ops.without_keys(before, wanted, "customer_id")
        else:
            after = ops.unlinked(before, wanted, "customer_id", **UNLINKED_ROWS[name])
        if not counts.where("rows_changed > 0").isEmpty():
            table.replace(after, touched)
        action = "deleted" if name in ERASED_ROWS else "unlinked"
        left = ops.counted(counts, "customer_id", rows_left=table.read(touched))
        named = F.lit(name).alias("table_name"), F.lit(action).alias("action")
        audits.append(left.select("customer_id", *named, "rows_changed", "rows_left"))
    return written(reduce(DataFrame.unionByName, audits), f"{out_dir}/audit_log")


def purge_store(orders: DataFrame, products: DataFrame, tables: dict[str, KeyedTable], out_dir: str) -> DataFrame:
    """Purges the requested orders (order_id) with their lines and payments from ``purge_tables``, then the requested
    products (product_id) that no remaining line has, with their reviews and saved lines. Writes a report with a row
    per request, counting what went, and returns it."""

    def purge(requests: DataFrame, key: str, existing: DataFrame, affected: dict[str, str], entity: str) -> DataFrame:
        wanted = requests.select(key).where(F.col(key).isNotNull()).distinct()
        found = wanted.join(existing.select(key, F.lit(True).alias("deleted")).distinct(), key, "left").fillna(False)
        decided = written(found, f"{out_dir}/requested_{entity}s")
        gone = decided.where("deleted").select(key)
        touched = {name: tables[name].touched(gone) for name in affected}
        before = {name: tables[name].read(touched[name]) for name in affected}
        counts = ops.counted(gone, key, **{count: before[name] for name, count in affected.items() if count})
        report = decided.join(counts, key, "left").select(
            F.lit(entity).alias("entity"), F.col(key).alias("id"), "deleted", *counts.columns[1:])
        report = written(report, f"{out_dir}/purged_{entity}s")
        for name in affected:
            tables[name].replace(ops.without_keys(before[name], gone, key), touched[name])
        return report

    lines = tables["orders"].read()
    by_order = purge(orders, "order_id", lines, {"orders": "lines_deleted", "payments": "payments_deleted"}, "order")
    left = tables["orders"].read().select("product_id")
    free = tables["products"].read().select("product_id").join(left, "product_id", "left_anti")
    by_product = purge(
        products, "product_id", free, {"products": "", "reviews": "reviews_deleted", "saved_lines": "saved_lines_deleted"}, "product")
    return by_order.unionByName(by_product, allowMissingColumns=True).fillna(0)


def append_orders(spark: SparkSession, requests: DataFrame, out_dir: str, batch: str) -> DataFrame:
    """Turns nested order requests into order, item and payment rows, adds them to those tables under
    ``out_dir`` and returns the added item rows with their order's status and customer.

    ``batch`` names the set of requests: running the same batch again, say after a crash between the three
    tables, replaces its rows instead of adding them twice. ``versions.read_parts`` reads the tables."""
    rows = ops.append_orders(requests)
    for name in ("orders", "items", "payments"):
        replace_part(rows[name], f"{out_dir}/{name}", f"batch={batch}")
    items = rows["items"].join(rows["orders"].select("order_id", "customer_id", "status"), "order_id")
    return items.select("order_id", "customer_id", "status", "product_id", "product_name", "price", "quantity")
