"""Keyed changes applied to rows: upsert, partial patch, deletes under the store's rules, and nested order requests
turned into rows. ``plans.changes`` applies them to stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.operators.loyalty import PREF_COLUMNS, PREF_KEY, PREF_OVERWRITTEN, latest_per_key


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(target: DataFrame, last_changes: DataFrame, keys: Sequence[str], overwritten: Sequence[str],
           stamp: str = "updated_at") -> DataFrame:
    """Applies one change per key (NULL key parts are keys of their own): new keys are inserted whole;
    existing keys take the change's ``overwritten`` columns and its ``stamp``; other keys stay."""
    columns = target.columns
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    c = last_changes.select(*columns).withColumn("_in_c", F.lit(True)).alias("c")
    j = t.join(c, _null_safe_on(t, c, keys), "full")
    in_t, in_c = F.col("t._in_t").isNotNull(), F.col("c._in_c").isNotNull()
    out = []
    for col in columns:
        if col in keys:
            out.append(F.when(in_t, F.col(f"t.{col}")).otherwise(F.col(f"c.{col}")).alias(col))
        elif col in overwritten or col == stamp:
            out.append(F.when(in_c, F.col(f"c.{col}")).otherwise(F.col(f"t.{col}")).alias(col))
        else:
            out.append(F.when(in_t, F.col(f"t.{col}")).otherwise(F.col(f"c.{col}")).alias(col))
    return j.select(*out)


def upsert_reminder_prefs(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Applies reminder preference changes to a snapshot: the newest change per (customer, product) wins."""
    return upsert(snapshot.select(*PREF_COLUMNS), latest_per_key(changes), PREF_KEY, PREF_OVERWRITTEN)


def patch(target: DataFrame, changes: DataFrame, key: str, writable: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Applies partial changes. ``changes`` has ``key``, a ``supplied`` array naming the fields each change
    sets, one column per field and an optional ``seq`` giving the change order. Per key and field, the
    last change that supplies a writable field sets it (a supplied NULL sets NULL); fields no change
    supplies keep their value. Returns the new snapshot with a ``changed`` flag, and the change keys not
    found in the snapshot. A change that supplies no writable field changes nothing."""
    fields = [w for w in writable if w in changes.columns]
    seq = F.col("seq") if "seq" in changes.columns else F.lit(0)
    supplied = [F.array_contains("supplied", F.lit(f)) for f in fields]
    effective = F.coalesce(reduce(Column.__or__, supplied), F.lit(False)) if supplied else F.lit(False)
    per_key = changes.groupBy(key).agg(
        F.bool_or(effective).alias("_hit"),
        *[F.max_by(F.struct(F.col(f).alias("v")), F.when(F.array_contains("supplied", F.lit(f)), seq))
          .alias(f"_new_{f}") for f in fields]
    )
    j = target.join(per_key, key, "left")
    out = []
    for col in target.columns:
        if col in fields:
            out.append(F.when(F.col(f"_new_{col}").isNotNull(), F.col(f"_new_{col}.v")).otherwise(F.col(col)).alias(col))
        else:
            out.append(F.col(col))
    snapshot = j.select(*out, F.coalesce(F.col("_hit"), F.lit(False)).alias("changed"))
    unknown = per_key.select(key).join(target.select(key), key, "left_anti")
    return snapshot, unknown


def order_status_snapshot(feed: DataFrame) -> DataFrame:
    """One row per order: greatest order and transaction status among its rows."""
    return feed.groupBy("order_id").agg(
        F.max("order_level_payment_status").alias("order_status"),
        F.max("transaction_payment_status").alias("transaction_status"),
    )


def deletable_customers(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Each requested customer_id and whether it may be ``deleted``: not while the customer has orders."""
    wanted = requests.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    ordering = feed.select("customer_id").join(wanted, "customer_id", "left_semi").distinct()
    marked = wanted.join(ordering.withColumn("_orders", F.lit(True)), "customer_id", "left")
    return marked.select("customer_id", F.col("_orders").isNull().alias("deleted"))


def without_keys(rows: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """``rows`` but those with a ``key`` in ``gone``."""
    return rows.join(gone.select(key), key, "left_anti").select(*rows.columns)


def unlinked(rows: DataFrame, gone: DataFrame, key: str, **others: str | None) -> DataFrame:
    """``rows`` with NULL for every ``key`` in ``gone``, and there with the values of ``others`` in these columns."""
    marked = rows.join(gone.select(key, F.lit(True).alias("_gone")), key, "left")
    new = {key: None} | others
    changed = lambda c: F.when(F.col("_gone"), F.lit(new[c])).otherwise(F.col(c)).alias(c)
    return marked.select(*[changed(c) if c in new else F.col(c) for c in rows.columns])


def counted(requests: DataFrame, key: str, **affected: DataFrame) -> DataFrame:
    """``requests`` with the number of rows of each ``affected`` table that have the same ``key``, 0 without any."""
    for name, rows in affected.items():
        counts = rows.join(requests.select(key), key, "left_semi").groupBy(key).agg(F.count("*").alias(name))
        requests = requests.join(counts, key, "left")
    return requests.fillna(0, list(affected))


def append_orders(requests: DataFrame) -> dict[str, DataFrame]:
    """Turns nested order requests ``(order_id, customer_id, order_date, status, items
    array<struct<product_id, product_name, price, quantity>>, payment struct<payment_id, method,
    transaction_status>)`` into order, item and payment rows. Status defaults to 'Pending' and quantity
    to 1; a product repeated within an order keeps its last price and quantity; a payment needs a method.
    Ids come with the request."""
    orders = requests.select(
        "order_id", "customer_id", "order_date",
        F.coalesce(F.col("status"), F.lit("Pending")).alias("status"),
    )
    exploded = requests.select("order_id", F.posexplode("items").alias("_pos", "_item"))
    # Lines without a product are not copies of each other: their position keeps them apart.
    unknown = F.when(F.col("_item.product_id").isNull(), F.col("_pos"))
    items = exploded.groupBy("order_id", F.col("_item.product_id").alias("product_id"), unknown.alias("_line")).agg(
        F.max_by(F.struct(F.col("_item.product_name").alias("product_name"), F.col("_item.price").alias("price"),
                          F.col("_item.quantity").alias("quantity")), "_pos").alias("_last")
    ).select(
        "order_id", "product_id", "_last.product_name", "_last.price",
        F.coalesce(F.col("_last.quantity"), F.lit(1)).alias("quantity"),
    )
    payments = requests.where(F.col("payment.method").isNotNull()).select(
        F.col("payment.payment_id").alias("payment_id"), "order_id",
        F.col("payment.method").alias("payment_method"),
        F.coalesce(F.col("payment.transaction_status"), F.lit("Pending")).alias("transaction_status"),
    )
    totals = items.groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("price"), F.lit(0)) * F.col("quantity")).cast("decimal(18,2)").alias("total_amount"))
    orders = orders.join(totals, "order_id", "left").select(
        "order_id", "customer_id", "order_date", F.coalesce("total_amount", F.lit(0)).cast("decimal(18,2)")
        .alias("total_amount"), "status")
    return {"orders": orders, "items": items, "payments": payments}
