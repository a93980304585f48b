"""Cart and wishlist state replayed from the application event log, cart summaries and coupon pricing.

Events apply per customer in event_id (arrival) order. Every event except cart_clear touches one
(customer, product) line, so the replay runs per line, in bounded event-id chunks combined as functions
(see ``cart_fold``). A clear touches all of a customer's cart lines;
instead of copying each clear onto every line (pairs that grow with products x clears), each line event
looks up the latest clear of its customer before it, and each final line the customer's last clear. That
lookup is a prefix maximum computed per (customer, event_id bucket) plus a small per-customer prefix over
buckets, so a customer holding a large share of the events is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeline.functions import norm_text
from storeline.operators.cart_fold import replay_lines

CART_TYPES = ["cart_add", "cart_set", "cart_remove", "cart_clear", "wishlist_move", "cart_move", "wishlist_remove"]
MAX_QUANTITY = 999
# Width, in event ids, of the buckets over which the latest clear is looked up.
CLEAR_BUCKET_IDS = 1 << 20
# Width, in event ids, of the chunks one line's events are folded in, and how many chunk results are
# combined at a time.
CHUNK_IDS = 1 << 20
FAN_IN = 256

LINE_SCHEMA = "customer_id bigint, product_id bigint, list string, quantity int, updated_at timestamp_ntz"


def cart_event_rows(events: DataFrame) -> DataFrame:
    """Applicable cart events: known type (trimmed, lower-cased), a customer, a product unless clearing."""
    t = norm_text("event_type")
    return events.select("event_id", "customer_id", "product_id", "quantity", "created_at", t.alias("type")).where(
        F.col("customer_id").isNotNull() & F.col("type").isin(CART_TYPES)
        & (F.col("product_id").isNotNull() | (F.col("type") == "cart_clear"))
    )


def cart_events(events: DataFrame) -> DataFrame:
    """Applicable cart events, copies of an event_id counted once. Copies of an event are identical, so a
    key-only distinct (a code-generated hash aggregate) removes them."""
    return cart_event_rows(events).distinct()


def latest_clear_before(line_events: DataFrame, clears: DataFrame, bucket_ids: int = CLEAR_BUCKET_IDS) -> DataFrame:
    """``line_events`` plus ``last_clear``: the greatest clear event_id of the same customer below the
    event's id (NULL if none)."""
    bucket = F.floor(F.col("event_id") / F.lit(bucket_ids))
    marks = clears.select("customer_id", "event_id", F.lit(True).alias("_is_clear"))
    lines = line_events.withColumn("_is_clear", F.lit(False))
    both = lines.unionByName(marks, allowMissingColumns=True).withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy("customer_id", "_bucket").orderBy("event_id").rowsBetween(
        Window.unboundedPreceding, -1)
    local = both.withColumn("_local", F.max(F.when(F.col("_is_clear"), F.col("event_id"))).over(in_bucket))
    per_bucket = clears.groupBy("customer_id", bucket.alias("_cb")).agg(F.max("event_id").alias("_bmax"))
    line_rows = local.where(~F.col("_is_clear"))
    # Greatest clear in any earlier bucket: a per-customer running maximum over bucket numbers, over one
    # row per bucket (not per event), so it stays small even for a customer with most of the events.
    buckets = line_rows.select("customer_id", "_bucket").distinct().select(
        "customer_id", "_bucket", F.lit(None).cast("bigint").alias("_bmax"), F.lit(True).alias("_line")
    ).unionByName(per_bucket.select("customer_id", F.col("_cb").alias("_bucket"), "_bmax",
                                    F.lit(False).alias("_line")))
    earlier = Window.partitionBy("customer_id").orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    with_prev = buckets.withColumn("_prev", F.max("_bmax").over(earlier)).where(F.col("_line")).select(
        "customer_id", "_bucket", "_prev")
    out = line_rows.join(with_prev, ["customer_id", "_bucket"], "left")
    return out.withColumn("last_clear", F.greatest("_local", "_prev")).drop("_local", "_prev", "_bucket", "_is_clear")


def fold_lines(events: DataFrame, earlier_clears: DataFrame | None = None, chunk_ids: int = CHUNK_IDS,
               fan_in: int = FAN_IN) -> DataFrame:
    """The effect of distinct cart ``events`` on each (customer_id, product_id) line, as a function ``fn`` of the line before
    them. ``earlier_clears`` (customer_id, event_id) are clears before these events."""
    clears = events.where(F.col("type") == "cart_clear").select("customer_id", "event_id")
    if earlier_clears is not None:
        clears = clears.unionByName(earlier_clears)
    looked_up = latest_clear_before(events.where(F.col("type") != "cart_clear"), clears)
    bounds = events.agg(F.min("event_id"), F.max("event_id")).first()
    return replay_lines(looked_up, chunk_ids, fan_in, bounds[0] or 0, bounds[1] or 0)


def saved_lines(folded: DataFrame, last_clears: DataFrame) -> DataFrame:
    """Cart and wishlist lines from the functions of all their events and each customer's ``last_clear``."""
    start = F.element_at(F.col("fn.cases"), 1)
    cleared = F.coalesce(F.col("last_clear") > F.col("fn.last_id"), F.lit(False))
    final = folded.join(last_clears, "customer_id", "left").select(
        "customer_id", "product_id",
        (start["cp"] & ~cleared).alias("_cp"), start["ck"].alias("_cq"), start["cts"].alias("_cts"),
        start["wp"].alias("_wp"), start["wk"].alias("_wq"), start["wts"].alias("_wts"),
    )
    # Both lists come out of one pass over the folded lines.
    lists = F.filter(F.array(
        F.struct(F.col("_cp").alias("keep"), F.lit("cart").alias("list"), F.col("_cq").cast("int").alias("quantity"),
                 F.col("_cts").alias("updated_at")),
        F.struct(F.col("_wp").alias("keep"), F.lit("wishlist").alias("list"), F.col("_wq").cast("int").alias("quantity"),
                 F.col("_wts").alias("updated_at")),
    ), lambda x: x["keep"])
    return final.select("customer_id", "product_id", F.explode(lists).alias("_l")).select(
        "customer_id", "product_id", "_l.list", "_l.quantity", "_l.updated_at")


def cart_state(events: DataFrame, chunk_ids: int = CHUNK_IDS, fan_in: int = FAN_IN) -> DataFrame:
    """Final cart and wishlist lines of every customer: one row per (customer, product, list) with its
    quantity and the time of the last event that changed it."""
    ev = cart_events(events)
    clears = ev.where(F.col("type") == "cart_clear").groupBy("customer_id").agg(F.max("event_id").alias("last_clear"))
    return saved_lines(fold_lines(ev, None, chunk_ids, fan_in), clears)


def _sorted_lines(c: Column) -> Column:
    return F.array_sort(c, lambda a, b: F.when(a["updated_at"] > b["updated_at"], -1)
                        .when(a["updated_at"] < b["updated_at"], 1)
                        .when(a["product_id"] < b["product_id"], -1)
                        .when(a["product_id"] > b["product_id"], 1).otherwise(0))


def cart_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer with at least one priced line: cart and wishlist arrays (newest first), the cart
    subtotal (NULL price as 0) and item count."""
    priced = lines.join(products.select("product_id", "name", "price"), "product_id")
    item = F.struct("product_id", "name", "price", "quantity", "updated_at")
    is_cart = F.col("list") == "cart"
    g = priced.groupBy("customer_id").agg(
        F.collect_list(F.when(is_cart, item)).alias("_cart"),
        F.collect_list(F.when(~is_cart, item)).alias("_wish"),
        F.sum(F.when(is_cart, F.coalesce(F.col("price"), F.lit(0)) * F.col("quantity"))).alias("_sub"),
        F.sum(F.when(is_cart, F.col("quantity"))).alias("_count"),
    )
    return g.select(
        "customer_id", _sorted_lines(F.col("_cart")).alias("cart"), _sorted_lines(F.col("_wish")).alias("wishlist"),
        F.coalesce(F.col("_sub"), F.lit(0)).cast("decimal(38,2)").alias("cart_subtotal"),
        F.coalesce(F.col("_count"), F.lit(0)).cast("bigint").alias("cart_item_count"),
    )


COUPON_SCHEMA = ("code string, kind string, value decimal(10,2), minimum decimal(18,2), active boolean, "
                 "starts_at timestamp_ntz, ends_at timestamp_ntz")


def coupon_pricing(summary: DataFrame, events: DataFrame, coupons: DataFrame, as_of: str) -> DataFrame:
    """Prices each customer's cart with the coupon typed at their latest checkout (by created_at, then
    event_id): the rejection reason (unknown_code, inactive, outside_window, below_minimum) or the
    discount (percent rounded half up to cents, or fixed; at most the subtotal) and total."""
    checkouts = events.where((norm_text("event_type") == "checkout") & F.col("coupon_code").isNotNull()
                             & F.col("customer_id").isNotNull())
    latest = checkouts.groupBy("customer_id").agg(
        F.max(F.struct("created_at", "event_id", "coupon_code")).alias("_c")
    ).select("customer_id", F.upper(F.trim("_c.coupon_code")).alias("code"))
    j = summary.select("customer_id", F.col("cart_subtotal").alias("subtotal")).join(latest, "customer_id").join(
        F.broadcast(coupons.withColumn("_known", F.lit(True))), "code", "left")
    now = F.to_timestamp_ntz(F.lit(as_of))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_code"))
        .when(~F.col("active"), F.lit("inactive"))
        .when((F.col("starts_at").isNotNull() & (now < F.col("starts_at")))
              | (F.col("ends_at").isNotNull() & (now > F.col("ends_at"))), F.lit("outside_window"))
        .when(F.col("minimum").isNotNull() & (F.col("subtotal") < F.col("minimum")), F.lit("below_minimum"))
    )
    raw = F.when(F.col("kind") == "percent", F.round(F.col("subtotal") * F.col("value") / F.lit(100), 2)).otherwise(
        F.col("value"))
    discount = F.when(reason.isNotNull(), F.lit(0)).otherwise(F.least(raw, F.col("subtotal"))).cast("decimal(38,2)")
    return j.select(
        "customer_id", "code", F.col("subtotal").cast("decimal(38,2)").alias("subtotal"), discount.alias("discount"),
        (F.col("subtotal") - discount).cast("decimal(38,2)").alias("total"), reason.alias("reason"),
    )
