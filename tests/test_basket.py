import datetime as dt
import random

import pytest

from storeline.operators import basket as ops
from storeline.plans import basket

TYPES = ["cart_add", "cart_set", "cart_remove", "cart_clear", "wishlist_move", "cart_move", "wishlist_remove"]


def replay(events):
    """Straightforward per-customer replay in event_id order, the definition the Spark job must match."""
    cart, wish = {}, {}
    seen = set()
    for e in sorted(events, key=lambda e: e["event_id"]):
        if e["event_id"] in seen:
            continue
        seen.add(e["event_id"])
        t = (e["event_type"] or "").strip().lower()
        c, p, ts = e["customer_id"], e["product_id"], e["created_at"]
        if c is None or t not in TYPES or (p is None and t != "cart_clear"):
            continue
        q = 1 if e["quantity"] is None else e["quantity"]
        k = (c, p)
        if t == "cart_add" and 1 <= q <= 999:
            cart[k] = (min(cart.get(k, (0, None))[0] + q, 999), ts)
            wish.pop(k, None)
        elif t == "cart_set" and 0 <= q <= 999 and k in cart:
            if q == 0:
                del cart[k]
            else:
                cart[k] = (q, ts)
        elif t == "cart_remove":
            cart.pop(k, None)
        elif t == "cart_clear":
            for key in [key for key in cart if key[0] == c]:
                del cart[key]
        elif t == "wishlist_move" and k in cart:
            wish[k] = (cart.pop(k)[0], ts)
        elif t == "cart_move" and k in wish:
            cart[k] = (min(cart.get(k, (0, None))[0] + wish.pop(k)[0], 999), ts)
        elif t == "wishlist_remove":
            wish.pop(k, None)
    out = [(c, p, "cart", q, ts) for (c, p), (q, ts) in cart.items()]
    out += [(c, p, "wishlist", q, ts) for (c, p), (q, ts) in wish.items()]
    return sorted(out, key=repr)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_cart_state_matches_replay(spark, request, which):
    data_dir = request.getfixturevalue(which)
    events = [r.asDict() for r in spark.read.parquet(f"{data_dir}/app_events.parquet").collect()]
    assert _rows(basket.cart_state(spark, data_dir)) == replay(events)


def test_small_buckets_match_replay(spark):
    # Made-up events with many clears, spread over many small id buckets.
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        t = rng.choice(TYPES + ["CART_ADD ", "page_view", None])
        rows.append((i // 3 if rng.random() < 0.1 else i, rng.choice([1, 2, 3, None]), rng.choice([10, 11, 12, None]),
                     t, rng.choice([None, 0, 1, 2, 5, 998, 1000, -1]), base + dt.timedelta(minutes=rng.randint(0, 10_000))))
    uniq = {}
    for r in rows:
        uniq.setdefault(r[0], r)
    rows = list(uniq.values())
    df = spark.createDataFrame(rows, "event_id bigint, customer_id bigint, product_id bigint, event_type string, "
                                     "quantity int, created_at timestamp_ntz")
    want = replay([dict(zip(["event_id", "customer_id", "product_id", "event_type", "quantity", "created_at"], r))
                   for r in rows])
    assert sorted((tuple(r) for r in ops.cart_state(df).collect()), key=repr) == want
    # Tiny chunks and fan-in force many chunk functions and several combination levels.
    assert sorted((tuple(r) for r in ops.cart_state(df, chunk_ids=4, fan_in=3).collect()), key=repr) == want
    ev = ops.cart_events(df)
    looked = ops.latest_clear_before(ev.where("type <> 'cart_clear'"), ev.where("type = 'cart_clear'").select(
        "customer_id", "event_id"), bucket_ids=50)
    clears = {}
    for r in sorted(ev.collect(), key=lambda r: r.event_id):
        if r.type == "cart_clear":
            clears.setdefault(r.customer_id, []).append(r.event_id)
    for r in looked.collect():
        before = [c for c in clears.get(r.customer_id, []) if c < r.event_id]
        assert r.last_clear == (max(before) if before else None)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_small_chunks_on_tables(spark, request, which):
    data_dir = request.getfixturevalue(which)
    events = spark.read.parquet(f"{data_dir}/app_events.parquet")
    rows = [r.asDict() for r in events.collect()]
    got = sorted((tuple(r) for r in ops.cart_state(events, chunk_ids=64, fan_in=4).collect()), key=repr)
    assert got == replay(rows)


def test_summary_and_coupons(spark, sf_dir):
    summary = basket.cart_summary(spark, sf_dir)
    lines = basket.cart_state(spark, sf_dir)
    products = spark.read.parquet(f"{sf_dir}/products.parquet")
    priced = lines.join(products, "product_id")
    assert summary.count() == priced.select("customer_id").distinct().count()
    for r in summary.limit(50).collect():
        stamps = [x.updated_at for x in r.cart]
        assert stamps == sorted(stamps, reverse=True)
        assert r.cart_item_count == sum(x.quantity for x in r.cart)
    priced_coupons = basket.coupon_pricing(spark, sf_dir)
    for r in priced_coupons.collect():
        assert r.total == r.subtotal - r.discount and r.discount <= r.subtotal
        if r.reason is not None:
            assert r.discount == 0
        if r.code == "EXPIRED5":
            assert r.reason == "inactive"
        if r.code == "WELCOME15":
            assert r.reason == "outside_window"
    codes = priced_coupons.select("code").distinct().collect()
    assert codes
