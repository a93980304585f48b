import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from storeline.operators import basket, changes, logistics, serving
from storeline.plans import basket as basket_jobs
from storeline.sources.files import csv_ingest
from storeline.sources.sinks import csv_export
from storeline.sources.tables import FEED_SCHEMAS


def test_coupon_rules(spark):
    summary = spark.createDataFrame(
        [(1, D("100.05")), (2, D("20.00")), (3, D("60.00")), (4, D("3.00")), (5, D("10.00")), (6, D("10.00"))],
        "customer_id bigint, cart_subtotal decimal(38,2)")
    t0 = dt.datetime(2025, 5, 1)
    events = spark.createDataFrame(
        [(10, 1, "checkout", " save10 ", t0), (11, 1, "checkout", "FREESHIP", t0 - dt.timedelta(days=1)),
         (12, 2, "Checkout ", "freeship", t0), (13, 3, "checkout", "WELCOME15", t0), (14, 4, "checkout", "FREESHIP", t0),
         (15, 5, "checkout", "EXPIRED5", t0), (16, 6, "checkout", "NOPE", t0), (17, 6, "checkout", None, t0)],
        "event_id bigint, customer_id bigint, event_type string, coupon_code string, created_at timestamp_ntz")
    coupons = spark.createDataFrame(basket_jobs.COUPONS, basket.COUPON_SCHEMA)
    got = {r.customer_id: r for r in basket.coupon_pricing(summary, events, coupons, "2026-01-01 00:00:00").collect()}
    assert (got[1].code, got[1].discount, got[1].total, got[1].reason) == ("SAVE10", D("10.01"), D("90.04"), None)
    assert got[2].reason == "below_minimum" and got[2].discount == 0
    assert got[3].reason == "outside_window"
    assert got[4].reason == "below_minimum"
    assert got[5].reason == "inactive"
    assert got[6].reason == "unknown_code" and got[6].total == D("10.00")


def test_fixed_discount_capped_at_subtotal(spark):
    summary = spark.createDataFrame([(1, D("30.00"))], "customer_id bigint, cart_subtotal decimal(38,2)")
    events = spark.createDataFrame([(1, 1, "checkout", "BIG", dt.datetime(2025, 1, 1))],
                                   "event_id bigint, customer_id bigint, event_type string, coupon_code string, "
                                   "created_at timestamp_ntz")
    coupons = spark.createDataFrame([("BIG", "fixed", D("50.00"), None, True, None, None)], basket.COUPON_SCHEMA)
    r = basket.coupon_pricing(summary, events, coupons, "2026-01-01 00:00:00").first()
    assert r.discount == D("30.00") and r.total == D("0.00")


def test_csv_ingest_round_trip(spark, small_dir, tmp_path):
    df = spark.read.parquet(f"{small_dir}/support_interactions.parquet")
    out = str(tmp_path / "csv")
    csv_export(df, out, max_records_per_file=100)
    back = csv_ingest(spark, out, FEED_SCHEMAS["support_interactions"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_csv_null_tokens(spark, tmp_path):
    path = tmp_path / "d.csv"
    # Made-up rows for the test: a NULL written as the text None.
    path.write_text("order_id,delivery_partner\n1,None\n2,fast\n")
    df = csv_ingest(spark, str(path), "order_id bigint, delivery_partner string", null_tokens=["", "None"])
    assert [r.delivery_partner for r in df.orderBy("order_id").collect()] == [None, "fast"]


def test_delay_and_sla_rules(spark):
    d = dt.date
    rows = [("a", 1, None, "s", "x", dt.datetime(2025, 1, 1), None, d(2025, 1, 5), d(2025, 1, 5), d(2025, 1, 7), "n", None),
            ("b", 2, "D1", "s", "x", dt.datetime(2025, 1, 1), None, None, d(2025, 1, 5), d(2025, 1, 7), "n", None),
            ("c", 3, "D1", "s", "x", dt.datetime(2025, 1, 1), None, d(2025, 1, 5), d(2025, 1, 5), None, "n", None),
            ("e", 4, "D1", "s", "x", dt.datetime(2025, 1, 1), None, d(2025, 1, 9), d(2025, 1, 5), d(2025, 1, 7), "n", None)]
    status = spark.createDataFrame(rows, FEED_SCHEMAS["delivery_status"])
    got = {r.delivery_id: r for r in logistics.delivery_features(status).collect()}
    assert (got["a"].sla_met, got["a"].delay_days, got["a"].missing_distributor) == (False, 2, True)
    assert (got["b"].sla_met, got["b"].delay_days) == (False, None)
    assert (got["c"].sla_met, got["c"].delay_days) == (False, 0)
    assert (got["e"].sla_met, got["e"].delay_days) == (True, 0)


def test_filter_spec_rules(spark):
    df = spark.createDataFrame([("North", "DIS001"), (" East", "DIS002"), ("East", "XDIS0"), (None, "DIS003")],
                               "zone string, dist string")
    out = serving.filter_spec(df, {"zone": ["North", "East"], "dist": "DIS00%", "other": "x", "blank": " "},
                              ["zone", "dist", "blank"])
    assert sorted(r.zone for r in out.collect()) == ["North"]


def test_upsert_inserts_overwrites_and_keeps(spark):
    t = spark.createDataFrame([(1, None, "a", "tz1", 1), (2, 5, "b", "tz2", 1)],
                              "customer_id bigint, product_id bigint, ch string, tz string, updated_at int")
    c = spark.createDataFrame([(1, None, "z", "tzX", 2), (3, None, "n", "tz3", 2)],
                              "customer_id bigint, product_id bigint, ch string, tz string, updated_at int")
    got = {(r.customer_id, r.product_id): r for r in changes.upsert(t, c, ["customer_id", "product_id"], ["ch"]).collect()}
    assert (got[(1, None)].ch, got[(1, None)].tz, got[(1, None)].updated_at) == ("z", "tz1", 2)
    assert got[(2, 5)].ch == "b" and got[(3, None)].tz == "tz3" and len(got) == 3


def test_patch_supplied_null_and_unknown(spark):
    target = spark.createDataFrame([(1, "Paid", "Completed"), (2, "Pending", "Pending")],
                                   "order_id bigint, order_status string, transaction_status string")
    ch = spark.createDataFrame(
        [(1, ["transaction_status"], None, None, 1), (1, ["order_status"], "Refunded", None, 2),
         (9, ["order_status"], "Paid", None, 1)],
        "order_id bigint, supplied array<string>, order_status string, transaction_status string, seq int")
    snap, unknown = changes.patch(target, ch, "order_id", ["order_status", "transaction_status"])
    got = {r.order_id: r for r in snap.collect()}
    assert (got[1].order_status, got[1].transaction_status, got[1].changed) == ("Refunded", None, True)
    assert (got[2].order_status, got[2].changed) == ("Pending", False)
    assert [r.order_id for r in unknown.collect()] == [9]


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from storeline.operators import sales

    feed = spark.read.parquet(f"{sf_dir}/order_feed.parquet")
    shoppers = spark.read.parquet(f"{sf_dir}/shoppers.parquet")
    a = sales.order_metrics(sales.fact_order_items(feed, shoppers)).collect()
    b = sales.order_metrics(sales.fact_order_items(feed.repartition(13, F.rand(3)), shoppers.repartition(5))).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
