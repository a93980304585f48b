"""What readers of published tables see, whatever happens to a run."""

import pytest
from pyspark.sql import functions as F

from storeline.operators.trust import trust_changes
from storeline.plans.base import Job, read_current
from storeline.plans.sales import publish_category_revenue
from storeline.plans.trust import correct_trust_scores, refresh_trust_scores
from storeline.plans.upkeep import order_refresh
from storeline.sources.tables import Tables


def test_readers_keep_the_last_complete_table(spark, small_dir, tmp_path):
    root = str(tmp_path / "runs")
    feed = Tables(spark, small_dir).order_feed
    good = feed.where("customer_id is not null and total_amount is not null")
    job = lambda: Job(spark, small_dir, "revenue", root)
    with pytest.raises(FileNotFoundError):
        read_current(spark, root, "category_revenue")
    assert publish_category_revenue(job(), good, "one") == "published"
    first = read_current(spark, root, "category_revenue").collect()
    assert publish_category_revenue(job(), feed.limit(0), "two") == "empty"
    assert publish_category_revenue(job(), feed.withColumn("customer_id", F.lit(None)), "three") == "rejected"
    broken = job().path("category_revenue")
    good.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert read_current(spark, root, "category_revenue").collect() == first
    assert publish_category_revenue(job(), good.limit(50), "four") == "published"
    assert {r.period for r in read_current(spark, root, "category_revenue").collect()} == {"four"}


def test_a_failed_gate_leaves_the_old_kpis(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    clean = tables.order_feed.where("customer_id is not null and order_date is not null and total_amount >= 0")
    for folder, feed in (("clean", clean.dropDuplicates(["order_id", "product_id"])), ("dirty", tables.order_feed)):
        feed.write.parquet(f"{tmp_path}/{folder}/order_feed.parquet")
        for name in ("shoppers", "delivery_status"):
            getattr(tables, name).write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
    root = str(tmp_path / "runs")
    first = order_refresh(spark, f"{tmp_path}/clean", root).collect()
    order_refresh(spark, f"{tmp_path}/dirty", root)
    assert read_current(spark, root, "category_kpis").collect() == first
    assert read_current(spark, root, "raw_order_lines").count() == tables.order_feed.count()


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_corrected_trust_scores_equal_a_full_refresh(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    t = Tables(spark, data_dir)
    part = lambda rows, key: F.pmod(F.xxhash64(*key), F.lit(40)) == 7
    early, late = {}, {}
    for name, key in (("delivery_status", ["delivery_id", "status_timestamp"]), ("support_interactions", ["interaction_id"])):
        rows = getattr(t, name)
        early[name], late[name] = rows.where(~part(rows, key)), rows.where(part(rows, key))
    # A delivery that moves to another order and day, and a day that no other row has.
    moved = late["delivery_status"].where("actual_delivery_date is not null").limit(20)
    moved = moved.withColumn("order_id", F.col("order_id") + 1).withColumn("status_timestamp", F.col("status_timestamp") + F.expr("interval 900 days"))
    moved = moved.withColumn("actual_delivery_date", F.date_add("actual_delivery_date", 900))
    moved.write.parquet(f"{tmp_path}/moved")
    late["delivery_status"] = late["delivery_status"].unionByName(spark.read.parquet(f"{tmp_path}/moved"))

    job = lambda root: Job(spark, data_dir, "trust", f"{tmp_path}/{root}")
    before = refresh_trust_scores(job("runs"), t.order_feed, early["delivery_status"], early["support_interactions"], t.csr_badges)
    for _ in range(2):  # the second time changes nothing
        after = correct_trust_scores(
            job("runs"), t.order_feed, early["delivery_status"], t.csr_badges, late["delivery_status"], late["support_interactions"])
    full = refresh_trust_scores(
        job("full"), t.order_feed, *[early[n].unionByName(late[n]) for n in ("delivery_status", "support_interactions")], t.csr_badges)
    assert {r.change for r in trust_changes(after, full).collect()} == {"kept"}
    changes = {r.metric_date: r.change for r in trust_changes(before, after).collect()}
    assert {"updated", "inserted"} <= set(changes.values())
    refreshed = before.agg(F.max("last_refreshed_at")).first()[0]
    assert {r.metric_date: r.last_refreshed_at > refreshed for r in after.collect()} == {
        d: c != "kept" for d, c in changes.items() if c != "removed"}
