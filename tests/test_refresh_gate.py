import glob
import os

from pyspark.sql import functions as F

from storeline.plans import upkeep

TABLES = ["order_feed", "shoppers", "delivery_status"]


def _published(out_dir, table):
    return glob.glob(os.path.join(out_dir, "run-*", table, "_SUCCESS"))


def test_kpis_published_only_when_gate_passes(spark, small_dir, tmp_path):
    dirty_out = str(tmp_path / "dirty")
    kpis = upkeep.order_refresh(spark, small_dir, dirty_out)
    report = spark.read.parquet(glob.glob(os.path.join(dirty_out, "run-*", "order_quality_report"))[0])
    assert report.where("NOT gate_passed").count() > 0
    assert kpis.count() > 0 and not _published(dirty_out, "category_kpis")
    assert _published(dirty_out, "fact_order_items") and _published(dirty_out, "raw_order_lines")

    # A clean copy of the feed: complete, non-negative, one row per order and product.
    clean_dir = tmp_path / "clean"
    feed = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    clean = feed.where("order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL "
                       "AND total_amount IS NOT NULL AND total_amount >= 0").dropDuplicates(["order_id", "product_id"])
    clean.write.parquet(str(clean_dir / "order_feed.parquet"))
    for t in TABLES[1:]:
        spark.read.parquet(f"{small_dir}/{t}.parquet").write.parquet(str(clean_dir / f"{t}.parquet"))
    clean_out = str(tmp_path / "clean_out")
    published = upkeep.order_refresh(spark, str(clean_dir), clean_out)
    assert _published(clean_out, "category_kpis")
    assert published.agg(F.sum("orders")).first()[0] >= clean.select("order_id").distinct().count()


def test_missing_required_column_rejects_feed(spark, small_dir, tmp_path):
    import pytest

    bad = tmp_path / "bad"
    spark.read.parquet(f"{small_dir}/order_feed.parquet").drop("total_amount").write.parquet(
        str(bad / "order_feed.parquet"))
    with pytest.raises(ValueError, match="total_amount"):
        upkeep.order_refresh(spark, str(bad), str(tmp_path / "out"))
