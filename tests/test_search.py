import pytest
from storeline.plans.search import OrderIndex

SEARCHES = [
    ("paid", "paypal", "2025-01-01 00:00:00", "2025-04-01 00:00:00", "kettle"),
    (None, None, None, None, "KETTLE"),
    (" Refunded", None, None, None, "et"),
    (None, "card", None, None, "no such item"),
    ("pending", None, None, "2025-01-01 00:00:00", None, None, "Completed "),
    (None, None, None, None, None, 1000007),
]


def test_a_search_reads_only_candidates(spark, small_dir, tmp_path):
    index = OrderIndex(spark, str(tmp_path))
    feed = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    index.build(feed)
    files = index.search(term=str(feed.first().order_id)).inputFiles()
    read = {f for f in files if "/entries/" in f}
    assert len(read) == 1 < len(index.entries.index())
