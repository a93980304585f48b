import datetime as dt
import os
import time

from pyspark.sql import functions as F

from storeline.operators import logistics, sales
from storeline.sources.tables import FEED_SCHEMAS, Tables
from storeline.streaming.carts import cart_state_stream
from storeline.streaming.deliveries import current_delivery_stream
from storeline.streaming.events import event_log_stream
from storeline.streaming.orders import order_refresh_stream


def _events(spark, rows, folder):
    spark.createDataFrame(rows, FEED_SCHEMAS["app_events"]).coalesce(1).write.parquet(folder)


def test_event_log_defaults_rejects_and_replays(spark, tmp_path):
    t0 = dt.datetime(2025, 3, 1, 12, 0)
    rows = [
        (1, 7, "s", " Page_View ", None, None, None, None, None, t0),
        (2, None, "s", "checkout", " API ", None, None, "SAVE10", "  ", t0),
        (3, 7, "s", None, None, None, None, None, "{}", t0),
        (4, 7, "s", "  ", "frontend", None, None, None, "{}", t0),
    ]
    landing = tmp_path / "landing"
    _events(spark, rows, str(landing / "a"))
    out = event_log_stream(spark, str(landing / "a"), str(tmp_path / "ckpt"), str(tmp_path / "out"))
    got = {r.event_id: r for r in out.collect()}
    assert set(got) == {1, 2}
    assert (got[1].event_type, got[1].source, got[1].payload) == ("page_view", "frontend", "{}")
    assert (got[2].source, got[2].payload, got[2].customer_id) == ("api", "{}", None)
    rejects = spark.read.parquet(str(tmp_path / "out" / "event_rejects"))
    assert sorted(r.event_id for r in rejects.collect()) == [3, 4]
    # A restart with nothing new adds nothing.
    again = event_log_stream(spark, str(landing / "a"), str(tmp_path / "ckpt"), str(tmp_path / "out"))
    assert again.count() == 2


def test_old_first_time_events_reach_the_log(spark, tmp_path):
    t0 = dt.datetime(2025, 3, 10, 12, 0)
    rows = [(i, 7, "s", "page_view", "web", None, None, None, "{}", t0 + dt.timedelta(minutes=i)) for i in range(5)]
    late = [(9, 7, "s", "page_view", "web", None, None, None, "{}", t0 - dt.timedelta(days=300))]
    run = lambda: event_log_stream(spark, str(tmp_path / "src"), str(tmp_path / "ckpt"), str(tmp_path / "out"))
    _events(spark, rows + rows[:2], str(tmp_path / "src"))
    assert sorted(r.event_id for r in run().collect()) == [0, 1, 2, 3, 4]
    spark.createDataFrame(late + rows[:1], FEED_SCHEMAS["app_events"]).write.mode("append").parquet(str(tmp_path / "src"))
    assert sorted(r.event_id for r in run().collect()) == [0, 1, 2, 3, 4, 9]


def _old_files(spark, rows, folder, days):
    """One file per frame of ``rows``, dated ``days`` back in turn, the newest first."""
    for i, (frame, age) in enumerate(zip(rows, days)):
        part = folder / f"part{i}"
        frame.coalesce(1).write.parquet(str(part))
        name = next(p for p in part.iterdir() if p.suffix == ".parquet")
        then = time.time() - age * 86400
        os.utime(name, (then, then))
        name.rename(folder / f"{i}.parquet")


def _in_two(table, key):
    half = F.pmod(F.xxhash64(key), F.lit(2))
    return [table.where(half == 0), table.where(half == 1)]


def test_streams_read_files_of_any_age(spark, small_dir, tmp_path):
    """A file copied with a date a year back counts like any other, in the same run and in a later one."""
    tables = Tables(spark, small_dir)
    jobs = {
        "events": ("app_events", "event_id", lambda *a: event_log_stream(spark, *a)),
        "carts": ("app_events", "event_id", lambda *a: cart_state_stream(spark, *a)),
        "deliveries": ("delivery_status", "delivery_id", lambda *a: current_delivery_stream(spark, *a)),
        "orders": ("order_feed", "order_id",
                   lambda source, *a: order_refresh_stream(spark, source, tables.delivery_status, *a)),
    }
    for name, (table, key, run) in jobs.items():
        results = {}
        for label, days in (("new", (0, 0)), ("old", (0, 365))):
            landing = tmp_path / name / label
            landing.mkdir(parents=True)
            _old_files(spark, _in_two(getattr(tables, table), key), landing, days)
            out = run(str(landing), str(tmp_path / name / f"{label}-progress"), str(tmp_path / name / f"{label}-out"))
            results[label] = sorted(map(repr, out.collect()))
        assert results["old"] == results["new"] and results["new"], name


def test_order_sums_over_many_ranges(spark, small_dir, tmp_path):
    """The newest orders arrive first, so that later batches change categories and payments of products in old ranges."""
    tables = Tables(spark, small_dir)
    feed = tables.order_feed
    middle = feed.approxQuantile("order_id", [0.5], 0)[0]
    landing = tmp_path / "landing"
    landing.mkdir()
    run = lambda: order_refresh_stream(
        spark, str(landing), tables.delivery_status, str(tmp_path / "progress"), str(tmp_path / "out"), ids_per_range=20)
    for i, part in enumerate([feed.where(F.col("order_id") > middle), feed.where(F.col("order_id") <= middle)]):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        next(p for p in (tmp_path / f"part{i}").iterdir() if p.suffix == ".parquet").rename(landing / f"{i}.parquet")
        kpis = run()
    want = sales.category_kpis(feed, logistics.current_deliveries(tables.delivery_status))
    assert sorted(map(repr, kpis.collect())) == sorted(map(repr, want.collect()))
    assert len(list((tmp_path / "out" / "state" / "order_sums" / "rows" / "v=1000").iterdir())) > 5
