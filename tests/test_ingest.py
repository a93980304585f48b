import datetime as dt
from zoneinfo import ZoneInfo

from storeline.plans.ingest import current_feed, load_csv_feeds
from storeline.sources.files import dated_csv_ingest

# Feed files made up for the test.
BADGES = 'csr_id,badge_type,awarded_at,expires_at\n7," Gold, ""new""\nline",2025-01-02 03:04:05.000006,\n8,None,,None\n'


def test_loads_what_it_can(spark, tmp_path):
    raw, folder = str(tmp_path / "raw"), tmp_path / "csv" / "csr_badges"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(BADGES)
    feeds = ["order_feed", "csr_badges"]  # the order feed is missing
    found = {r.column_name: r for r in load_csv_feeds(spark, str(tmp_path / "csv"), raw, feeds).collect()}
    assert found["badge_type"][2:] == (2, 1, 17, ' Gold, "new"\nline', ' Gold, "new"\nline')
    assert found["awarded_at"][2:] == (2, 1, None, *["2025-01-02 03:04:05.000006"] * 2)
    rows = sorted(map(tuple, current_feed(spark, raw, "csr_badges").collect()))
    assert rows == [(7, ' Gold, "new"\nline', dt.datetime(2025, 1, 2, 3, 4, 5, 6), None), (8, None, None, None)]
    (folder / "a.csv").write_text("csr_id,badge_type,awarded_at,expires_at\nseven,Gold,,\n")  # not a number
    (tmp_path / "csv" / "reviews").mkdir()
    header = "review_id,product_id,customer_id,rating,comment,created_at\n"
    (tmp_path / "csv" / "reviews" / "a.csv").write_text(header + "1,2,3,4,fine,2025-01-01 00:00:00\n")
    assert {r.feed for r in load_csv_feeds(spark, str(tmp_path / "csv"), raw, ["csr_badges", "reviews"]).collect()} == {"reviews"}
    assert current_feed(spark, raw, "csr_badges").count() == 2


def test_times_of_carriers_become_instants(spark, tmp_path):
    """Made-up lines of a carrier in Paris, some around changes of the clock."""
    texts = ["30/03/2025 01:59:59", "30/03/2025 02:30:00", "30/03/2025 03:30:00", "26/10/2025 02:30:00", "26/10/2025 03:00:00",
             "01/07/2025 00:00:00", "pending", "31/02/2025 10:00:00", ""]
    lines = [f'{i},{t},{t[:10]}' for i, t in enumerate(texts)]
    (tmp_path / "feed.csv").write_text("\n".join(["id,at,day", *lines]) + "\n")
    formats = {"at": "dd/MM/yyyy HH:mm:ss", "day": "dd/MM/yyyy"}
    rows = dated_csv_ingest(spark, str(tmp_path / "feed.csv"), "id int, at timestamp, day date", formats, "Europe/Paris").orderBy("id")
    found = rows.selectExpr("unix_seconds(at) as at", "day", "unreadable").collect()
    for text, row in zip(texts[:6], found):
        local = dt.datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
        assert row.at == local.replace(tzinfo=ZoneInfo("Europe/Paris")).timestamp()
        assert row.day == local.date() and row.unreadable == []
    assert [tuple(r) for r in found[6:]] == [(None, None, ["at", "day"]), (None, None, ["at", "day"]), (None, None, [])]
