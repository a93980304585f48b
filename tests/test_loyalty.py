import json

import pytest
from pyspark.errors import AnalysisException
from storeline.plans import loyalty, loyalty_sql
from storeline.sources.tables import parts_of
from tests.compare import assert_same, duck

CASES = [
    (loyalty.latest_reminder_prefs, loyalty_sql.LATEST_REMINDER_PREFS_SQL),
    (loyalty.reminder_schedule, loyalty_sql.REMINDER_SCHEDULE_SQL),
    (loyalty.loyalty_summary, loyalty_sql.LOYALTY_SUMMARY_SQL),
    (loyalty.recommendations_by_segment, loyalty_sql.RECOMMENDATIONS_BY_SEGMENT_SQL),
    (loyalty.loyalty_line_rollup, loyalty_sql.LOYALTY_LINE_ROLLUP_SQL),
    (loyalty.reminder_adherence, loyalty_sql.REMINDER_ADHERENCE_SQL),
    (loyalty.customer_profile, loyalty_sql.CUSTOMER_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, job.__name__)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_top_addons(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = loyalty.top_addons(spark, data_dir).collect()
    want = duck(data_dir).execute(loyalty_sql.TOP_ADDONS_SQL).fetchall()
    norm = lambda rows: sorted((r[0], r[1], r[2], r[3], r[4], json.dumps(json.loads(r[5]))) for r in rows)
    assert norm(got) == norm(want)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_purchase_scores(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(loyalty.purchase_scores(spark, data_dir).drop("recommendation_created_at"), duck(data_dir),
                loyalty_sql.PURCHASE_SCORES_SQL, "purchase_scores")


def test_loyalty_daily_publishes(spark, sf_dir, tmp_path):
    recs = loyalty.loyalty_daily(spark, sf_dir, out_dir=str(tmp_path))
    con = duck(sf_dir)
    got = sorted((r.customer_id, r.segment, r.reminder_schedule, json.loads(r.recommended_add_ons))
                 for r in recs.collect())
    want = sorted((r[0], r[5], r[11], json.loads(r[16])) for r in con.execute(loyalty_sql.LOYALTY_DAILY_SQL).fetchall())
    assert got == want
    exported = spark.read.json(str(next(tmp_path.glob("run-*")) / "loyalty_recommendations_json"))
    assert exported.count() == recs.count() and "timezone" in exported.columns


def test_fallback_ingest(spark, sf_dir, tmp_path):
    from storeline.sources.files import fallback_ingest

    raw = str(tmp_path / "raw")
    df = fallback_ingest(spark, "product_affinity", [str(tmp_path / "missing"), sf_dir], raw)
    assert df.count() == spark.read.parquet(f"{sf_dir}/product_affinity.parquet").count()
    with pytest.raises(FileNotFoundError):
        fallback_ingest(spark, "product_affinity", [str(tmp_path / "missing")], raw)
    # An empty delivery keeps the previous raw version current.
    empty = tmp_path / "empty"
    spark.read.parquet(f"{sf_dir}/product_affinity.parquet").limit(0).write.parquet(
        str(empty / "product_affinity.parquet"))
    again = fallback_ingest(spark, "product_affinity", [str(empty)], raw)
    assert again.count() == df.count() and sorted(p.name for p in (tmp_path / "raw").iterdir()) == ["v=0"]


def test_outbox_body(spark, sf_dir):
    out = loyalty.reminder_outbox(spark, sf_dir)
    prefs = spark.read.parquet(f"{sf_dir}/reminder_prefs.parquet")
    assert out.count() == out.select("outbox_id").distinct().count() == prefs.distinct().count()
    row = out.where("body NOT LIKE '%(none chosen)%'").first()
    assert "\n- " in row.body and row.channel in row.body
    assert json.loads(row.payload)["bundle_product_ids"]


def test_profile_without_optional_feeds(spark, small_dir, tmp_path):
    """A missing feed counts as an empty one; without orders there is no profile."""
    required = ["shoppers", "products", "order_feed"]
    some, none = tmp_path / "some", tmp_path / "none"
    for folder, names in ((some, required), (none, required[:2])):
        for name in names:
            spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    profiles = loyalty.customer_profile(spark, str(some), str(tmp_path / "out"))
    assert profiles.count() == spark.read.parquet(f"{small_dir}/shoppers.parquet").count()
    assert profiles.where("preferred_channel is not null or support_cases <> 0 or avg_resolution_minutes is not null").isEmpty()
    assert not profiles.where("orders > 0").isEmpty()
    with pytest.raises(AnalysisException):
        loyalty.customer_profile(spark, str(none), str(tmp_path / "out"))


def test_parts_grow_with_the_table(spark):
    assert parts_of(spark.range(100_001), size=100) == 1001
    assert parts_of(spark.range(1), size=100) == spark.sparkContext.defaultParallelism
