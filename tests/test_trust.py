import datetime as dt

import pytest

from storeline.operators import trust as ops
from storeline.plans import trust, trust_sql
from tests.compare import assert_same, duck

CASES = [
    (trust.support_with_badge, trust_sql.SUPPORT_WITH_BADGE_SQL),
    (trust.trust_badges, trust_sql.TRUST_BADGES_SQL),
    (trust.latest_trust_metrics, trust_sql.LATEST_TRUST_METRICS_SQL),
    (trust.customer_trust_mart, trust_sql.CUSTOMER_TRUST_MART_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, job.__name__)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_published(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    assert_same(trust.trust_daily_signals(spark, data_dir, out_dir=str(tmp_path / "a")), con,
                trust_sql.TRUST_DAILY_SIGNALS_SQL, "daily")
    refreshed = trust.trust_refresh(spark, data_dir, out_dir=str(tmp_path / "b")).drop("last_refreshed_at")
    assert_same(refreshed, con, trust_sql.TRUST_REFRESH_SQL, "refresh")
    assert_same(trust.customer_trust_scores(spark, data_dir, out_dir=str(tmp_path / "c")), con,
                trust_sql.CUSTOMER_TRUST_SCORES_SQL, "customer scores")


def test_composite_example(spark):
    # One day with on-time 0.9, coverage 0.8 and 15 resolution minutes scores 79.0 and 'monitor'.
    daily = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 10, 10, 0.9, 0.8, 15.0, 1.0)],
        "metric_date date, orders_count bigint, deliveries_count bigint, on_time_delivery_rate double, "
        "csr_badge_coverage double, avg_resolution_minutes double, resolution_success_rate double",
    )
    row = ops.trust_rollup(daily).first()
    assert row.overall_trust_score == 79.0 and row.trust_health_status == "monitor"
    assert row.breach_flag is True


def test_missing_measures_score_as_documented(spark):
    daily = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 0, 0, None, None, None, None)],
        "metric_date date, orders_count bigint, deliveries_count bigint, on_time_delivery_rate double, "
        "csr_badge_coverage double, avg_resolution_minutes double, resolution_success_rate double",
    )
    row = ops.trust_rollup(daily).first()
    assert row.overall_trust_score == 20.0 and row.breach_flag is False
    assert row.delivery_data_available is False and row.on_time_rate_rolling_7d == 0.0
    assert row.on_time_delivery_rate == 0.0 and row.on_time_below_threshold is None
