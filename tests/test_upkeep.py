import hashlib

import pytest

from storeline.operators.quality import QualityGateError, reconcile, shopper_validation
from storeline.plans import sales_sql, upkeep, upkeep_sql
from storeline.sources.files import land_bronze
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    out = lambda name: str(tmp_path / name)
    assert_same(upkeep.order_quality_gate(spark, data_dir, out("a")), con, upkeep_sql.ORDER_QUALITY_GATE_SQL, "gate")
    assert_same(upkeep.column_tests(spark, data_dir), con, upkeep_sql.COLUMN_TESTS_REPORT_SQL, "column tests")
    assert_same(upkeep.domain_and_reference_tests(spark, data_dir), con,
                upkeep_sql.DOMAIN_AND_REFERENCE_TESTS_SQL, "reference tests")
    assert_same(upkeep.review_quarantine(spark, data_dir, out("b")), con, upkeep_sql.REVIEW_QUARANTINE_SQL, "reviews")
    assert_same(upkeep.shopper_validation(spark, data_dir, out("c")), con, upkeep_sql.SHOPPER_VALIDATION_SQL,
                "shoppers")
    assert_same(upkeep.silver_order_lines(spark, data_dir, out("d")), con, upkeep_sql.SILVER_ORDER_LINES_SQL, "silver")
    assert_same(upkeep.cart_event_validation(spark, data_dir, out("e")), con, upkeep_sql.CART_EVENT_VALIDATION_SQL,
                "cart events")
    assert_same(upkeep.bronze_order_landing(spark, data_dir, out("f")), con, upkeep_sql.BRONZE_ORDER_LANDING_SQL,
                "bronze")
    assert_same(upkeep.order_refresh(spark, data_dir, out("g")), con, sales_sql.ORDER_REFRESH_SQL, "refresh")


def test_bronze_replay_replaces(spark, sf_dir, tmp_path):
    first = upkeep.bronze_order_landing(spark, sf_dir, str(tmp_path)).count()
    again = upkeep.bronze_order_landing(spark, sf_dir, str(tmp_path)).count()
    assert first == again == spark.read.parquet(f"{sf_dir}/order_feed.parquet").count()


def test_bronze_replay_drops_months_that_the_new_copy_lacks(spark, sf_dir, tmp_path):
    feed = spark.read.parquet(f"{sf_dir}/order_feed.parquet")
    table, path = str(tmp_path / "bronze"), str(tmp_path / "feed.parquet")
    feed.limit(500).write.parquet(path)
    feed.limit(20).write.parquet(str(tmp_path / "other.parquet"))
    land_bronze(str(tmp_path / "other.parquet"), spark, table)
    assert land_bronze(path, spark, table).count() == 520
    feed.where("order_date < '2024-03-01'").limit(2).write.mode("overwrite").parquet(path)
    (tmp_path / "bronze" / "feed=x").mkdir()  # a first landing that broke off
    assert land_bronze(path, spark, table).count() == 22


def test_copies_that_differ_by_a_microsecond(spark):
    left = spark.sql("select timestamp_ntz'2025-01-01 00:00:00.000001' t, 1 a")
    right = spark.sql("select timestamp_ntz'2025-01-01 00:00:00.000002' t, 1 a")
    assert reconcile(left, left).first().hashes_match and not reconcile(left, right).first().hashes_match


def test_emails_with_any_white_space_are_invalid(spark):
    emails = ["a@b.co", " A@b.co ", "a@b.co\n", "a\u00a0b@c.de", "a@b\u2003.co", "a@b.co\t"]
    rows = spark.createDataFrame([(e, "x", "y") for e in emails], "email string, first_name string, last_name string")
    assert [r.valid for r in shopper_validation(rows).collect()] == [True, True, False, False, False, False]


def test_a_failed_gate_stops_after_its_report(spark, sf_dir, tmp_path):
    with pytest.raises(QualityGateError):
        upkeep.require_order_quality(spark, sf_dir, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "*" / "order_quality_report")).count() == 7


def test_schema_check(spark, sf_dir, tmp_path):
    report = {r.feed: r for r in upkeep.feed_schema_check(spark, sf_dir, str(tmp_path)).collect()}
    assert set(report) == set(upkeep.REQUIRED_FEED_COLUMNS)
    assert all(r.accepted and r.missing == [] and r.unexpected == [] for r in report.values())


def test_schema_contract_names_missing_and_unexpected(spark):
    from storeline.operators.quality import schema_contract

    df = spark.createDataFrame([(1, "x")], "order_id bigint, Extra string")
    r = schema_contract({"order_feed": df}, {"order_feed": ["order_id", "customer_id", "order_date"]},
                        {"order_feed": ["order_id", "customer_id", "order_date"]}, spark).first()
    assert r.missing == ["customer_id", "order_date"] and r.unexpected == ["Extra"] and r.accepted is False


def test_gate_fails_on_duplicates_and_negative(spark):
    from storeline.operators.quality import QualityGateError, enforce_gate, order_quality_gate

    rows = [(1, 10, "2025-01-01", "-10.00", 201), (1, 10, "2025-01-01", "5.00", 201), (2, 11, "2025-01-02", "3.00", 202)]
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date string, total_amount string, "
                                     "product_id bigint").selectExpr(
        "order_id", "customer_id", "to_timestamp_ntz(order_date) AS order_date",
        "CAST(total_amount AS decimal(18,2)) AS total_amount", "product_id")
    report = {r.check_name: r for r in order_quality_gate(df).collect()}
    assert report["duplicate_order_product"].failed_rows == 1 and report["negative_total_amount"].failed_rows == 1
    assert report["empty_table"].failed_rows == 0 and not report["empty_table"].gate_passed
    with pytest.raises(QualityGateError):
        enforce_gate(order_quality_gate(df))
    clean = df.where("total_amount > 0 AND order_id = 2")
    enforce_gate(order_quality_gate(clean))


def test_replayed_month_replaces_only_itself(spark, sf_dir, tmp_path):
    feed, shoppers, products = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("order_feed", "shoppers", "products"))
    run = lambda rows: upkeep.replay_order_months(spark, rows, shoppers, products, str(tmp_path))
    june = "date_format(order_date, 'yyyy-MM') = '2025-06'"
    run(feed.selectExpr(f"if({june}, null, customer_id) as customer_id", *[c for c in feed.columns if c != "customer_id"]).select(feed.columns))
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    for _ in range(2):
        assert_same(run(feed.where(june)), duck(sf_dir), upkeep_sql.ORDER_MONTHS_SQL, "months")
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    lines = upkeep.order_month_lines(spark, str(tmp_path))
    assert lines.count() == feed.distinct().count()
    lines.limit(5).write.partitionBy("order_month").parquet(str(tmp_path / "order_lines" / "v=9"))  # a run that broke off
    assert upkeep.order_month_lines(spark, str(tmp_path)).count() == feed.distinct().count()
