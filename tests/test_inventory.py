import datetime as dt

import pytest

from storeline.operators import inventory as ops
from storeline.plans import inventory, inventory_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    assert_same(inventory.latest_inventory(spark, data_dir), con, inventory_sql.LATEST_INVENTORY_SQL, "latest")
    assert_same(inventory.inventory_risk(spark, data_dir, str(tmp_path)), con, inventory_sql.INVENTORY_RISK_SQL, "risk")
    assert_same(inventory.stock_alert_run(spark, data_dir, out_dir=str(tmp_path)), con,
                inventory_sql.STOCK_ALERT_RUN_SQL, "alerts")
    assert_same(inventory.stock_alert_digest(spark, data_dir), con, inventory_sql.STOCK_ALERT_DIGEST_SQL, "digest")


def _stock(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in [
        ("snapshot_id", "string"), ("stockist_id", "string"), ("distributor_id", "string"), ("area_id", "string"),
        ("inventory_date", "date"), ("snapshot_ts", "timestamp_ntz"), ("sku_id", "string"), ("sku_name", "string"),
        ("on_hand_qty", "decimal(18,2)"), ("on_order_qty", "decimal(18,2)"), ("erp_quantity", "string"),
        ("warehouse_quantity", "string"), ("days_on_hand", "int")]))


def test_copies_flag_once_and_alert_rules(spark):
    d = dt.date(2025, 12, 31)
    now = dt.datetime(2025, 12, 31, 20, 0)
    row = ("SNP1", "K1", "D1", "north", d, now, "A", "a", None, None, "100", "-5", 3)
    rows = [row, row, row,
            ("SNP0", "K1", "D1", "north", dt.date(2025, 12, 1), now, "A", "a", None, None, "1", "1", 3),
            ("SNP1", "K2", None, "west", d, dt.datetime(2025, 12, 30, 20, 0), "B", "b", None, None, " 50 ", "50.0", 1),
            ("SNP1", "K3", None, "central", d, now, "C", "c", None, None, "n/a", "", 1)]
    latest = ops.latest_inventory(_stock(spark, rows))
    flags = sorted((r.snapshot_id, r.is_latest) for r in latest.where("stockist_id = 'K1'").collect())
    assert flags == [("SNP0", False), ("SNP1", False), ("SNP1", False), ("SNP1", True)]
    alerts = {r.area_id: r for r in ops.stock_alerts(latest, "2025-12-31 21:00:00").collect()}
    assert alerts["north"].severity == "critical" and alerts["north"].availability_rate == 0.0
    assert alerts["north"].alert_reason == "negative_stock, erp_vs_warehouse_mismatch"
    assert alerts["west"].alert_reason == "stale_snapshot"
    assert "central" not in alerts
    digest = ops.stock_alert_digest(ops.stock_alerts(latest, "2025-12-31 21:00:00")).first()
    assert digest.areas == "north, west"
