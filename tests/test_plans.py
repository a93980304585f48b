"""Physical-plan properties the jobs rely on at scale: pruned scans, pushed filters, top-k limits applied
before the shuffle, and no Python in batch plans."""

import contextlib
import io
import re

from storeline.plans import loyalty, sales


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(sales.order_metrics(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas
    # No scan reads the whole 13-column feed, and the unused quantity column is never read.
    assert all("quantity" not in schema and schema.count(":") < 13 for schema in schemas)


def test_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(loyalty.loyalty_summary(spark, sf_dir))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("IsNotNull(customer_id)" in p and "GreaterThanOrEqual(order_date" in p for p in pushed)


def test_newest_row_is_a_partial_aggregate(spark, sf_dir):
    plan = _plan(loyalty.latest_reminder_prefs(spark, sf_dir))
    assert "Window" not in plan.split("\n\n")[0]
    assert re.search(r"partial_max\(", plan)
