import pytest

from storeline.plans import sales, sales_sql
from tests.compare import assert_same, duck

CASES = [
    (sales.feed_products, sales_sql.FEED_PRODUCTS_SQL),
    (sales.feed_payments, sales_sql.FEED_PAYMENTS_SQL),
    (sales.order_metrics, sales_sql.ORDER_METRICS_SQL),
    (sales.category_delivery_metrics, sales_sql.CATEGORY_DELIVERY_METRICS_SQL),
    (sales.category_kpis, sales_sql.ORDER_REFRESH_SQL),
    (sales.riskiest_categories, sales_sql.RISKIEST_CATEGORIES_SQL),
    (sales.daily_revenue, sales_sql.DAILY_REVENUE_SQL),
    (sales.invoice_totals, sales_sql.INVOICE_TOTALS_SQL),
    (sales.order_documents, sales_sql.ORDER_DOCUMENTS_SQL),
    (sales.order_attribution, sales_sql.ORDER_ATTRIBUTION_SQL),
    (sales.net_revenue, sales_sql.NET_REVENUE_SQL),
    (sales.bundle_affinity, sales_sql.BUNDLE_AFFINITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, job.__name__)


def test_fact_order_items(spark, sf_dir, tmp_path):
    df = sales.fact_order_items(spark, sf_dir, out_dir=str(tmp_path))
    assert_same(df, duck(sf_dir), sales_sql.FACT_ORDER_ITEMS_SQL, "fact_order_items")
