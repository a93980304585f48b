import pytest

from storeline.plans import staging, upkeep_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_staged_models(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    assert_same(staging.staged_distributor_master(spark, data_dir), con, upkeep_sql.STAGED_DISTRIBUTOR_MASTER_SQL,
                "distributors")
    assert_same(staging.staged_stock_snapshots(spark, data_dir), con, upkeep_sql.STAGED_STOCK_SNAPSHOTS_SQL, "stock")
    staged = staging.stage_feeds(spark, data_dir, str(tmp_path))
    assert set(staged) == set(staging.STAGING_SOURCES)
    assert staged["order_items"].count() == spark.read.parquet(f"{data_dir}/order_feed.parquet").count()


def test_bad_cast_fails(spark):
    from pyspark.errors import PySparkException

    from storeline.operators.staging import Field, typed_staging

    df = spark.createDataFrame([("x1",)], "order_id string")
    with pytest.raises(PySparkException):
        typed_staging(df, [Field("order_id", type="bigint")]).collect()
