import pytest
from pyspark.sql import functions as F

from storeline.operators.changes import append_orders, patch
from storeline.operators.hierarchy import distributor_hierarchy
from storeline.operators.inventory import _number
from storeline.plans import changes as jobs
from storeline.sources.keyed import KeyedTable
from storeline.sources.tables import Tables
from storeline.sources.versions import read_parts

REQUEST = (
    "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, items array<struct<product_id:bigint, "
    "product_name:string, price:decimal(18,2), quantity:int>>, payment struct<payment_id:bigint, method:string, "
    "transaction_status:string>"
)


def test_lines_without_a_product_stay_apart_and_batches_replace_themselves(spark, tmp_path):
    items = [(None, "a", None, 1), (None, "b", None, 2), (5, "c", None, 1), (5, "c", None, 3)]
    requests = spark.createDataFrame([(1, 2, None, None, items, None)], REQUEST)
    assert sorted((r.product_name, r.quantity) for r in append_orders(requests)["items"].collect()) == [("a", 1), ("b", 2), ("c", 3)]
    for batch in ("one", "one", "two"):
        assert jobs.append_orders(spark, requests, str(tmp_path), batch).count() == 3
    assert read_parts(spark, str(tmp_path / "orders")).count() == 2


def test_a_change_without_a_writable_field_changes_nothing(spark):
    orders = spark.createDataFrame([(1, "Paid")], "order_id int, order_status string")
    changes = spark.createDataFrame([(1, ["total"], "Refunded")], "order_id int, supplied array<string>, order_status string")
    snapshot, unknown = patch(orders, changes, "order_id", ["order_status"])
    assert tuple(snapshot.first()) == (1, "Paid", False) and unknown.isEmpty()


def _files(table):
    """The files that hold the current rows of each bucket."""
    return {b: f"v={v}" for b, v in table.index().items()}


def test_purge_refuses_products_still_ordered(spark, tmp_path):
    ids = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name} bigint")
    tables = jobs.purge_tables(spark, str(tmp_path / "tables"))
    rows = {
        "orders": spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 11)], "order_id bigint, product_id bigint"),
        "payments": spark.createDataFrame([(7, 1), (8, 2)], "payment_id bigint, order_id bigint"),
        "products": ids("product_id", 10, 11), "reviews": ids("product_id", 10, 11), "saved_lines": ids("product_id", 10, 10, 11),
    }
    for name, table in tables.items():
        empty = spark.createDataFrame([], table.schema)
        table.replace(empty.unionByName(rows[name], allowMissingColumns=True))
    report = jobs.purge_store(ids("order_id", 1, -1), ids("product_id", 10, 11, 12), tables, str(tmp_path / "run"))
    assert sorted(map(tuple, report.collect())) == [
        ("order", -1, False, 0, 0, 0, 0), ("order", 1, True, 3, 1, 0, 0),
        ("product", 10, True, 0, 0, 1, 2), ("product", 11, False, 0, 0, 0, 0), ("product", 12, False, 0, 0, 0, 0)]
    left = {name: table.read().count() for name, table in tables.items()}
    assert left == {"orders": 1, "payments": 1, "products": 1, "reviews": 1, "saved_lines": 1}


def test_a_broken_off_change_is_not_seen(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, name string", ["id"], buckets=4)
    rows = lambda *r: spark.createDataFrame(list(r), table.schema)
    assert table.read().count() == 0
    table.replace(rows((1, "a"), (2, "b"), (None, "c")))
    (tmp_path / "rows" / "v=1" / "bucket=0").mkdir(parents=True)  # rows without an index
    (tmp_path / "index" / "v=2").mkdir(parents=True)  # an index that isn't complete
    assert sorted(map(tuple, table.read().collect()), key=str) == [(1, "a"), (2, "b"), (None, "c")]
    table.change(rows((1, "x")), lambda old: old.where("id <> 1 or id is null"))
    assert sorted(map(tuple, table.read().collect()), key=str) == [(2, "b"), (None, "c")]
    assert table.read(before=table.version()).count() == 3
    with pytest.raises(ValueError):
        KeyedTable(spark, str(tmp_path), table.schema, ["id"], buckets=8).read()


def test_deleted_customers_leave_every_table(spark, sf_dir, tmp_path):
    source = Tables(spark, sf_dir)
    tables = jobs.customer_tables(spark, str(tmp_path / "tables"))
    for name, table in tables.items():
        table.replace(getattr(source, name))
    requests = source.shoppers.where("customer_id % 7 = 0").select("customer_id")
    report = jobs.delete_customers(requests, source.order_feed, tables, str(tmp_path / "run"))
    gone = [r.customer_id for r in report.where("deleted").collect()]
    kept = [r.customer_id for r in report.where("not deleted").collect()]
    assert gone and kept
    for name, table in tables.items():
        rows, old = table.read(), getattr(source, name)
        own = F.col("customer_id").isin(gone)
        assert rows.where(own).isEmpty()
        if name in ("shoppers", "reminder_prefs"):
            want = old.where(~F.coalesce(own, F.lit(False)))
        else:
            want = old.withColumn("customer_id", F.when(~own, F.col("customer_id")))
        assert rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty(), name
    again = jobs.delete_customers(requests.where(F.col("customer_id").isin(gone)), source.order_feed, tables, str(tmp_path / "again"))
    assert {tuple(r)[1:] for r in again.collect()} == {(True, 0, 0, 0)}


def test_cycles_have_no_path_and_trees_below_roots_do(spark):
    rows = [("a", "A", "b"), ("b", "B", "a"), ("c", "C", "a"), ("r", "R", None), ("s", "S", "r"), ("t", "T", "s"), ("u", "U", "gone")]
    master = spark.createDataFrame(rows, "distributor_id string, distributor_name string, parent_distributor_id string")
    master = master.selectExpr("*", "date'2025-01-01' as effective_from", "cast(null as date) as effective_to")
    found = {r.distributor_id: (r.hierarchy_path, r.hierarchy_depth) for r in distributor_hierarchy(master).collect()}
    assert found == {"a": (None, None), "b": (None, None), "c": (None, None), "u": (None, None),
                     "r": ("R", 0), "s": ("R > S", 1), "t": ("R > S > T", 2)}


def test_only_decimal_text_is_a_stock_number(spark):
    texts = ["12", " 12.0", "-3", "+.5", "1e2", "nan", "inf", "12d", "0x1", "", None, "n/a"]
    rows = spark.createDataFrame([(t,) for t in texts], "q string")
    assert [r[0] for r in rows.select(_number("q")).collect()] == [12, 12, -3, 0.5, 100, 0, 0, 0, 0, 0, 0, 0]
