"""Data quality: the order gate, schema contracts, column and reference tests, row validation with
quarantine, and copy reconciliation. Every check is a distributed aggregate or join; reports are small."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions import EXACT_JSON, norm_text, ordered_reasons


class QualityGateError(RuntimeError):
    """Raised to stop a run whose quality gate failed."""


ORDER_GATE_CHECKS = [
    "empty_table", "null_order_id", "null_customer_id", "null_order_date", "null_total_amount",
    "duplicate_order_product", "negative_total_amount",
]


def order_quality_gate(raw: DataFrame) -> DataFrame:
    """All seven checks of the raw order lines in one pass, one row each, with the overall verdict."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.count_if(F.col("order_date").isNull()).alias("null_order_date"),
        F.count_if(F.col("total_amount").isNull()).alias("null_total_amount"),
        F.countDistinct(F.struct("order_id", "product_id")).alias("_pairs"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total_amount"),
    ).select(
        F.when(F.col("_rows") == 0, 1).otherwise(0).cast("bigint").alias("empty_table"),
        "null_order_id", "null_customer_id", "null_order_date", "null_total_amount",
        (F.col("_rows") - F.col("_pairs")).cast("bigint").alias("duplicate_order_product"),
        "negative_total_amount",
    )
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("failed_rows"))
        for name in ORDER_GATE_CHECKS
    ])).alias("c")).select("c.*")
    verdict = counts.select(
        (sum((F.col(n) == 0).cast("int") for n in ORDER_GATE_CHECKS) == len(ORDER_GATE_CHECKS)).alias("gate_passed")
    )
    return stacked.join(F.broadcast(verdict), how="cross").select(
        "check_name", "failed_rows", (F.col("failed_rows") == 0).alias("passed"), "gate_passed"
    )


def enforce_gate(report: DataFrame) -> None:
    """Stops the run (raises) when the report's gate failed, naming the failed checks."""
    failed = [r.check_name for r in report.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise QualityGateError("quality gate failed: " + ", ".join(failed))


def schema_contract(feeds: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]],
                    declared: Mapping[str, Sequence[str]], spark: SparkSession) -> DataFrame:
    """Per feed: required columns absent (in listed order), present columns outside the declared schema
    (sorted) and whether the feed is accepted. Reads only the feeds' schemas."""
    rows = []
    for name, df in feeds.items():
        present = df.columns
        missing = [c for c in required.get(name, []) if c not in present]
        unexpected = sorted(c for c in present if c not in set(declared.get(name, present)))
        rows.append((name, missing, unexpected, not missing))
    return spark.createDataFrame(rows, "feed string, missing array<string>, unexpected array<string>, accepted boolean")


def column_tests(tables: Mapping[str, DataFrame], not_null: Sequence[tuple[str, str]],
                 unique: Sequence[tuple[str, str]]) -> DataFrame:
    """not_null: rows with NULL; unique: rows whose non-NULL value occurs more than once. One row per test.
    Not-null checks of one table share a single scan."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[str]] = {}
    for table, column in not_null:
        by_table.setdefault(table, []).append(column)
    for table, columns in by_table.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit("not_null").alias("test"),
                     F.col(c).cast("bigint").alias("failures"))
            for c in columns
        ])).alias("t")).select("t.*"))
    for table, column in unique:
        counts = tables[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint")
                                .alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("unique").alias("test"),
            "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def accepted_values_failures(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNotNull() & ~F.col(column).isin(list(values))).cast("bigint")
                  .alias("failures"))


def reference_failures(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` has no match in ``parent`` (an anti join against the
    distinct parent keys)."""
    keys = parent.select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = child.select(column).where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_k"), "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def rule_report(results: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("rule"), "failures") for name, df in results]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def row_hash_total(df: DataFrame) -> DataFrame:
    """Row count and an order-independent total of a 64-bit per-row hash over all columns, where NULL
    differs from every value."""
    encoded = F.to_json(F.struct(*[F.col(c) for c in df.columns]), EXACT_JSON)
    h = F.conv(F.substring(F.md5(encoded), 1, 16), 16, 10).cast("decimal(20,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).cast("decimal(38,0)").alias("hash"))


def reconcile(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compares two copies of a table by row count and hash total."""
    a = row_hash_total(left).select(F.col("rows").alias("left_rows"), F.col("hash").alias("left_hash"))
    b = row_hash_total(right).select(F.col("rows").alias("right_rows"), F.col("hash").alias("right_hash"))
    return a.join(b, how="cross").select(
        "left_rows", "right_rows", "left_hash", "right_hash",
        (F.col("left_rows") == F.col("right_rows")).alias("counts_match"),
        (F.col("left_hash") == F.col("right_hash")).alias("hashes_match"),
    )


def _known(df: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str) -> DataFrame:
    """``df`` plus a boolean ``flag``: the non-NULL ``column`` value exists in ``parent``."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct().withColumn(
        flag, F.lit(True))
    return df.join(keys, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def review_validation(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per review: rating outside 1-5 or missing, comment under 4 characters after trimming spaces, unknown
    product; valid when none holds. Keeps all review columns for routing."""
    r = _known(reviews, "product_id", products, "product_id", "_known_product")
    reasons = ordered_reasons(
        ("rating_out_of_range", F.col("rating").isNull() | ~F.col("rating").between(1, 5)),
        ("comment_too_short", F.col("comment").isNull() | (F.length(F.trim("comment")) < 4)),
        ("unknown_product", ~F.col("_known_product")),
    )
    return r.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0).drop("_known_product")


# An email: one '@' with something before it, and a domain with a '.' that has characters on both sides.
# White space is that of Unicode, and the whole text must match.
EMAIL_PATTERN = r"(?U)\A[^@\s]+@[^@\s]+\.[^@\s]+\z"


def shopper_validation(shoppers: DataFrame) -> DataFrame:
    """Per customer: missing or malformed email, missing first or last name; the trimmed lower-cased email."""
    e = F.trim("email")
    reasons = ordered_reasons(
        ("missing_email", F.col("email").isNull() | (e == "")),
        ("invalid_email", (e != "") & ~e.rlike(EMAIL_PATTERN)),
        ("missing_name", F.col("first_name").isNull() | (F.trim("first_name") == "")
         | F.col("last_name").isNull() | (F.trim("last_name") == "")),
    )
    return shoppers.select("*", F.lower(e).alias("normalized_email"), reasons.alias("reasons")).withColumn(
        "valid", F.size("reasons") == 0
    )


SILVER_RULES = ["null_order_id", "null_customer_id", "null_product_id", "null_order_date", "invalid_total_amount",
                "unknown_customer", "unknown_product"]


def order_line_checks(feed: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct feed rows with the names of the silver-layer rules they fail (empty when clean)."""
    rows = feed.distinct()
    # One customer may have a large share of the lines, so these pass by the customers' ids unsorted.
    rows = _known(rows, "customer_id", shoppers.hint("shuffle_hash"), "customer_id", "_kc")
    rows = _known(rows, "product_id", products, "product_id", "_kp")
    failed = ordered_reasons(
        ("null_order_id", F.col("order_id").isNull()),
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_product_id", F.col("product_id").isNull()),
        ("null_order_date", F.col("order_date").isNull()),
        ("invalid_total_amount", F.col("total_amount").isNull() | (F.col("total_amount") < 0)),
        ("unknown_customer", F.col("customer_id").isNotNull() & ~F.col("_kc")),
        ("unknown_product", F.col("product_id").isNotNull() & ~F.col("_kp")),
    )
    return rows.select(*feed.columns, failed.alias("failed_rules"))


def silver_lines(checked: DataFrame) -> DataFrame:
    """Clean lines with the order status trimmed and in initial capitals."""
    cols = [c for c in checked.columns if c != "failed_rules"]
    return checked.where(F.size("failed_rules") == 0).select(*[
        F.initcap(F.trim("order_level_payment_status")).alias(c) if c == "order_level_payment_status" else F.col(c)
        for c in cols
    ])


CART_TYPES = ["cart_add", "cart_set", "cart_remove", "cart_clear", "wishlist_move", "cart_move", "wishlist_remove"]


def cart_event_validation(events: DataFrame) -> DataFrame:
    """Per distinct cart or wishlist event (type matched trimmed and lower-cased; the stored type is kept
    for the quarantine): missing customer, missing product (except cart_clear), unknown type and
    out-of-range quantity; valid when none holds."""
    t = norm_text("event_type")
    cart = events.withColumn("_t", t).where(F.col("_t").startswith("cart_") | F.col("_t").startswith("wishlist_"))
    one = cart.dropDuplicates(["event_id"])
    q = F.col("quantity")
    bad_quantity = q.isNotNull() & (
        (F.col("_t").isin("cart_add", "cart_move") & ~q.between(1, 999))
        | ((F.col("_t") == "cart_set") & ~q.between(0, 999))
    )
    reasons = ordered_reasons(
        ("missing_customer", F.col("customer_id").isNull()),
        ("missing_product", F.col("product_id").isNull() & (F.col("_t") != "cart_clear")),
        ("unknown_type", ~F.col("_t").isin(CART_TYPES)),
        ("quantity_out_of_range", bad_quantity),
    )
    return one.select("*", reasons.alias("reasons")).withColumn("valid", F.size("reasons") == 0).drop("_t")


def split_valid(checked: DataFrame, flag: str = "valid") -> tuple[DataFrame, DataFrame]:
    return checked.where(F.col(flag)), checked.where(~F.col(flag))


__all__ = [
    "QualityGateError", "order_quality_gate", "enforce_gate", "schema_contract", "column_tests",
    "accepted_values_failures", "reference_failures", "rule_report", "reconcile", "row_hash_total",
    "review_validation", "shopper_validation", "order_line_checks", "silver_lines", "cart_event_validation",
    "split_valid",
]
