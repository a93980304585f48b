"""Trust signals: daily delivery and support rollups, the composite trust score and per-customer scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeline.functions import bool_to_int
from storeline.operators.logistics import current_deliveries, sla_met_expr

# A NULL badge expiry means the badge never expires.
OPEN_EXPIRY = "2999-12-31 00:00:00"
# Badge ranks, highest first.
BADGE_RANKS = {"Platinum": 4, "Gold": 3, "Silver": 2, "Bronze": 1}
# Thresholds of the daily rollup flags.
ON_TIME_TARGET = 0.95
BADGE_COVERAGE_TARGET = 0.75
RESOLUTION_SLA_MINUTES = 30.0
# Weights of on-time rate, badge coverage and resolution in the composite score.
DEFAULT_WEIGHTS = (0.5, 0.3, 0.2)


def support_with_badge(support: DataFrame, badges: DataFrame) -> DataFrame:
    """Every interaction left-joined to the same agent's badges active at its time
    (awarded_at <= ts < expires_at, NULL expiry open-ended); several active badges give several rows."""
    b = badges.select(
        F.col("csr_id").alias("_b_csr"), "badge_type", "awarded_at",
        F.coalesce(F.col("expires_at"), F.to_timestamp_ntz(F.lit(OPEN_EXPIRY))).alias("_expires"),
    )
    s = support.select("interaction_id", "order_id", "customer_id", "csr_id", "interaction_ts", "channel",
                       "resolution_minutes", "resolution_status")
    cond = (
        (s.csr_id == b._b_csr) & (b.awarded_at <= s.interaction_ts) & (s.interaction_ts < b._expires)
    )
    j = s.join(b, cond, "left")
    return j.select(
        "interaction_id", "order_id", "customer_id", "csr_id", "interaction_ts", "channel", "resolution_minutes",
        "resolution_status", "badge_type",
        bool_to_int(F.col("_b_csr").isNotNull()).alias("badge_active_flag"),
        bool_to_int(F.coalesce(F.lower("resolution_status") == "resolved", F.lit(False))).alias("resolved_flag"),
    )


# Whole numbers behind the daily signals; those of several sets of orders or interactions add up.
SIGNAL_COUNTS = ["orders", "deliveries", "on_time", "interactions", "badged", "resolved", "minutes", "timed"]


def order_signal_sums(orders: DataFrame, current: DataFrame) -> DataFrame:
    """Per day: orders, deliveries and those on time, from ``orders`` (order_id, order_date) and current deliveries. An
    order falls on its delivery day, else on its order day."""
    deliveries = current.select(
        "order_id", "delivery_id", "actual_delivery_date",
        bool_to_int(sla_met_expr(F.col("actual_delivery_date"), F.col("sla_due_date"))).alias("on_time"),
    )
    joined = orders.join(deliveries, "order_id", "left").withColumn(
        "metric_date", F.coalesce(F.col("actual_delivery_date"), F.to_date("order_date"))
    ).where(F.col("metric_date").isNotNull())
    return joined.groupBy("metric_date").agg(
        F.countDistinct("order_id").alias("orders"), F.count("delivery_id").alias("deliveries"),
        F.sum(F.when(F.col("delivery_id").isNotNull(), F.col("on_time"))).alias("on_time"),
    )


def support_signal_sums(badged_support: DataFrame) -> DataFrame:
    """Per day: interactions, those by badge holders, resolved ones, and minutes where known."""
    return badged_support.groupBy(F.to_date("interaction_ts").alias("metric_date")).agg(
        F.count("*").alias("interactions"), F.sum("badge_active_flag").alias("badged"), F.sum("resolved_flag").alias("resolved"),
        F.sum("resolution_minutes").alias("minutes"), F.count("resolution_minutes").alias("timed"),
    )


def add_signal_sums(*parts: DataFrame) -> DataFrame:
    """One row per day with the sums of all ``parts``; days on which nothing is left are dropped."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = rows.groupBy("metric_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in SIGNAL_COUNTS])
    return totals.where("orders <> 0 or interactions <> 0")


def signals_of_sums(sums: DataFrame) -> DataFrame:
    """The daily signals: counts, and shares and means that are NULL without data."""
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return sums.select(
        "metric_date", F.col("orders").alias("orders_count"), F.col("deliveries").alias("deliveries_count"),
        share("on_time", "deliveries").alias("on_time_delivery_rate"), share("badged", "interactions").alias("csr_badge_coverage"),
        share("minutes", "timed").alias("avg_resolution_minutes"), share("resolved", "interactions").alias("resolution_success_rate"),
    )


def order_dates(feed: DataFrame) -> DataFrame:
    return feed.groupBy("order_id").agg(F.min("order_date").alias("order_date"))


def signal_sums(feed: DataFrame, current: DataFrame, badged_support: DataFrame) -> DataFrame:
    return add_signal_sums(order_signal_sums(order_dates(feed), current), support_signal_sums(badged_support))


def trust_daily_signals(feed: DataFrame, current: DataFrame, badged_support: DataFrame) -> DataFrame:
    """Per day: orders, deliveries and on-time rate, badge coverage, mean resolution minutes and resolved share."""
    return signals_of_sums(signal_sums(feed, current, badged_support))


def late_delivery_sums(feed: DataFrame, earlier: DataFrame, late: DataFrame) -> DataFrame:
    """By how much ``late`` delivery status rows change the ``order_signal_sums`` of the ``earlier`` ones, per day. Only orders
    that a late row concerns are looked at: those it names and those its delivery belonged to."""
    own = earlier.join(late.select("delivery_id").distinct(), "delivery_id", "left_semi")
    orders = own.select("order_id").unionByName(late.select("order_id")).distinct()
    related = earlier.join(orders, "order_id", "left_semi").select("delivery_id").unionByName(late.select("delivery_id")).distinct()
    before = earlier.join(related, "delivery_id", "left_semi")
    dates = order_dates(feed.join(orders, "order_id", "left_semi"))

    def sums(rows: DataFrame, sign: int) -> DataFrame:
        found = order_signal_sums(dates, current_deliveries(rows))
        return found.select("metric_date", *[(F.col(c) * sign).alias(c) for c in SIGNAL_COUNTS[:3]])

    return sums(before, -1).unionByName(sums(before.unionByName(late), 1))


def _clip01(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def _round_half_even_2(hundredths: Column) -> Column:
    return F.rint(hundredths) / F.lit(100.0)


def trust_rollup(daily: DataFrame, weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
                 sla_minutes: float = RESOLUTION_SLA_MINUTES) -> DataFrame:
    """Measures with NULL as 0 and their row-based rolling means, threshold flags (NULL without data), the weighted composite
    trust score (rounded half-even to cents), its 30-row mean and the health status.

    The window runs over one row per calendar day, so its single ordered partition stays small whatever the
    size of the feeds."""
    w_sum = sum(weights)
    w_on, w_cov, w_res = (w / w_sum for w in weights)
    by_date = Window.orderBy("metric_date")
    last7, last30 = by_date.rowsBetween(-6, 0), by_date.rowsBetween(-29, 0)

    def filled(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    on_flag = F.col("on_time_delivery_rate") < ON_TIME_TARGET
    cov_flag = F.col("csr_badge_coverage") < BADGE_COVERAGE_TARGET
    res_flag = F.col("avg_resolution_minutes") > sla_minutes
    on_score = _clip01(filled("on_time_delivery_rate"))
    cov_score = _clip01(filled("csr_badge_coverage"))
    # greatest() skips NULL, so a missing resolution time is handled before clipping.
    res_score = F.when(F.col("avg_resolution_minutes").isNull(), F.lit(1.0)).otherwise(
        _clip01(F.lit(1.0) - F.col("avg_resolution_minutes") / F.lit(sla_minutes))
    )
    raw = (on_score * w_on + cov_score * w_cov + res_score * w_res) * F.lit(100.0)
    scored = daily.select(
        "*",
        F.avg(filled("on_time_delivery_rate")).over(last7).alias("on_time_rate_rolling_7d"),
        F.avg(filled("on_time_delivery_rate")).over(last30).alias("on_time_rate_rolling_30d"),
        on_flag.alias("on_time_below_threshold"),
        F.avg(filled("csr_badge_coverage")).over(last30).alias("csr_badge_coverage_rolling_30d"),
        cov_flag.alias("csr_badge_below_threshold"),
        F.avg(filled("avg_resolution_minutes")).over(last30).alias("avg_resolution_minutes_rolling_30d"),
        res_flag.alias("resolution_above_threshold"),
        F.avg(filled("resolution_success_rate")).over(last30).alias("resolution_success_rate_rolling_30d"),
        F.rint(raw * F.lit(100.0)).alias("_score_h"),
    )
    scored = scored.withColumn("overall_trust_score", F.col("_score_h") / F.lit(100.0)).withColumn(
        "trust_score_rolling_30d", _round_half_even_2(F.avg("_score_h").over(last30))
    )
    status = (
        F.when(F.col("overall_trust_score") >= 90, "healthy")
        .when(F.col("overall_trust_score") >= 75, "monitor")
        .otherwise("critical")
    )
    return scored.select(
        "metric_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders_count", "deliveries_count")],
        filled("on_time_delivery_rate").alias("on_time_delivery_rate"), "on_time_rate_rolling_7d",
        "on_time_rate_rolling_30d", "on_time_below_threshold",
        filled("csr_badge_coverage").alias("csr_badge_coverage"),
        "csr_badge_coverage_rolling_30d", "csr_badge_below_threshold",
        filled("avg_resolution_minutes").alias("avg_resolution_minutes"),
        "avg_resolution_minutes_rolling_30d", "resolution_above_threshold",
        filled("resolution_success_rate").alias("resolution_success_rate"),
        "resolution_success_rate_rolling_30d", "overall_trust_score", "trust_score_rolling_30d",
        status.alias("trust_health_status"),
        F.coalesce(F.col("on_time_below_threshold") | F.col("csr_badge_below_threshold")
                   | F.col("resolution_above_threshold"), F.lit(False)).alias("breach_flag"),
        F.col("on_time_delivery_rate").isNotNull().alias("delivery_data_available"),
        F.col("csr_badge_coverage").isNotNull().alias("csr_data_available"),
        F.col("avg_resolution_minutes").isNotNull().alias("support_data_available"),
        F.current_timestamp().alias("last_refreshed_at"),
    )


STAMP = "last_refreshed_at"


def trust_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per day of two rollups: 'inserted', 'removed', 'updated' or 'kept' by ``change``, and the scores before and
    after. Numbers that differ by up to 1e-9 are equal, and so are all times of refresh."""
    old, new = before.alias("old"), after.alias("new")

    def same(name: str, kind: str) -> Column:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        return F.coalesce(F.abs(a - b) <= 1e-9, a.isNull() & b.isNull()) if kind == "double" else a.eqNullSafe(b)

    equal = reduce(Column.__and__, [same(n, t) for n, t in after.dtypes if n != STAMP])
    joined = old.join(new, F.col("old.metric_date") == F.col("new.metric_date"), "full")
    change = (
        F.when(F.col("old.metric_date").isNull(), "inserted").when(F.col("new.metric_date").isNull(), "removed")
        .when(equal, "kept").otherwise("updated")
    )
    return joined.select(
        F.coalesce("new.metric_date", "old.metric_date").alias("metric_date"), change.alias("change"),
        F.col("old.overall_trust_score").alias("previous_score"), F.col("new.overall_trust_score").alias("trust_score"),
        F.col("old.trust_score_rolling_30d").alias("previous_rolling_score"),
        F.col("new.trust_score_rolling_30d").alias("rolling_score"), F.col(f"old.{STAMP}").alias("_refreshed"),
    )


def keep_refresh_times(before: DataFrame, after: DataFrame) -> DataFrame:
    """``after`` with the old time of refresh on days that haven't changed."""
    kept = trust_changes(before, after).where("change = 'kept'").select("metric_date", "_refreshed")
    return after.join(kept, "metric_date", "left").withColumn(STAMP, F.coalesce("_refreshed", STAMP)).drop("_refreshed")


def trust_badges(rollup: DataFrame) -> DataFrame:
    """Public badge per day: Watchlist (breach or score < 80), else Platinum (rolling >= 95), Gold (>= 90),
    else Silver."""
    badge = (
        F.when(F.col("breach_flag") | (F.col("overall_trust_score") < 80), "Watchlist")
        .when(F.col("trust_score_rolling_30d") >= 95, "Platinum")
        .when(F.col("trust_score_rolling_30d") >= 90, "Gold")
        .otherwise("Silver")
    )
    return rollup.select("metric_date", "overall_trust_score", "trust_score_rolling_30d", "breach_flag",
                         badge.alias("badge"))


def latest_trust_metrics(rollup: DataFrame, n: object = 30) -> DataFrame:
    """The ``n`` newest days of published metrics; a missing, non-numeric or non-positive ``n`` means 30."""
    try:
        n = int(n)
    except (TypeError, ValueError):
        n = 30
    if n <= 0:
        n = 30
    return rollup.orderBy(F.col("metric_date").desc()).limit(n).select(
        "metric_date", "overall_trust_score", "trust_score_rolling_30d", "trust_health_status", "breach_flag"
    )


def _global_max(df: DataFrame, column: str, alias: str) -> DataFrame:
    """A one-row frame holding the greatest value of ``column``; joined back by broadcast."""
    return F.broadcast(df.agg(F.max(column).alias(alias)))


def customer_trust_scores(feed: DataFrame, current: DataFrame, support: DataFrame, badged_support: DataFrame,
                          window_rows: int = 14) -> DataFrame:
    """Per customer and delivery day: on-time share, support score against the slowest customer, the
    highest badge seen, a same-day breach check and the rolling published composite."""
    owners = feed.where(F.col("customer_id").isNotNull()).groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id")
    )
    delivered = current.where(F.col("actual_delivery_date").isNotNull()).join(owners, "order_id")
    daily = delivered.groupBy("customer_id", F.col("actual_delivery_date").alias("score_date")).agg(
        F.avg(bool_to_int(sla_met_expr(F.col("actual_delivery_date"), F.col("sla_due_date")))).alias(
            "delivery_score"
        )
    )
    # Means run over interaction rows (repeats included), not over badge matches.
    per_customer = _support_means(support.where(F.col("customer_id").isNotNull()))
    worst = _global_max(per_customer, "mean_minutes", "_worst")
    support = per_customer.join(worst, how="cross").select(
        "customer_id",
        (F.lit(1.0) - F.col("mean_minutes") / F.when(F.col("_worst") == 0, F.lit(1.0)).otherwise(F.col("_worst")))
        .alias("support_score"),
    )
    ranks = F.create_map(*[x for k, v in BADGE_RANKS.items() for x in (F.lit(k), F.lit(v))])
    names = F.create_map(*[x for k, v in BADGE_RANKS.items() for x in (F.lit(v), F.lit(k))])
    badge = badged_support.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max(ranks[F.col("badge_type")]).alias("_rank")).select(
        "customer_id", names[F.col("_rank")].alias("csr_badge")
    )
    scored = (
        daily.join(support, "customer_id", "left")
        .join(badge, "customer_id", "left")
        .withColumn("support_score", F.coalesce(F.col("support_score"), F.lit(0.5)))
    )
    w = Window.partitionBy("customer_id").orderBy("score_date").rowsBetween(-(window_rows - 1), 0)
    same_day = (F.col("delivery_score") + F.col("support_score")) / 2
    breach = same_day < 0.4
    return scored.select(
        "customer_id", "score_date", "delivery_score", "support_score", "csr_badge",
        ((F.avg("delivery_score").over(w) + F.avg("support_score").over(w)) / 2).alias("composite_trust_score"),
        breach.alias("breach_flag"),
        F.when(breach, "Low composite trust score").otherwise("").alias("breach_reason"),
        F.when(breach, "Offer goodwill voucher").otherwise("Maintain standard follow-up").alias("goodwill_actions"),
    )


def _support_means(support_rows: DataFrame) -> DataFrame:
    return support_rows.groupBy("customer_id").agg(F.avg("resolution_minutes").alias("mean_minutes"))


def customer_trust_mart(feed: DataFrame, current: DataFrame, support: DataFrame) -> DataFrame:
    """Per customer (of the feed rows, NULL a group) and delivery day: on-time share weighted by order lines,
    support score scaled by the largest mean among the matched output customers, and the SLA action."""
    delivered = current.where(F.col("actual_delivery_date").isNotNull()).select(
        "order_id", "actual_delivery_date", "delivery_status"
    )
    lines = feed.select("order_id", "customer_id")
    joined = delivered.join(lines, "order_id")
    daily = joined.groupBy("customer_id", F.col("actual_delivery_date").alias("score_date")).agg(
        F.avg(bool_to_int(F.lower("delivery_status").contains("on_time"))).alias("delivery_score")
    )
    means = _support_means(support.where(F.col("customer_id").isNotNull()))
    matched = daily.join(means, "customer_id", "left")
    scale = F.broadcast(matched.agg(F.max("mean_minutes").alias("_m")))
    out = matched.join(scale, how="cross")
    support_score = (
        F.when(F.col("mean_minutes").isNull() | F.col("_m").isNull() | (F.col("_m") == 0), F.lit(0.5))
        .otherwise(F.lit(1.0) - F.col("mean_minutes") / F.col("_m"))
    )
    breach = F.col("delivery_score") < 0.9
    return out.select(
        "customer_id", "score_date", "delivery_score", support_score.alias("support_score"),
        breach.alias("breach_flag"),
        F.when(breach, "Delivery SLA breached").otherwise("").alias("breach_reason"),
        F.when(breach, "Offer expedited shipping credit").otherwise("Maintain regular cadence").alias(
            "goodwill_actions"
        ),
    )
