"""Delivery status, SLA, penalty and logistics marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions import blank_to_null, latest_row, norm_text, title_first
from storeline.operators.dedupe import dedupe_latest
from storeline.operators.listing import allowed_order, sorted_page

DELIVERY_COLUMNS = [
    "delivery_id", "order_id", "distributor_id", "stockist_id", "delivery_status", "status_timestamp",
    "delivery_agent_id", "sla_due_date", "estimated_delivery_date", "actual_delivery_date", "delivery_zone",
    "shipped_at",
]

# Delay penalty per late day, in currency units.
PENALTY_PER_DELAY_DAY = "25.00"
# On-time share below which a distributor and stockist breach their SLA.
SLA_ON_TIME_TARGET = 0.9


def _current_by(status: DataFrame, key: str) -> DataFrame:
    return dedupe_latest(status.select(*DELIVERY_COLUMNS), [key], ["status_timestamp", "delivery_status"])


def current_deliveries(status: DataFrame) -> DataFrame:
    """One row per delivery_id: its newest status row (greatest status_timestamp, ties by the greatest
    status text). Values stay as stored."""
    return _current_by(status, "delivery_id")


def current_delivery_per_order(status: DataFrame) -> DataFrame:
    """One row per order_id: the newest status row among all of the order's deliveries."""
    return _current_by(status, "order_id")


def staged_delivery_status(status: DataFrame) -> DataFrame:
    """Staging model: the current row per delivery, blank ids made NULL, zone and status normalised."""
    cur = current_deliveries(status)
    return cur.select(
        "delivery_id", "order_id",
        blank_to_null("distributor_id").alias("distributor_id"),
        blank_to_null("stockist_id").alias("stockist_id"),
        norm_text("delivery_status").alias("delivery_status"),
        "status_timestamp",
        blank_to_null("delivery_agent_id").alias("delivery_agent_id"),
        "sla_due_date", "estimated_delivery_date", "actual_delivery_date",
        title_first("delivery_zone").alias("delivery_zone"),
        "shipped_at",
    )


def sla_met_expr(actual: Column, due: Column) -> Column:
    """Delivered on or before the due date; false when either date is missing."""
    return F.coalesce(actual <= due, F.lit(False))


def delay_days_expr(actual: Column, due: Column) -> Column:
    """Whole days late, at least 0; 0 when undelivered; NULL when only the due date is missing."""
    return (
        F.when(actual.isNull(), F.lit(0))
        .when(due.isNull(), F.lit(None).cast("int"))
        .otherwise(F.greatest(F.datediff(actual, due), F.lit(0)))
    )


def delivery_features(current: DataFrame, *more: str) -> DataFrame:
    """Per current delivery row: SLA met, whole days late and whether the distributor is missing, and the
    columns ``more`` as they are."""
    return current.select(
        "delivery_id", "order_id", "distributor_id", "sla_due_date", "actual_delivery_date",
        sla_met_expr(F.col("actual_delivery_date"), F.col("sla_due_date")).alias("sla_met"),
        delay_days_expr(F.col("actual_delivery_date"), F.col("sla_due_date")).cast("int").alias("delay_days"),
        F.col("distributor_id").isNull().alias("missing_distributor"), *more,
    )


def penalty(total_delay_days: Column) -> Column:
    return (total_delay_days.cast("decimal(20,0)") * F.lit(PENALTY_PER_DELAY_DAY).cast("decimal(4,2)")).cast(
        "decimal(28,2)"
    )


def delivery_service_metrics(current: DataFrame) -> DataFrame:
    """Daily metrics per distributor (NULL as UNASSIGNED), zone and day (actual, else due date)."""
    feats = delivery_features(current, "delivery_zone").where(F.col("sla_due_date").isNotNull())
    grouped = feats.groupBy(
        F.coalesce(F.col("distributor_id"), F.lit("UNASSIGNED")).alias("distributor_id"),
        F.col("delivery_zone"),
        F.coalesce(F.col("actual_delivery_date"), F.col("sla_due_date")).alias("delivery_day"),
    ).agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("sla_met")).alias("sla_met_deliveries"),
        F.sum("delay_days").cast("bigint").alias("total_delay_days"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.avg(F.col("missing_distributor").cast("int")).alias("unlinked_order_pct"),
    )
    return grouped.select(
        "distributor_id", "delivery_zone", "delivery_day", "total_deliveries", "sla_met_deliveries",
        (F.col("sla_met_deliveries") / F.col("total_deliveries")).alias("sla_adherence_rate"),
        "total_delay_days", "avg_delay_days", "unlinked_order_pct",
        penalty(F.col("total_delay_days")).alias("delay_penalty_amount"),
    )


def latest_distributor_names(master: DataFrame) -> DataFrame:
    """Name and zone of each distributor from its master row with the greatest effective_from."""
    r = master.groupBy("distributor_id").agg(
        latest_row([F.col("effective_from")], ["distributor_name", "zone", "effective_to"]).alias("_r")
    )
    return r.select("distributor_id", F.col("_r.distributor_name").alias("distributor_name"),
                    F.col("_r.zone").alias("region"))


def _sla_columns(grouped: DataFrame, names: DataFrame) -> DataFrame:
    share = F.col("on_time_percentage")
    breach = share < SLA_ON_TIME_TARGET
    return grouped.join(names, "distributor_id", "left").select(
        "snapshot_date", "distributor_id", "distributor_name", "stockist_id", "region", "on_time_percentage",
        ((F.lit(1.0) - share) * F.lit(100.0)).alias("penalty_amount"),
        breach.alias("sla_breach_flag"),
        F.when(breach, F.lit("On-time delivery below SLA")).otherwise(F.lit("")).alias("breach_reason"),
        "inventory_days_on_hand",
    )


def logistics_sla(current: DataFrame, stock: DataFrame, master: DataFrame) -> DataFrame:
    """Per delivery day, distributor (NULL a group) and stockist: on-time share (status containing
    'on_time' in any case), penalty, breach and the greatest days on hand of that stockist and
    distributor on any date."""
    shipped = current.where(F.col("actual_delivery_date").isNotNull())
    grouped = shipped.groupBy(
        F.col("actual_delivery_date").alias("snapshot_date"), "distributor_id", "stockist_id"
    ).agg(F.avg(F.lower("delivery_status").contains("on_time").cast("int")).alias("on_time_percentage"))
    inventory = stock.groupBy("stockist_id", "distributor_id").agg(
        F.max("days_on_hand").alias("inventory_days_on_hand")
    )
    joined = grouped.join(
        inventory,
        (grouped.stockist_id == inventory.stockist_id) & (grouped.distributor_id == inventory.distributor_id),
        "left",
    ).select(grouped["*"], inventory.inventory_days_on_hand)
    return _sla_columns(joined, latest_distributor_names(master))


def logistics_snapshot(current: DataFrame, stock: DataFrame, master: DataFrame) -> DataFrame:
    """As ``logistics_sla`` but without unassigned rows, with a case-sensitive 'on_time' match and with
    inventory of the same day only."""
    shipped = current.where(F.col("actual_delivery_date").isNotNull() & F.col("distributor_id").isNotNull())
    grouped = shipped.groupBy(
        F.col("actual_delivery_date").alias("snapshot_date"), "distributor_id", "stockist_id"
    ).agg(F.avg(F.col("delivery_status").contains("on_time").cast("int")).alias("on_time_percentage"))
    inventory = stock.groupBy(
        F.col("inventory_date").alias("snapshot_date"), "stockist_id", "distributor_id"
    ).agg(F.max("days_on_hand").alias("inventory_days_on_hand"))
    joined = grouped.join(inventory, ["snapshot_date", "stockist_id", "distributor_id"], "left")
    return _sla_columns(joined, latest_distributor_names(master))


def late_deliveries(current: DataFrame, as_of: str = "2026-01-01", days: int = 3) -> DataFrame:
    """Deliveries that arrived late since ``as_of`` minus ``days``."""
    return delivery_features(current).where(
        (~F.col("sla_met")) & (F.col("delay_days") > 0)
        & (F.col("actual_delivery_date") >= F.date_sub(F.lit(as_of).cast("date"), days))
    )


def sla_breach_orders(fact: DataFrame, late: DataFrame) -> DataFrame:
    """Order lines of ``late_deliveries``, longest delay first."""
    joined = fact.join(late, "order_id")
    return joined.select(
        "order_id", "delivery_id", "customer_id", "product_id", "category", "sla_due_date",
        "actual_delivery_date", "delay_days",
    ).orderBy(F.col("delay_days").desc(), "order_id", "delivery_id")


def sla_by_hierarchy(metrics: DataFrame, history: DataFrame) -> DataFrame:
    """Daily SLA metrics of each current distributor version, with its root and path."""
    current = history.where(F.col("current_flag")).select(
        "distributor_id", "version_number", "distributor_name", "root_distributor_id", "hierarchy_path",
        "hierarchy_depth",
    )
    return current.join(metrics, "distributor_id").select(
        "distributor_id", "version_number", "distributor_name", "root_distributor_id", "hierarchy_path",
        "hierarchy_depth", "delivery_zone", "delivery_day", "total_deliveries", "sla_met_deliveries",
        "sla_adherence_rate", "total_delay_days", "avg_delay_days", "unlinked_order_pct", "delay_penalty_amount",
    )


SLA_SORTS = ["snapshot_date", "sla_breach_flag", "inventory_days_on_hand", "on_time_percentage"]


def logistics_sla_page(mart: DataFrame, sort: str, page: int, size: int = 25) -> DataFrame:
    """One page of the breached rows of ``logistics_sla``, by an allowed column or else by date, newest first."""
    default = [F.col("snapshot_date").desc(), F.col("distributor_id").asc_nulls_last(), F.col("stockist_id").asc()]
    return sorted_page(
        mart.where("sla_breach_flag").select(
            "snapshot_date", "distributor_id", "stockist_id", "on_time_percentage", "penalty_amount",
            "inventory_days_on_hand", "sla_breach_flag"),
        sort, allowed_order(sort, SLA_SORTS, default), page, max(1, min(size, 200)),
    ).drop("sla_breach_flag")


def shipment_facts(deliveries: DataFrame) -> DataFrame:
    """Per delivery, from its whole status history: carrier, time in transit, failed attempts and last status."""
    status = F.lower(F.trim("delivery_status"))
    at = F.col("status_timestamp")
    facts = deliveries.groupBy("delivery_id").agg(
        *[F.max(c).alias(c) for c in ("order_id", "distributor_id", "shipped_at")],
        F.min(F.when(status.startswith("delivered_"), at)).alias("delivered_at"),
        F.countDistinct(F.when(status == "failed_attempt", at)).alias("failed_attempts"),
        F.max(F.struct(at.alias("at"), status.alias("status"))).alias("last"),
    )
    seconds = (F.unix_micros(F.col("delivered_at").cast("timestamp")) - F.unix_micros(F.col("shipped_at").cast("timestamp"))) / 1e6
    return facts.select(
        "delivery_id", "order_id", "distributor_id", "shipped_at", "delivered_at", (seconds / 3600).alias("transit_hours"),
        "failed_attempts", F.col("last.status").alias("last_status"), F.col("last.at").alias("last_status_at"),
    )


def headline_kpis(events: DataFrame, feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Conversion rate, fulfilment SLA and return rate of each day; rates without a divisor are NULL."""
    returned = F.lower(F.trim("delivery_status")) == "returned"
    each = deliveries.groupBy("delivery_id").agg(
        F.max("sla_due_date").alias("due"), F.max("actual_delivery_date").alias("actual"),
        F.max("shipped_at").cast("date").alias("shipped"), F.coalesce(F.bool_or(returned), F.lit(False)).alias("returned"),
    )
    orders = feed.groupBy("order_id").agg(F.min("order_date").cast("date").alias("kpi_date"))
    counts = [
        events.groupBy(F.col("created_at").cast("date").alias("kpi_date")).agg(F.countDistinct("session_id").alias("sessions")),
        orders.groupBy("kpi_date").agg(F.count("order_id").alias("orders")),
        each.groupBy(F.col("due").alias("kpi_date")).agg(
            F.count("*").alias("deliveries_due"), F.count_if(F.col("actual") <= F.col("due")).alias("met")),
        each.groupBy(F.col("shipped").alias("kpi_date")).agg(
            F.count("*").alias("dispatched"), F.count_if("returned").alias("back")),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).where("kpi_date is not null")
    names = ["sessions", "orders", "deliveries_due", "met", "dispatched", "back"]
    total = days.groupBy("kpi_date").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return total.where("sessions + orders + deliveries_due + dispatched > 0").select(
        "kpi_date", "sessions", "orders", share("orders", "sessions").alias("conversion_rate"),
        "deliveries_due", share("met", "deliveries_due").alias("fulfilment_sla"),
        "dispatched", share("back", "dispatched").alias("return_rate"),
    )
