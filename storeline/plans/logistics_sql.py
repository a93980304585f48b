"""DuckDB SQL stating what the logistics jobs return."""

from storeline.plans.sales_sql import CURRENT_DELIVERIES_SQL, FACT_ORDER_ITEMS_SQL

STAGED_DELIVERY_STATUS_SQL = f"""
WITH cur AS ({CURRENT_DELIVERIES_SQL})
SELECT delivery_id, order_id, nullif(trim(distributor_id), '') AS distributor_id,
       nullif(trim(stockist_id), '') AS stockist_id, lower(trim(delivery_status)) AS delivery_status,
       status_timestamp, nullif(trim(delivery_agent_id), '') AS delivery_agent_id, sla_due_date,
       estimated_delivery_date, actual_delivery_date,
       upper(substr(trim(delivery_zone), 1, 1)) || lower(substr(trim(delivery_zone), 2)) AS delivery_zone, shipped_at
FROM cur
"""

DELIVERY_FEATURES_SQL = f"""
WITH cur AS ({CURRENT_DELIVERIES_SQL})
SELECT delivery_id, order_id, distributor_id, sla_due_date, actual_delivery_date,
       coalesce(actual_delivery_date <= sla_due_date, false) AS sla_met,
       CASE WHEN actual_delivery_date IS NULL THEN 0 WHEN sla_due_date IS NULL THEN NULL
            ELSE greatest(date_diff('day', sla_due_date, actual_delivery_date), 0) END::INTEGER AS delay_days,
       distributor_id IS NULL AS missing_distributor
FROM cur
"""

DELIVERY_SERVICE_METRICS_SQL = f"""
WITH f AS ({DELIVERY_FEATURES_SQL}), cur AS ({CURRENT_DELIVERIES_SQL})
SELECT coalesce(f.distributor_id, 'UNASSIGNED') AS distributor_id, cur.delivery_zone,
       coalesce(f.actual_delivery_date, f.sla_due_date) AS delivery_day,
       count(*) AS total_deliveries, count(*) FILTER (WHERE f.sla_met) AS sla_met_deliveries,
       (count(*) FILTER (WHERE f.sla_met))::DOUBLE / count(*) AS sla_adherence_rate,
       sum(f.delay_days)::BIGINT AS total_delay_days, avg(f.delay_days) AS avg_delay_days,
       avg(f.missing_distributor::INTEGER) AS unlinked_order_pct,
       (sum(f.delay_days) * 25.00)::DECIMAL(28,2) AS delay_penalty_amount
FROM f JOIN cur ON f.delivery_id = cur.delivery_id
WHERE f.sla_due_date IS NOT NULL
GROUP BY ALL
"""

_NAMES_SQL = """
SELECT distributor_id, distributor_name, zone AS region FROM (
  SELECT *, row_number() OVER (PARTITION BY distributor_id ORDER BY effective_from DESC,
         distributor_name DESC, zone DESC) AS rn FROM distributor_master) WHERE rn = 1
"""

LOGISTICS_SLA_SQL = f"""
WITH cur AS ({CURRENT_DELIVERIES_SQL}), names AS ({_NAMES_SQL}),
g AS (SELECT actual_delivery_date AS snapshot_date, distributor_id, stockist_id,
             avg(CASE WHEN lower(delivery_status) LIKE '%on\\_time%' ESCAPE '\\' THEN 1 ELSE 0 END) AS share
      FROM cur WHERE actual_delivery_date IS NOT NULL GROUP BY ALL),
inv AS (SELECT stockist_id, distributor_id, max(days_on_hand) AS doh FROM stock_snapshots GROUP BY ALL)
SELECT g.snapshot_date, g.distributor_id, names.distributor_name, g.stockist_id, names.region,
       g.share AS on_time_percentage, (1 - g.share) * 100 AS penalty_amount, g.share < 0.9 AS sla_breach_flag,
       CASE WHEN g.share < 0.9 THEN 'On-time delivery below SLA' ELSE '' END AS breach_reason,
       inv.doh AS inventory_days_on_hand
FROM g LEFT JOIN inv ON g.stockist_id = inv.stockist_id AND g.distributor_id = inv.distributor_id
LEFT JOIN names ON g.distributor_id = names.distributor_id
"""

LOGISTICS_SNAPSHOT_SQL = f"""
WITH cur AS ({CURRENT_DELIVERIES_SQL}), names AS ({_NAMES_SQL}),
g AS (SELECT actual_delivery_date AS snapshot_date, distributor_id, stockist_id,
             avg(CASE WHEN delivery_status LIKE '%on\\_time%' ESCAPE '\\' THEN 1 ELSE 0 END) AS share
      FROM cur WHERE actual_delivery_date IS NOT NULL AND distributor_id IS NOT NULL GROUP BY ALL),
inv AS (SELECT inventory_date, stockist_id, distributor_id, max(days_on_hand) AS doh FROM stock_snapshots
        GROUP BY ALL)
SELECT g.snapshot_date, g.distributor_id, names.distributor_name, g.stockist_id, names.region,
       g.share AS on_time_percentage, (1 - g.share) * 100 AS penalty_amount, g.share < 0.9 AS sla_breach_flag,
       CASE WHEN g.share < 0.9 THEN 'On-time delivery below SLA' ELSE '' END AS breach_reason,
       inv.doh AS inventory_days_on_hand
FROM g LEFT JOIN inv ON g.stockist_id = inv.stockist_id AND g.distributor_id = inv.distributor_id
                    AND inv.inventory_date = g.snapshot_date
LEFT JOIN names ON g.distributor_id = names.distributor_id
"""

SLA_BREACH_ORDERS_SQL = f"""
WITH fact AS ({FACT_ORDER_ITEMS_SQL}), f AS ({DELIVERY_FEATURES_SQL})
SELECT fact.order_id, f.delivery_id, fact.customer_id, fact.product_id, fact.category, f.sla_due_date,
       f.actual_delivery_date, f.delay_days
FROM fact JOIN f ON fact.order_id = f.order_id
WHERE NOT f.sla_met AND f.delay_days > 0 AND f.actual_delivery_date >= DATE '2026-01-01' - INTERVAL 3 DAY
"""

DISTRIBUTOR_HIERARCHY_SQL = """
WITH RECURSIVE latest AS (
  SELECT distributor_id, distributor_name, parent_distributor_id FROM (
    SELECT *, row_number() OVER (PARTITION BY distributor_id ORDER BY effective_from DESC,
           effective_to DESC NULLS FIRST) AS rn FROM distributor_master) WHERE rn = 1),
walk AS (
  SELECT distributor_id, distributor_id AS root_id, distributor_name::VARCHAR AS path, 0 AS depth
  FROM latest WHERE parent_distributor_id IS NULL
  UNION ALL
  SELECT c.distributor_id, w.root_id, w.path || ' > ' || c.distributor_name, w.depth + 1
  FROM latest c JOIN walk w ON c.parent_distributor_id = w.distributor_id)
SELECT l.distributor_id, l.distributor_name, l.parent_distributor_id, w.root_id AS root_distributor_id,
       w.path AS hierarchy_path, w.depth::INTEGER AS hierarchy_depth
FROM latest l LEFT JOIN walk w ON l.distributor_id = w.distributor_id
"""

DISTRIBUTOR_HISTORY_SQL = f"""
WITH tree AS ({DISTRIBUTOR_HIERARCHY_SQL}),
v AS (
  SELECT *, row_number() OVER w AS version_number, lead(effective_from) OVER w AS next_from,
         count(*) OVER (PARTITION BY distributor_id) AS n
  FROM distributor_master
  WINDOW w AS (PARTITION BY distributor_id ORDER BY effective_from, effective_to NULLS LAST))
SELECT v.distributor_id, v.distributor_name, v.parent_distributor_id, zone, address_line1, address_line2, city,
       state, postal_code, country, effective_from::TIMESTAMP AS valid_from,
       CASE WHEN effective_to IS NOT NULL THEN effective_to::TIMESTAMP
            WHEN next_from IS NOT NULL THEN next_from::TIMESTAMP - INTERVAL 1 SECOND
            ELSE TIMESTAMP '9999-12-31 23:59:59' END AS valid_to,
       version_number::INTEGER AS version_number,
       coalesce(is_current, version_number = n AND effective_to IS NULL) AS current_flag,
       tree.root_distributor_id, tree.hierarchy_path, tree.hierarchy_depth
FROM v LEFT JOIN tree ON v.distributor_id = tree.distributor_id
"""

SLA_BY_HIERARCHY_SQL = f"""
WITH h AS ({DISTRIBUTOR_HISTORY_SQL}), m AS ({DELIVERY_SERVICE_METRICS_SQL})
SELECT h.distributor_id, h.version_number, h.distributor_name, h.root_distributor_id, h.hierarchy_path,
       h.hierarchy_depth, m.delivery_zone, m.delivery_day, m.total_deliveries, m.sla_met_deliveries,
       m.sla_adherence_rate, m.total_delay_days, m.avg_delay_days, m.unlinked_order_pct, m.delay_penalty_amount
FROM h JOIN m ON h.distributor_id = m.distributor_id WHERE h.current_flag
"""

DELIVERY_LIST_FILTER_SQL = f"""
WITH cur AS ({CURRENT_DELIVERIES_SQL})
SELECT delivery_id, order_id, distributor_id, delivery_status, sla_due_date, delivery_zone FROM cur
WHERE delivery_zone IN ('North', 'East') AND distributor_id LIKE 'DIS00%' AND delivery_status = 'delivered_late'
  AND sla_due_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""

_PAGE = "snapshot_date, distributor_id, stockist_id, on_time_percentage, penalty_amount, inventory_days_on_hand"
_DEFAULT_ORDER = "snapshot_date DESC, distributor_id ASC NULLS LAST, stockist_id ASC"
LOGISTICS_SLA_PAGE_SQL = f"WITH m AS (SELECT * FROM ({LOGISTICS_SLA_SQL}) WHERE sla_breach_flag) " + " UNION ALL ".join(
    f"SELECT '{sort}' AS sort, position, {_PAGE} FROM "
    f"(SELECT *, row_number() OVER (ORDER BY {order}) AS position FROM m) WHERE position BETWEEN 26 AND 50"
    for sort, order in {
        "inventory_days_on_hand:desc": f"inventory_days_on_hand DESC NULLS FIRST, {_DEFAULT_ORDER}",
        "penalty_amount:asc": _DEFAULT_ORDER,
    }.items()
)

SHIPMENT_FACTS_SQL = """
WITH s AS (SELECT *, lower(trim(delivery_status)) AS status FROM delivery_status),
f AS (SELECT delivery_id, max(order_id) AS order_id, max(distributor_id) AS distributor_id, max(shipped_at) AS shipped_at,
             min(status_timestamp) FILTER (status LIKE 'delivered\\_%' ESCAPE '\\') AS delivered_at,
             count(DISTINCT status_timestamp) FILTER (status = 'failed_attempt') AS failed_attempts,
             max({'at': status_timestamp, 'status': status}) AS l
      FROM s GROUP BY delivery_id)
SELECT delivery_id, order_id, distributor_id, shipped_at, delivered_at,
       (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600e6 AS transit_hours, failed_attempts,
       l.status AS last_status, l.at AS last_status_at
FROM f
"""

HEADLINE_KPIS_SQL = """
WITH d AS (SELECT delivery_id, max(sla_due_date) AS due, max(actual_delivery_date) AS actual,
                  max(shipped_at)::DATE AS shipped, bool_or(lower(trim(delivery_status)) = 'returned') AS returned
           FROM delivery_status GROUP BY delivery_id),
o AS (SELECT min(order_date)::DATE AS day FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id),
a AS (SELECT created_at::DATE AS day, count(DISTINCT session_id) AS sessions FROM app_events GROUP BY 1),
b AS (SELECT day, count(*) AS orders FROM o GROUP BY 1),
c AS (SELECT due AS day, count(*) AS deliveries_due, count(*) FILTER (actual <= due) AS met FROM d GROUP BY 1),
e AS (SELECT shipped AS day, count(*) AS dispatched, count(*) FILTER (returned) AS back FROM d GROUP BY 1),
days AS (SELECT day FROM a UNION SELECT day FROM b UNION SELECT day FROM c UNION SELECT day FROM e)
SELECT day AS kpi_date, coalesce(sessions, 0) AS sessions, coalesce(orders, 0) AS orders,
       CASE WHEN sessions > 0 THEN coalesce(orders, 0) / sessions END AS conversion_rate,
       coalesce(deliveries_due, 0) AS deliveries_due, met / deliveries_due AS fulfilment_sla,
       coalesce(dispatched, 0) AS dispatched, back / dispatched AS return_rate
FROM days LEFT JOIN a USING (day) LEFT JOIN b USING (day) LEFT JOIN c USING (day) LEFT JOIN e USING (day)
WHERE day IS NOT NULL
"""
