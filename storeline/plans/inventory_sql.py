"""DuckDB SQL stating what the inventory jobs return."""

LATEST_INVENTORY_SQL = """
SELECT * EXCLUDE (rn), rn = 1 AS is_latest FROM (
  SELECT *, row_number() OVER (PARTITION BY stockist_id, sku_id ORDER BY inventory_date DESC,
         snapshot_ts DESC NULLS LAST, snapshot_id DESC, distributor_id DESC NULLS LAST, area_id DESC NULLS LAST,
         sku_name DESC NULLS LAST, on_hand_qty DESC NULLS LAST, on_order_qty DESC NULLS LAST,
         erp_quantity DESC NULLS LAST, warehouse_quantity DESC NULLS LAST, days_on_hand DESC NULLS LAST) AS rn
  FROM stock_snapshots)
"""

STOCK_ALERT_RUN_SQL = f"""
WITH cur AS (SELECT * FROM ({LATEST_INVENTORY_SQL}) WHERE is_latest AND area_id IS NOT NULL),
a AS (SELECT area_id,
             sum(coalesce(TRY_CAST(trim(erp_quantity) AS DOUBLE), 0)) AS erp,
             sum(coalesce(TRY_CAST(trim(warehouse_quantity) AS DOUBLE), 0)) AS wh,
             coalesce(max(snapshot_ts), TIMESTAMP '1970-01-01 00:00:00') AS last_snapshot
      FROM cur GROUP BY area_id),
f AS (SELECT *, wh < 0 AS neg,
             last_snapshot < TIMESTAMP '2025-12-31 21:00:00' - INTERVAL 180 MINUTE AS stale,
             abs(wh - erp) >= 10 AS mis FROM a)
SELECT area_id, erp AS erp_quantity, wh AS warehouse_quantity,
       CASE WHEN erp > 0 THEN greatest(wh, 0) / erp ELSE 0 END AS availability_rate, wh - erp AS discrepancy,
       neg AS is_negative_stock, stale AS is_stale_snapshot, mis AS is_significant_mismatch,
       CASE WHEN neg OR stale THEN 'critical' ELSE 'warning' END AS severity,
       concat_ws(', ', CASE WHEN neg THEN 'negative_stock' END, CASE WHEN stale THEN 'stale_snapshot' END,
                 CASE WHEN mis THEN 'erp_vs_warehouse_mismatch' END) AS alert_reason,
       last_snapshot, TIMESTAMP '2025-12-31 21:00:00' AS generated_at
FROM f WHERE neg OR stale OR mis
"""

STOCK_ALERT_DIGEST_SQL = f"""
WITH r AS ({STOCK_ALERT_RUN_SQL}),
c AS (SELECT string_agg(DISTINCT area_id, ', ' ORDER BY area_id) AS areas, count(*) AS n
      FROM r WHERE severity = 'critical')
SELECT areas, ':rotating_light: Critical stock anomalies detected in areas ' || areas
       || '. Please review the fact_stock_alerts table for details.' AS message
FROM c WHERE n > 0
"""

INVENTORY_RISK_SQL = """
WITH newest AS (
  SELECT * FROM stock_snapshots QUALIFY row_number() OVER (PARTITION BY stockist_id, sku_id
    ORDER BY inventory_date DESC, snapshot_ts DESC NULLS LAST, on_hand_qty DESC NULLS LAST) = 1
),
stock AS (
  SELECT product_id, sum(coalesce(on_hand_qty, 0)) AS on_hand
  FROM (SELECT *, try_cast(substr(sku_id, 5) AS BIGINT) AS product_id FROM newest)
  WHERE sku_id = 'SKU-' || CASE WHEN product_id > 99999 THEN product_id::VARCHAR ELSE lpad(product_id::VARCHAR, 5, '0') END
  GROUP BY product_id
),
demand AS (
  SELECT product_id, sum(coalesce(quantity, 1)) / 30 AS daily_demand
  FROM (SELECT DISTINCT order_id, order_date, product_id, product_name, price, quantity FROM order_feed
        WHERE order_date >= TIMESTAMP '2025-12-02' AND order_date < TIMESTAMP '2026-01-01' AND product_id IS NOT NULL)
  GROUP BY product_id
)
SELECT product_id, coalesce(on_hand, 0)::DECIMAL(38, 2) AS on_hand, coalesce(daily_demand, 0)::DOUBLE AS daily_demand,
       CASE WHEN daily_demand > 0 THEN coalesce(on_hand, 0)::DOUBLE / daily_demand END AS days_of_cover
FROM stock FULL JOIN demand USING (product_id)
"""
