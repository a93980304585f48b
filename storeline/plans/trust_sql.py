"""DuckDB SQL stating what the trust jobs return."""

from storeline.plans.sales_sql import CURRENT_DELIVERIES_SQL

SUPPORT_WITH_BADGE_SQL = """
SELECT s.interaction_id, s.order_id, s.csr_id, s.interaction_ts, s.channel, s.resolution_minutes,
       s.resolution_status, b.badge_type, CASE WHEN b.csr_id IS NOT NULL THEN 1 ELSE 0 END AS badge_active_flag,
       CASE WHEN lower(s.resolution_status) = 'resolved' THEN 1 ELSE 0 END AS resolved_flag
FROM support_interactions s LEFT JOIN csr_badges b
  ON s.csr_id = b.csr_id AND b.awarded_at <= s.interaction_ts
 AND s.interaction_ts < coalesce(b.expires_at, TIMESTAMP '2999-12-31 00:00:00')
"""

TRUST_DAILY_SIGNALS_SQL = f"""
WITH cur AS ({CURRENT_DELIVERIES_SQL}),
o AS (SELECT order_id, min(order_date) AS order_date FROM order_feed GROUP BY order_id),
j AS (SELECT o.order_id, cur.delivery_id,
             CASE WHEN cur.actual_delivery_date <= cur.sla_due_date THEN 1 ELSE 0 END AS on_time,
             coalesce(cur.actual_delivery_date, CAST(o.order_date AS DATE)) AS metric_date
      FROM o LEFT JOIN cur ON o.order_id = cur.order_id),
os AS (SELECT metric_date, count(DISTINCT order_id) AS orders_count, count(delivery_id) AS deliveries_count,
              avg(CASE WHEN delivery_id IS NOT NULL THEN on_time END) AS on_time_delivery_rate
       FROM j WHERE metric_date IS NOT NULL GROUP BY metric_date),
sb AS ({SUPPORT_WITH_BADGE_SQL}),
ss AS (SELECT CAST(interaction_ts AS DATE) AS metric_date, avg(badge_active_flag) AS csr_badge_coverage,
              avg(resolution_minutes) AS avg_resolution_minutes, avg(resolved_flag) AS resolution_success_rate
       FROM sb GROUP BY 1)
SELECT coalesce(os.metric_date, ss.metric_date) AS metric_date, coalesce(orders_count, 0) AS orders_count,
       coalesce(deliveries_count, 0) AS deliveries_count, on_time_delivery_rate, csr_badge_coverage,
       avg_resolution_minutes, resolution_success_rate
FROM os FULL OUTER JOIN ss ON os.metric_date = ss.metric_date
"""

_TRUST_ROLLUP_BODY = """
f AS (
  SELECT *,
    100 * (0.5 * least(greatest(coalesce(on_time_delivery_rate, 0), 0), 1)
         + 0.3 * least(greatest(coalesce(csr_badge_coverage, 0), 0), 1)
         + 0.2 * CASE WHEN avg_resolution_minutes IS NULL THEN 1
                      ELSE least(greatest(1 - avg_resolution_minutes / 30.0, 0), 1) END) AS raw
  FROM d),
g AS (SELECT *, round_even(raw * 100, 0) AS score_h FROM f)
SELECT metric_date, orders_count, deliveries_count,
  coalesce(on_time_delivery_rate, 0) AS on_time_delivery_rate,
  avg(coalesce(on_time_delivery_rate, 0)) OVER (ORDER BY metric_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    AS on_time_rate_rolling_7d,
  avg(coalesce(on_time_delivery_rate, 0)) OVER w30 AS on_time_rate_rolling_30d,
  on_time_delivery_rate < 0.95 AS on_time_below_threshold,
  coalesce(csr_badge_coverage, 0) AS csr_badge_coverage, avg(coalesce(csr_badge_coverage, 0)) OVER w30 AS csr_badge_coverage_rolling_30d,
  csr_badge_coverage < 0.75 AS csr_badge_below_threshold,
  coalesce(avg_resolution_minutes, 0) AS avg_resolution_minutes, avg(coalesce(avg_resolution_minutes, 0)) OVER w30 AS avg_resolution_minutes_rolling_30d,
  avg_resolution_minutes > 30 AS resolution_above_threshold,
  coalesce(resolution_success_rate, 0) AS resolution_success_rate, avg(coalesce(resolution_success_rate, 0)) OVER w30
    AS resolution_success_rate_rolling_30d,
  score_h / 100.0 AS overall_trust_score,
  round_even(avg(score_h) OVER w30, 0) / 100.0 AS trust_score_rolling_30d,
  CASE WHEN score_h / 100.0 >= 90 THEN 'healthy' WHEN score_h / 100.0 >= 75 THEN 'monitor' ELSE 'critical' END
    AS trust_health_status,
  coalesce(on_time_delivery_rate < 0.95, false) OR coalesce(csr_badge_coverage < 0.75, false)
    OR coalesce(avg_resolution_minutes > 30, false) AS breach_flag,
  on_time_delivery_rate IS NOT NULL AS delivery_data_available,
  csr_badge_coverage IS NOT NULL AS csr_data_available,
  avg_resolution_minutes IS NOT NULL AS support_data_available
FROM g
WINDOW w30 AS (ORDER BY metric_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

TRUST_REFRESH_SQL = f"WITH d AS ({TRUST_DAILY_SIGNALS_SQL}), {_TRUST_ROLLUP_BODY}"

TRUST_BADGES_SQL = f"""
WITH r AS ({TRUST_REFRESH_SQL})
SELECT metric_date, overall_trust_score, trust_score_rolling_30d, breach_flag,
       CASE WHEN breach_flag OR overall_trust_score < 80 THEN 'Watchlist'
            WHEN trust_score_rolling_30d >= 95 THEN 'Platinum'
            WHEN trust_score_rolling_30d >= 90 THEN 'Gold' ELSE 'Silver' END AS badge
FROM r
"""

LATEST_TRUST_METRICS_SQL = f"""
WITH r AS ({TRUST_REFRESH_SQL})
SELECT metric_date, overall_trust_score, trust_score_rolling_30d, trust_health_status, breach_flag
FROM r ORDER BY metric_date DESC LIMIT 30
"""

CUSTOMER_TRUST_SCORES_SQL = f"""
WITH cur AS ({CURRENT_DELIVERIES_SQL}),
owner AS (SELECT order_id, max(customer_id) AS customer_id FROM order_feed WHERE customer_id IS NOT NULL
          GROUP BY order_id),
daily AS (SELECT owner.customer_id, cur.actual_delivery_date AS score_date,
                 avg(CASE WHEN cur.actual_delivery_date <= cur.sla_due_date THEN 1 ELSE 0 END) AS delivery_score
          FROM cur JOIN owner ON cur.order_id = owner.order_id
          WHERE cur.actual_delivery_date IS NOT NULL GROUP BY ALL),
means AS (SELECT customer_id, avg(resolution_minutes) AS m FROM support_interactions
          WHERE customer_id IS NOT NULL GROUP BY customer_id),
worst AS (SELECT max(m) AS w FROM means),
sup AS (SELECT customer_id, 1 - m / CASE WHEN w = 0 THEN 1 ELSE w END AS support_score FROM means, worst),
sb AS (SELECT s.customer_id, b.badge_type FROM support_interactions s JOIN csr_badges b
         ON s.csr_id = b.csr_id AND b.awarded_at <= s.interaction_ts
        AND s.interaction_ts < coalesce(b.expires_at, TIMESTAMP '2999-12-31 00:00:00')
       WHERE s.customer_id IS NOT NULL),
badge AS (SELECT customer_id, CASE max(CASE badge_type WHEN 'Platinum' THEN 4 WHEN 'Gold' THEN 3
                     WHEN 'Silver' THEN 2 WHEN 'Bronze' THEN 1 END)
                 WHEN 4 THEN 'Platinum' WHEN 3 THEN 'Gold' WHEN 2 THEN 'Silver' WHEN 1 THEN 'Bronze' END AS csr_badge
          FROM sb GROUP BY customer_id),
x AS (SELECT daily.*, coalesce(sup.support_score, 0.5) AS support_score, badge.csr_badge
      FROM daily LEFT JOIN sup USING (customer_id) LEFT JOIN badge USING (customer_id))
SELECT customer_id, score_date, delivery_score, support_score, csr_badge,
       (avg(delivery_score) OVER w + avg(support_score) OVER w) / 2 AS composite_trust_score,
       (delivery_score + support_score) / 2 < 0.4 AS breach_flag,
       CASE WHEN (delivery_score + support_score) / 2 < 0.4 THEN 'Low composite trust score' ELSE '' END
         AS breach_reason,
       CASE WHEN (delivery_score + support_score) / 2 < 0.4 THEN 'Offer goodwill voucher'
            ELSE 'Maintain standard follow-up' END AS goodwill_actions
FROM x
WINDOW w AS (PARTITION BY customer_id ORDER BY score_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

CUSTOMER_TRUST_MART_SQL = f"""
WITH cur AS ({CURRENT_DELIVERIES_SQL}),
daily AS (SELECT f.customer_id, cur.actual_delivery_date AS score_date,
                 avg(CASE WHEN lower(cur.delivery_status) LIKE '%on\\_time%' ESCAPE '\\' THEN 1 ELSE 0 END)
                   AS delivery_score
          FROM cur JOIN order_feed f ON cur.order_id = f.order_id
          WHERE cur.actual_delivery_date IS NOT NULL GROUP BY ALL),
means AS (SELECT customer_id, avg(resolution_minutes) AS m FROM support_interactions
          WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT daily.*, means.m FROM daily LEFT JOIN means ON daily.customer_id = means.customer_id),
mx AS (SELECT max(m) AS mm FROM j)
SELECT customer_id, score_date, delivery_score,
       CASE WHEN m IS NULL OR mm IS NULL OR mm = 0 THEN 0.5 ELSE 1 - m / mm END AS support_score,
       delivery_score < 0.9 AS breach_flag,
       CASE WHEN delivery_score < 0.9 THEN 'Delivery SLA breached' ELSE '' END AS breach_reason,
       CASE WHEN delivery_score < 0.9 THEN 'Offer expedited shipping credit' ELSE 'Maintain regular cadence' END
         AS goodwill_actions
FROM j, mx
"""
