"""DuckDB SQL stating what the loyalty jobs return."""

from storeline.plans.upkeep_sql import SILVER_ORDER_LINES_SQL

LATEST_REMINDER_PREFS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, product_id ORDER BY updated_at DESC,
         preferred_channel DESC NULLS LAST, frequency DESC NULLS LAST, reminder_window DESC NULLS LAST,
         timezone DESC NULLS LAST, frequency_per_month DESC NULLS LAST, quiet_hours_start DESC NULLS LAST,
         quiet_hours_end DESC NULLS LAST, bundle_preferences DESC NULLS LAST, last_notified DESC NULLS LAST,
         next_scheduled DESC NULLS LAST) AS rn
  FROM reminder_prefs) WHERE rn = 1
"""

REMINDER_SCHEDULE_SQL = f"""
WITH l AS ({LATEST_REMINDER_PREFS_SQL})
SELECT customer_id, preferred_channel AS reminder_channel, reminder_window, frequency_per_month, timezone,
       CASE WHEN frequency_per_month IS NULL
            THEN 'adaptive reminders in the ' || coalesce(nullif(reminder_window, ''), 'anytime')
            ELSE frequency_per_month || 'x per month in the ' || coalesce(nullif(reminder_window, ''), 'anytime')
       END AS reminder_schedule
FROM l WHERE product_id IS NULL
"""

LOYALTY_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT order_id, customer_id, order_date, product_id, category, price, quantity
           FROM order_feed
           WHERE customer_id IS NOT NULL AND order_date >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 45 DAY),
cat AS (SELECT customer_id, category FROM (
          SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC,
                 category) AS rn
          FROM p WHERE category IS NOT NULL GROUP BY customer_id, category) WHERE rn = 1),
s AS (SELECT customer_id, coalesce(sum(price * coalesce(quantity, 1)), 0)::DECIMAL(28,2) AS total_spent_30d,
             count(DISTINCT order_id) AS purchase_frequency_30d, max(order_date) AS last_purchase
      FROM p GROUP BY customer_id)
SELECT s.customer_id, total_spent_30d, purchase_frequency_30d, last_purchase, cat.category AS top_category,
       CASE WHEN total_spent_30d >= 500 THEN 'high_value' WHEN total_spent_30d >= 200 THEN 'growth'
            WHEN total_spent_30d >= 100 THEN 'emerging' ELSE 'nurture' END AS segment,
       CASE WHEN total_spent_30d >= 500 OR purchase_frequency_30d >= 6 THEN 'tier_1'
            WHEN total_spent_30d >= 250 OR purchase_frequency_30d >= 4 THEN 'tier_2'
            WHEN total_spent_30d >= 100 OR purchase_frequency_30d >= 2 THEN 'tier_3' ELSE 'welcome' END
         AS discount_tier
FROM s LEFT JOIN cat ON s.customer_id = cat.customer_id
"""

_AFFINITY_ORDER = ("affinity_score DESC NULLS LAST, product_id ASC NULLS LAST, add_on_name ASC NULLS LAST, "
                   "primary_category ASC NULLS LAST")

TOP_ADDONS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_AFFINITY_ORDER}) AS rn
           FROM product_affinity),
top AS (SELECT customer_id, to_json(list({{'product_id': product_id, 'add_on_name': add_on_name,
               'affinity_score': affinity_score, 'primary_category': primary_category}} ORDER BY rn))::VARCHAR AS j
        FROM r WHERE rn <= 3 GROUP BY customer_id),
firsts AS (SELECT customer_id,
             arg_min(product_id, rn) FILTER (WHERE product_id IS NOT NULL) AS primary_add_on_product_id,
             arg_min(add_on_name, rn) FILTER (WHERE add_on_name IS NOT NULL) AS primary_add_on_name,
             arg_min(affinity_score, rn) FILTER (WHERE affinity_score IS NOT NULL) AS affinity_score,
             arg_min(primary_category, rn) FILTER (WHERE primary_category IS NOT NULL) AS affinity_category
           FROM r GROUP BY customer_id)
SELECT firsts.*, top.j AS recommended_add_ons FROM firsts JOIN top ON firsts.customer_id = top.customer_id
"""

LOYALTY_DAILY_SQL = f"""
WITH s AS ({LOYALTY_SUMMARY_SQL}), r AS ({REMINDER_SCHEDULE_SQL}), a AS ({TOP_ADDONS_SQL})
SELECT s.*, coalesce(r.reminder_channel, 'email') AS reminder_channel, r.reminder_window, r.frequency_per_month,
       r.timezone, coalesce(r.reminder_schedule, 'adaptive reminders') AS reminder_schedule,
       a.primary_add_on_product_id, a.primary_add_on_name, a.affinity_score, a.affinity_category,
       coalesce(a.recommended_add_ons, '[]') AS recommended_add_ons,
       TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM s LEFT JOIN r ON s.customer_id = r.customer_id LEFT JOIN a ON s.customer_id = a.customer_id
ORDER BY segment, affinity_score DESC NULLS LAST, total_spent_30d DESC, s.customer_id LIMIT 500
"""

RECOMMENDATIONS_BY_SEGMENT_SQL = f"""
WITH d AS ({LOYALTY_DAILY_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY affinity_score DESC NULLS LAST, total_spent_30d DESC, customer_id)
             AS rank FROM d WHERE segment = 'growth')
SELECT rank::INTEGER AS rank, customer_id, segment, total_spent_30d, affinity_score, primary_add_on_product_id,
       coalesce(list_transform(from_json(TRY_CAST(recommended_add_ons AS JSON), '["JSON"]'),
                lambda x: (x->>'product_id')::BIGINT), []::BIGINT[]) AS add_on_ids
FROM r WHERE rank <= 200
"""

PURCHASE_SCORES_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, order_id, product_id, product_name, quantity, order_date FROM order_feed),
l AS (SELECT * FROM ({LATEST_REMINDER_PREFS_SQL}) WHERE product_id IS NOT NULL),
j AS (SELECT p.*, coalesce(a.segment, 'generalist') AS seg, coalesce(a.affinity_score, 0.5) AS aff,
             l.frequency, l.preferred_channel
      FROM p LEFT JOIN product_affinity a ON p.customer_id = a.customer_id AND p.product_id = a.product_id
      LEFT JOIN l ON p.customer_id = l.customer_id AND p.product_id = l.product_id),
s AS (SELECT *, 0.7 * aff + 0.2 * quantity + 0.1 * (CASE WHEN order_date IS NOT NULL THEN 1 ELSE 0 END) AS score
      FROM j)
SELECT md5(coalesce(customer_id::VARCHAR, '') || '-' || coalesce(product_id::VARCHAR, '') || '-'
           || coalesce(order_id::VARCHAR, '')) AS recommendation_id,
       customer_id, order_id, product_id, product_name, seg AS loyalty_segment, score AS recommendation_score,
       CASE WHEN score > 1.5 THEN 'prioritised' ELSE 'pending' END AS recommendation_status,
       coalesce(frequency, 'weekly') AS reminder_frequency, coalesce(preferred_channel, 'email') AS preferred_channel,
       CASE WHEN score >= 0 AND score <= 1 THEN 'bronze' WHEN score > 1 AND score <= 1.5 THEN 'silver'
            WHEN score > 1.5 AND score <= 3 THEN 'gold' END AS discount_tier,
       CASE WHEN score >= 0 AND score <= 1 THEN 'show_loyalty_badge' WHEN score > 1 AND score <= 1.5
            THEN 'send_reminder' WHEN score > 1.5 AND score <= 3 THEN 'offer_discount' END AS next_best_action,
       order_date
FROM s
"""

LOYALTY_LINE_ROLLUP_SQL = """
SELECT md5(coalesce(customer_id::VARCHAR, '') || '-' || coalesce(product_id::VARCHAR, '') || '-'
           || coalesce(order_id::VARCHAR, '')) AS recommendation_id,
       customer_id, order_id, product_id, sum(quantity)::BIGINT AS quantity,
       max(order_date) AS recommendation_created_at, 'generalist' AS loyalty_segment,
       'pending' AS recommendation_status, 0.75 AS recommendation_score, 'weekly' AS reminder_frequency,
       'email' AS preferred_channel, 'silver' AS discount_tier, 'send_reminder' AS next_best_action
FROM order_feed GROUP BY order_id, customer_id, product_id
"""

REMINDER_ADHERENCE_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_REMINDER_PREFS_SQL}) WHERE product_id IS NULL),
j AS (SELECT s.customer_id, l.customer_id AS pref_customer, l.frequency, l.preferred_channel, l.last_notified,
             l.next_scheduled,
             CASE l.frequency WHEN 'daily' THEN 1 WHEN 'weekly' THEN 7 WHEN 'monthly' THEN 30
                              WHEN 'quarterly' THEN 90 ELSE 7 END AS cadence
      FROM shoppers s LEFT JOIN l ON s.customer_id = l.customer_id)
SELECT customer_id,
       CASE WHEN frequency IN ('daily', 'weekly', 'monthly', 'quarterly') THEN frequency ELSE 'weekly' END
         AS frequency,
       cadence::INTEGER AS cadence_days,
       CASE WHEN preferred_channel IN ('email', 'sms', 'push') THEN preferred_channel ELSE 'email' END AS channel,
       TIMESTAMP '2026-01-01 00:00:00' + cadence * INTERVAL 1 DAY AS next_send,
       CASE WHEN pref_customer IS NULL OR last_notified IS NULL OR next_scheduled IS NULL THEN 'pending'
            WHEN trunc((epoch_us(next_scheduled) - epoch_us(last_notified)) / 86400000000.0) >= cadence
            THEN 'overdue' ELSE 'on-track' END AS adherence
FROM j
"""

PREFERENCE_HISTORY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, product_id, updated_at ORDER BY
         preferred_channel DESC NULLS LAST, frequency DESC NULLS LAST, reminder_window DESC NULLS LAST,
         timezone DESC NULLS LAST, frequency_per_month DESC NULLS LAST, quiet_hours_start DESC NULLS LAST,
         quiet_hours_end DESC NULLS LAST, bundle_preferences DESC NULLS LAST, last_notified DESC NULLS LAST,
         next_scheduled DESC NULLS LAST) AS rn
  FROM reminder_prefs),
v AS (SELECT customer_id, product_id, updated_at, {'a': lower(trim(preferred_channel)), 'b': lower(trim(frequency)),
             'c': timezone, 'd': quiet_hours_start, 'e': quiet_hours_end} AS v FROM r WHERE rn = 1),
b AS (SELECT *, lag(updated_at) OVER k IS NULL OR v IS DISTINCT FROM lag(v) OVER k AS opens FROM v
      WINDOW k AS (PARTITION BY customer_id, product_id ORDER BY updated_at))
SELECT customer_id, product_id, (row_number() OVER k)::INTEGER AS version_number, v.a AS preferred_channel,
       v.b AS frequency, v.c AS timezone, v.d AS quiet_hours_start, v.e AS quiet_hours_end, updated_at AS valid_from,
       coalesce(lead(updated_at) OVER k, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
       lead(updated_at) OVER k IS NULL AS current_flag
FROM b WHERE opens WINDOW k AS (PARTITION BY customer_id, product_id ORDER BY updated_at)
"""

CUSTOMER_PROFILE_SQL = f"""
WITH purchases AS (
  SELECT DISTINCT customer_id, order_id, order_date, product_id, product_name, price, quantity FROM ({SILVER_ORDER_LINES_SQL})
),
bought AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, sum(price * coalesce(quantity, 1)) AS lifetime_value,
         min(order_date) AS first_order_at, max(order_date) AS last_order_at
  FROM purchases GROUP BY customer_id
),
contact AS (
  SELECT customer_id, lower(trim(preferred_channel, ' ')) AS preferred_channel, lower(trim(frequency, ' ')) AS frequency
  FROM ({LATEST_REMINDER_PREFS_SQL}) WHERE product_id IS NULL
),
cases AS (
  SELECT customer_id, count(*) AS support_cases, avg(resolution_minutes) AS avg_resolution_minutes
  FROM (SELECT DISTINCT ON (interaction_id) * FROM support_interactions) GROUP BY customer_id
)
SELECT s.customer_id, first_name, last_name, lower(trim(email, ' ')) AS email, coalesce(orders, 0) AS orders,
       coalesce(lifetime_value, 0)::DECIMAL(38, 2) AS lifetime_value, first_order_at, last_order_at,
       coalesce(segment, 'nurture') AS segment, coalesce(discount_tier, 'welcome') AS discount_tier, preferred_channel,
       frequency, coalesce(support_cases, 0) AS support_cases, avg_resolution_minutes
FROM shoppers s LEFT JOIN bought USING (customer_id) LEFT JOIN ({LOYALTY_SUMMARY_SQL}) USING (customer_id)
LEFT JOIN contact USING (customer_id) LEFT JOIN cases USING (customer_id)
"""
