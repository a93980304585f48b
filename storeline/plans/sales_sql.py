"""DuckDB SQL stating what the sales jobs return, over the raw tables registered as views.

Used by the tests as an independent statement of each result.
"""

FEED_PRODUCTS_SQL = """
SELECT product_id, product_name, category, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date NULLS LAST, order_id NULLS LAST,
         product_name NULLS LAST, category NULLS LAST, price NULLS LAST) AS rn
  FROM order_feed WHERE product_id IS NOT NULL) WHERE rn = 1
"""

FEED_PAYMENTS_SQL = """
SELECT payment_id, order_id, payment_method, transaction_payment_status FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY order_date NULLS LAST, order_id NULLS LAST,
         payment_method NULLS LAST, transaction_payment_status NULLS LAST) AS rn
  FROM order_feed WHERE payment_id IS NOT NULL) WHERE rn = 1
"""

FACT_ORDER_ITEMS_SQL = f"""
WITH fp AS ({FEED_PRODUCTS_SQL}), pay AS ({FEED_PAYMENTS_SQL})
SELECT f.order_id, f.customer_id, s.first_name, s.last_name, s.email, f.product_id, fp.product_name, fp.category,
       f.total_amount, f.order_level_payment_status AS order_status, pay.payment_method,
       pay.transaction_payment_status AS payment_status, f.order_date
FROM order_feed f
LEFT JOIN fp ON f.product_id = fp.product_id
LEFT JOIN pay ON f.order_id = pay.order_id
LEFT JOIN shoppers s ON f.customer_id = s.customer_id
"""

# Ties on (status_timestamp, delivery_status) that differ elsewhere resolve by the remaining columns,
# greatest first, in table order.
_DELIVERY_TIEBREAK = ", ".join(
    f"{c} DESC NULLS LAST" for c in [
        "order_id", "distributor_id", "stockist_id", "delivery_agent_id", "sla_due_date",
        "estimated_delivery_date", "actual_delivery_date", "delivery_zone", "shipped_at",
    ]
)
_DELIVERY_TIEBREAK_BY_ORDER = "delivery_id DESC, " + _DELIVERY_TIEBREAK.replace("order_id DESC NULLS LAST, ", "")

CURRENT_DELIVERIES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY status_timestamp DESC, delivery_status DESC,
         {_DELIVERY_TIEBREAK}) AS rn
  FROM delivery_status) WHERE rn = 1
"""

CURRENT_DELIVERY_PER_ORDER_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_timestamp DESC, delivery_status DESC,
         {_DELIVERY_TIEBREAK_BY_ORDER}) AS rn
  FROM delivery_status) WHERE rn = 1
"""

ORDER_METRICS_SQL = f"""
WITH fact AS ({FACT_ORDER_ITEMS_SQL})
SELECT category, count(DISTINCT order_id) AS orders, sum(total_amount) AS total_revenue FROM fact GROUP BY category
"""

CATEGORY_DELIVERY_METRICS_SQL = f"""
WITH fact AS ({FACT_ORDER_ITEMS_SQL}), cur AS ({CURRENT_DELIVERIES_SQL}),
j AS (
  SELECT fact.category,
         CASE WHEN cur.delivery_id IS NULL THEN 0
              WHEN cur.actual_delivery_date IS NOT NULL AND cur.sla_due_date IS NOT NULL
                   AND cur.actual_delivery_date <= cur.sla_due_date THEN 1 ELSE 0 END AS met,
         CASE WHEN cur.delivery_id IS NULL THEN 0
              WHEN cur.actual_delivery_date IS NULL THEN 0
              WHEN cur.sla_due_date IS NULL THEN NULL
              ELSE greatest(date_diff('day', cur.sla_due_date, cur.actual_delivery_date), 0) END AS delay,
         CASE WHEN cur.delivery_id IS NULL OR cur.distributor_id IS NULL THEN 1 ELSE 0 END AS unlinked
  FROM fact LEFT JOIN cur ON fact.order_id = cur.order_id)
SELECT category, avg(met) AS sla_adherence_rate, avg(delay) AS avg_delay_days,
       coalesce(sum(delay), 0)::BIGINT AS total_delay_days, avg(unlinked) AS unlinked_order_pct,
       (coalesce(sum(delay), 0) * 25.00)::DECIMAL(28,2) AS delay_penalty_amount
FROM j GROUP BY category
"""

ORDER_REFRESH_SQL = f"""
WITH m AS ({ORDER_METRICS_SQL}), d AS ({CATEGORY_DELIVERY_METRICS_SQL})
SELECT m.category, m.orders, m.total_revenue,
       CASE WHEN m.orders > 0 THEN m.total_revenue::DOUBLE / m.orders END AS average_order_value,
       d.sla_adherence_rate, d.avg_delay_days, d.total_delay_days, d.unlinked_order_pct, d.delay_penalty_amount
FROM m LEFT JOIN d ON m.category IS NOT DISTINCT FROM d.category
"""

RISKIEST_CATEGORIES_SQL = f"""
WITH d AS ({CATEGORY_DELIVERY_METRICS_SQL})
SELECT rank::INTEGER AS rank, category, unlinked_order_pct, delay_penalty_amount FROM (
  SELECT *, row_number() OVER (ORDER BY unlinked_order_pct DESC, delay_penalty_amount DESC, category ASC NULLS LAST)
         AS rank FROM d) WHERE rank <= 10
"""

DAILY_REVENUE_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM order_feed),
cur AS ({CURRENT_DELIVERY_PER_ORDER_SQL})
SELECT CAST(l.order_date AS DATE) AS sale_date, l.payment_method AS channel,
       upper(substr(trim(cur.delivery_zone), 1, 1)) || lower(substr(trim(cur.delivery_zone), 2)) AS region,
       sum(l.price * l.quantity)::DECIMAL(38,2) AS revenue, count(*) AS lines
FROM lines l LEFT JOIN cur ON l.order_id = cur.order_id
WHERE l.order_date IS NOT NULL AND l.price IS NOT NULL AND l.quantity IS NOT NULL
GROUP BY ALL
"""

INVOICE_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id, product_name, price, quantity FROM order_feed),
sub AS (SELECT order_id, count(*) AS line_count,
               sum(coalesce(price, 0) * coalesce(quantity, 1))::DECIMAL(38,2) AS subtotal
        FROM lines GROUP BY order_id),
st AS (SELECT order_id, max(total_amount) AS stored_total FROM order_feed GROUP BY order_id)
SELECT sub.order_id, line_count, subtotal, round(subtotal * 0.08, 2)::DECIMAL(38,2) AS tax, stored_total,
       CASE WHEN stored_total IS NULL OR stored_total = 0 THEN (subtotal + round(subtotal * 0.08, 2))::DECIMAL(38,2)
            ELSE stored_total::DECIMAL(38,2) END AS total
FROM sub JOIN st ON sub.order_id = st.order_id
"""

ORDER_DOCUMENTS_SQL = f"""
WITH h AS (SELECT order_id, min(order_date) AS order_date, max(total_amount) AS total_amount,
                  max(order_level_payment_status) AS status, max(customer_id) AS customer_id
           FROM order_feed GROUP BY order_id),
pay AS (SELECT order_id, arg_max({{'payment_id': payment_id, 'payment_method': payment_method,
                                   'transaction_status': transaction_payment_status}}, payment_id) AS payment
        FROM ({FEED_PAYMENTS_SQL}) GROUP BY order_id),
it AS (SELECT order_id, list({{'product_id': product_id, 'product_name': product_name, 'price': price,
                               'quantity': quantity}}
                             ORDER BY product_id NULLS FIRST, product_name NULLS FIRST, price NULLS FIRST,
                                      quantity NULLS FIRST) AS items
       FROM (SELECT DISTINCT order_id, product_id, product_name, price, quantity FROM order_feed) GROUP BY order_id)
SELECT h.order_id, h.order_date, h.total_amount, h.status,
       {{'customer_id': s.customer_id, 'first_name': s.first_name, 'last_name': s.last_name, 'email': s.email}}
         AS customer,
       pay.payment, it.items
FROM h JOIN shoppers s ON h.customer_id = s.customer_id
JOIN it ON h.order_id = it.order_id
LEFT JOIN pay ON h.order_id = pay.order_id
"""

ORDER_ATTRIBUTION_SQL = """
WITH orders AS (
  SELECT order_id, max(customer_id) AS customer_id, min(order_date) AS order_date, max(total_amount) AS total_amount
  FROM order_feed GROUP BY order_id
)
SELECT o.order_id, any_value(o.customer_id) AS customer_id, any_value(o.order_date) AS order_date,
       any_value(o.total_amount) AS total_amount, max(e.created_at) AS visited_at,
       arg_max(struct_pack(s := e.session_id), (e.created_at, e.event_id)).s AS session_id,
       arg_max(CASE WHEN e.event_id IS NOT NULL THEN coalesce(nullif(lower(trim(e.source, ' ')), ''), 'frontend') END,
               (e.created_at, e.event_id)) AS channel
FROM orders o LEFT JOIN app_events e ON e.customer_id = o.customer_id AND e.created_at <= o.order_date
GROUP BY o.order_id
"""

NET_REVENUE_SQL = f"""
WITH visits AS ({ORDER_ATTRIBUTION_SQL}),
status AS (
  SELECT order_id, coalesce(bool_or(lower(trim(order_level_payment_status, ' ')) = 'refunded'
                                    OR lower(trim(transaction_payment_status, ' ')) = 'refunded'), false) AS refunded
  FROM order_feed GROUP BY order_id
),
lines AS (
  SELECT DISTINCT order_id, product_id, product_name, price, quantity FROM order_feed
  WHERE price IS NOT NULL AND quantity IS NOT NULL
),
sums AS (
  SELECT order_date::DATE AS sale_date, channel, sum(coalesce(p.price, l.price) * quantity) AS gross,
         sum((coalesce(p.price, l.price) - l.price) * quantity) AS discounts,
         coalesce(sum(l.price * quantity) FILTER (WHERE refunded), 0) AS refunds
  FROM lines l JOIN visits USING (order_id) JOIN status USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
  GROUP BY ALL
),
taxed AS (
  SELECT *, round((gross - discounts - refunds)::DECIMAL(30, 2) * 0.08::DECIMAL(2, 2), 2) AS taxes FROM sums
)
SELECT sale_date, channel, gross::DECIMAL(38, 2) AS gross_revenue, discounts::DECIMAL(38, 2) AS discounts,
       refunds::DECIMAL(38, 2) AS refunds, taxes::DECIMAL(38, 2) AS taxes,
       (gross - discounts - refunds - taxes)::DECIMAL(38, 2) AS net_revenue
FROM taxed
"""

BUNDLE_AFFINITY_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_feed WHERE product_id IS NOT NULL),
baskets AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS add_on_product_id, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT p.product_id, add_on_product_id, orders_together, orders_together / a.n AS affinity_score,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN baskets a ON a.product_id = p.product_id JOIN baskets b ON b.product_id = add_on_product_id
"""
