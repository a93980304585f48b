"""DuckDB SQL stating what the upkeep jobs return."""

ORDER_QUALITY_GATE_SQL = """
WITH c AS (
  SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS empty_table,
         count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
         count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
         count(*) FILTER (WHERE total_amount IS NULL) AS null_total_amount,
         count(*) - count(DISTINCT (order_id, product_id)) AS duplicate_order_product,
         count(*) FILTER (WHERE total_amount < 0) AS negative_total_amount
  FROM order_feed),
u AS (UNPIVOT c ON COLUMNS(*) INTO NAME check_name VALUE failed_rows)
SELECT check_name, failed_rows::BIGINT AS failed_rows, failed_rows = 0 AS passed,
       (SELECT bool_and(failed_rows = 0) FROM u) AS gate_passed
FROM u
"""

COLUMN_TESTS_SQL = """
SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, 'not_null' AS test,
       count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM shoppers
UNION ALL SELECT 'shoppers', 'email', 'not_null', count(*) FILTER (WHERE email IS NULL) FROM shoppers
UNION ALL SELECT 'products', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL SELECT 'products', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM products
UNION ALL SELECT 'products', 'category', 'not_null', count(*) FILTER (WHERE category IS NULL) FROM products
UNION ALL SELECT 'reviews', 'review_id', 'not_null', count(*) FILTER (WHERE review_id IS NULL) FROM reviews
UNION ALL SELECT 'reviews', 'rating', 'not_null', count(*) FILTER (WHERE rating IS NULL) FROM reviews
UNION ALL SELECT 'order_feed', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM order_feed
UNION ALL SELECT 'order_feed', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM order_feed
UNION ALL SELECT 'delivery_status', 'delivery_id', 'not_null', count(*) FILTER (WHERE delivery_id IS NULL)
  FROM delivery_status
UNION ALL SELECT 'delivery_status', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL)
  FROM delivery_status
UNION ALL SELECT 'support_interactions', 'interaction_id', 'not_null',
  count(*) FILTER (WHERE interaction_id IS NULL) FROM support_interactions
UNION ALL SELECT 'support_interactions', 'csr_id', 'not_null', count(*) FILTER (WHERE csr_id IS NULL)
  FROM support_interactions
UNION ALL SELECT 'app_events', 'event_id', 'not_null', count(*) FILTER (WHERE event_id IS NULL) FROM app_events
UNION ALL SELECT 'app_events', 'event_type', 'not_null', count(*) FILTER (WHERE event_type IS NULL) FROM app_events
UNION ALL SELECT 'shoppers', 'customer_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM shoppers WHERE customer_id IS NOT NULL GROUP BY customer_id)
UNION ALL SELECT 'products', 'product_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY product_id)
UNION ALL SELECT 'reviews', 'review_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id)
UNION ALL SELECT 'support_interactions', 'interaction_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM support_interactions WHERE interaction_id IS NOT NULL GROUP BY interaction_id)
UNION ALL SELECT 'app_events', 'event_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM app_events WHERE event_id IS NOT NULL GROUP BY event_id)
"""

COLUMN_TESTS_REPORT_SQL = f"""
SELECT table_name, column_name, test, failures::BIGINT AS failures, failures = 0 AS passed
FROM ({COLUMN_TESTS_SQL})
"""

DOMAIN_AND_REFERENCE_TESTS_SQL = """
WITH r AS (
  SELECT 'order_status_values' AS rule, count(*) FILTER (WHERE order_level_payment_status IS NOT NULL
         AND order_level_payment_status NOT IN ('Paid', 'Pending', 'Refunded')) AS failures FROM order_feed
  UNION ALL SELECT 'transaction_status_values', count(*) FILTER (WHERE transaction_payment_status IS NOT NULL
         AND transaction_payment_status NOT IN ('Completed', 'Pending', 'Refunded')) FROM order_feed
  UNION ALL SELECT 'order_customer_fk', count(*) FROM order_feed f WHERE customer_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = f.customer_id)
  UNION ALL SELECT 'order_product_fk', count(*) FROM order_feed f WHERE product_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id)
  UNION ALL SELECT 'delivery_order_fk', count(*) FROM delivery_status d WHERE order_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM order_feed f WHERE f.order_id = d.order_id)
  UNION ALL SELECT 'delivery_distributor_fk', count(*) FROM delivery_status d WHERE distributor_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM distributor_master m WHERE m.distributor_id = d.distributor_id)
  UNION ALL SELECT 'review_product_fk', count(*) FROM reviews r WHERE product_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
  UNION ALL SELECT 'review_customer_fk', count(*) FROM reviews r WHERE customer_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = r.customer_id))
SELECT rule, failures::BIGINT AS failures, failures = 0 AS passed FROM r
"""

REVIEW_QUARANTINE_SQL = """
SELECT r.review_id, r.product_id, r.rating, len(x) = 0 AS valid, x AS reasons FROM (
  SELECT r.*, list_filter([
      CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END,
      CASE WHEN comment IS NULL OR length(trim(comment, ' ')) < 4 THEN 'comment_too_short' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id) THEN 'unknown_product' END
    ], lambda v: v IS NOT NULL) AS x
  FROM reviews r) r
"""

SHOPPER_VALIDATION_SQL = """
SELECT customer_id, lower(e) AS normalized_email, len(x) = 0 AS valid, x AS reasons FROM (
  SELECT customer_id, trim(email, ' ') AS e, list_filter([
      CASE WHEN email IS NULL OR trim(email, ' ') = '' THEN 'missing_email' END,
      CASE WHEN trim(email, ' ') <> '' AND NOT regexp_full_match(trim(email, ' '), '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')
           THEN 'invalid_email' END,
      CASE WHEN first_name IS NULL OR trim(first_name, ' ') = '' OR last_name IS NULL OR trim(last_name, ' ') = ''
           THEN 'missing_name' END], lambda v: v IS NOT NULL) AS x
  FROM shoppers)
"""

SILVER_ORDER_LINES_SQL = """
SELECT order_id, customer_id, order_date, total_amount,
       upper(substr(trim(order_level_payment_status, ' '), 1, 1))
         || lower(substr(trim(order_level_payment_status, ' '), 2)) AS order_level_payment_status,
       product_id, product_name, category, price, quantity, payment_id, payment_method, transaction_payment_status
FROM (SELECT DISTINCT * FROM order_feed) f
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
  AND total_amount IS NOT NULL AND total_amount >= 0
  AND EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = f.customer_id)
  AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id)
"""

CART_EVENT_VALIDATION_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) *, lower(trim(event_type)) AS t FROM app_events
           WHERE starts_with(lower(trim(event_type)), 'cart_') OR starts_with(lower(trim(event_type)), 'wishlist_'))
SELECT event_id, event_type, len(x) = 0 AS valid, x AS reasons FROM (
  SELECT *, list_filter([
    CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
    CASE WHEN product_id IS NULL AND t <> 'cart_clear' THEN 'missing_product' END,
    CASE WHEN t NOT IN ('cart_add', 'cart_set', 'cart_remove', 'cart_clear', 'wishlist_move', 'cart_move',
                        'wishlist_remove') THEN 'unknown_type' END,
    CASE WHEN quantity IS NOT NULL AND ((t IN ('cart_add', 'cart_move') AND quantity NOT BETWEEN 1 AND 999)
                                     OR (t = 'cart_set' AND quantity NOT BETWEEN 0 AND 999))
         THEN 'quantity_out_of_range' END], lambda v: v IS NOT NULL) AS x
  FROM e)
"""

BRONZE_ORDER_LANDING_SQL = """
SELECT *, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month FROM order_feed
"""

STAGED_DISTRIBUTOR_MASTER_SQL = """
SELECT distributor_id, distributor_name, nullif(trim(parent_distributor_id, ' '), '') AS parent_distributor_id, zone,
       address_line1, address_line2, city, state, postal_code, country, effective_from, effective_to,
       coalesce(is_current, false) AS is_current
FROM distributor_master
"""

STAGED_STOCK_SNAPSHOTS_SQL = """
SELECT snapshot_id, stockist_id, nullif(trim(distributor_id, ' '), '') AS distributor_id, inventory_date, sku_id,
       sku_name, on_hand_qty, on_order_qty
FROM stock_snapshots
"""

ORDER_MONTHS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_feed),
a AS (SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS n FROM d GROUP BY 1),
s AS (SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS silver, sum(price * quantity) AS revenue
      FROM ({SILVER_ORDER_LINES_SQL}) GROUP BY 1)
SELECT a.order_month, coalesce(silver, 0) AS silver_lines, n - coalesce(silver, 0) AS quarantined_lines,
       coalesce(revenue, 0)::DECIMAL(38,2) AS revenue
FROM a LEFT JOIN s ON a.order_month = s.order_month
"""
