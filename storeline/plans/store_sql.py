"""DuckDB SQL stating what the store jobs return."""

from storeline.plans.sales_sql import FEED_PAYMENTS_SQL

ORDER_SEARCH_SQL = """
WITH o AS (
  SELECT order_id, max(customer_id) AS customer_id, min(order_date) AS order_date, max(total_amount) AS total_amount,
         bool_or(coalesce(lower(trim(order_level_payment_status)) = 'paid', false)) AS s_ok,
         bool_or(coalesce(lower(trim(payment_method)) = 'paypal', false)) AS m_ok,
         bool_or(coalesce(contains(lower(product_name), 'kettle'), false)) AS n_ok
  FROM order_feed GROUP BY order_id),
h AS (SELECT order_id, customer_id, order_date, total_amount FROM o
      WHERE s_ok AND m_ok AND order_date >= TIMESTAMP '2025-01-01 00:00:00'
        AND order_date < TIMESTAMP '2025-04-01 00:00:00' AND (order_id::VARCHAR = 'kettle' OR n_ok))
SELECT h.*, (SELECT count(*) FROM h) AS matches FROM h
"""

ORDER_LIST_PAGE_SQL = """
WITH o AS (SELECT order_id, min(order_date) AS order_date, max(total_amount) AS total_amount,
                  max(order_level_payment_status) AS status FROM order_feed GROUP BY order_id),
r AS (SELECT *, row_number() OVER (ORDER BY order_date DESC NULLS LAST, order_id DESC) AS position FROM o),
n AS (SELECT count(*) AS total_rows FROM o)
SELECT position, order_id, order_date, total_amount, status, total_rows,
       greatest(ceil(total_rows / 25), 1)::BIGINT AS total_pages
FROM r, n WHERE position BETWEEN (least(3, greatest(ceil(total_rows / 25), 1)) - 1) * 25 + 1
                               AND least(3, greatest(ceil(total_rows / 25), 1)) * 25
"""

PRODUCT_CATALOG_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id, product_name, price, quantity FROM order_feed),
u AS (SELECT product_id, sum(coalesce(quantity, 1)) AS units FROM l GROUP BY product_id),
r AS (SELECT product_id, avg(rating) AS avg_rating, count(*) AS n FROM reviews WHERE rating IS NOT NULL
      GROUP BY product_id)
SELECT p.product_id, p.name, p.category, p.price, coalesce(u.units, 0)::BIGINT AS units_sold, r.avg_rating,
       coalesce(r.n, 0) AS review_count, p.csr.carbon_footprint_kg, p.csr.supplier_certifications,
       p.csr.data_completeness
FROM products p LEFT JOIN u ON p.product_id = u.product_id LEFT JOIN r ON p.product_id = r.product_id
"""

PRODUCT_RECENT_ORDERS_SQL = """
WITH d AS (SELECT order_id, min(order_date) AS order_date FROM order_feed GROUP BY order_id),
p AS (SELECT DISTINCT product_id, order_id FROM order_feed WHERE product_id IS NOT NULL),
r AS (SELECT p.product_id, p.order_id, d.order_date,
             row_number() OVER (PARTITION BY p.product_id ORDER BY d.order_date DESC NULLS LAST, p.order_id DESC)
               AS rank
      FROM p JOIN d ON p.order_id = d.order_id)
SELECT product_id, order_id, order_date, rank::INTEGER AS rank FROM r WHERE rank <= 5
"""

PRODUCT_REVIEWS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, review_id DESC) AS rank
           FROM reviews)
SELECT r.product_id, r.review_id, r.rating, r.comment, r.created_at,
       CASE WHEN s.first_name IS NULL OR s.last_name IS NULL THEN 'Customer'
            ELSE s.first_name || ' ' || s.last_name END AS author,
       rank::INTEGER AS rank
FROM r LEFT JOIN shoppers s ON r.customer_id = s.customer_id WHERE rank <= 10
"""

BUNDLE_OPTIONS_SQL = """
SELECT category, trim(regexp_replace(lower(category), '[^a-z0-9]+', '-', 'g'), '-') AS slug,
       count(*) AS product_count,
       list({'product_id': product_id, 'name': name, 'price': price} ORDER BY product_id)[1:4] AS top_products
FROM products WHERE category IS NOT NULL GROUP BY category
"""

SHOPPER_SEARCH_SQL = """
SELECT customer_id, first_name, last_name, email, role FROM shoppers
WHERE role = 'customer' AND (contains(lower(email), 'ada') OR contains(lower(first_name), 'ada')
                             OR contains(lower(last_name), 'ada'))
"""

CSR_DISCLOSURE_ALERTS_SQL = """
WITH p AS (SELECT product_id, csr,
                  coalesce(CASE WHEN json_valid(csr.supplier_certifications)
                                 AND json_type(csr.supplier_certifications) = 'ARRAY'
                                THEN from_json(csr.supplier_certifications, '["VARCHAR"]') END, []::VARCHAR[])
                    AS certs
           FROM products)
SELECT product_id, csr.carbon_footprint_kg, certs AS certifications,
       CASE WHEN csr IS NULL THEN 'missing' ELSE csr.data_completeness END AS data_completeness,
       list_filter([
         CASE WHEN csr.carbon_footprint_kg IS NULL OR csr.carbon_footprint_kg = 0
              THEN 'Carbon footprint data pending supplier confirmation' END,
         CASE WHEN len(certs) = 0 THEN 'Supplier certifications not yet documented' END,
         CASE WHEN csr.data_completeness = 'missing'
              THEN 'CSR data marked as missing; please verify before promoting' END], lambda x: x IS NOT NULL)
         AS alerts
FROM p
"""

SHOPPER_EXPORT_CSV_SQL = """
WITH f AS (SELECT customer_id::VARCHAR AS a, first_name AS b, last_name AS c, email AS d, address AS e, role AS f,
                  strftime(signup_date, '%Y-%m-%d %H:%M:%S') AS g FROM shoppers),
q AS (SELECT list_transform([a, b, c, d, e, f, g], lambda v: CASE WHEN v IS NULL THEN ''
        WHEN contains(v, ',') OR contains(v, '"') OR contains(v, chr(10)) OR contains(v, chr(13))
        THEN '"' || replace(v, '"', '""') || '"' ELSE v END) AS parts FROM f)
SELECT 'Customer ID,First Name,Last Name,Email,Address,Role,Signed Up' AS line
UNION ALL SELECT array_to_string(parts, ',') FROM q
"""

PRODUCT_SEARCH_SQL = """
SELECT product_id, name, category, price, created_at FROM products
WHERE category = 'Electronics' AND price BETWEEN 10.00 AND 200.00
  AND (contains(lower(name), 'lamp') OR product_id::VARCHAR = 'lamp')
"""

_CATALOG_ORDERS = {
    "price_asc": "price ASC NULLS FIRST", "price_desc": "price DESC NULLS LAST", "newest": "created_at DESC",
    "popular": "units_sold DESC", "name": "name ASC",
}
CATALOG_PAGE_SQL = f"""
WITH c AS ({PRODUCT_CATALOG_SQL}),
p AS (SELECT c.product_id, c.name, c.price, p.created_at, c.units_sold FROM c JOIN products p USING (product_id)),
n AS (SELECT count(*) AS total_rows, greatest(ceil(count(*) / 25), 1)::BIGINT AS total_pages FROM products)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS sort, position, p.* EXCLUDE (position), n.* FROM "
    f"(SELECT *, row_number() OVER (ORDER BY {order}, product_id) AS position FROM p) p, n WHERE position BETWEEN 26 AND 50"
    for name, order in _CATALOG_ORDERS.items()
)

ORDER_EXPORT_SQL = f"""
WITH o AS (SELECT order_id, max(customer_id) AS customer_id, max(total_amount) AS total_amount,
                  min(order_date) AS order_date, max(order_level_payment_status) AS payment_status
           FROM order_feed GROUP BY order_id)
SELECT row_number() OVER (ORDER BY total_amount DESC NULLS LAST, o.order_id, payment_id) AS position, o.order_id,
       payment_id, s.email AS customer_email, total_amount, payment_status,
       transaction_payment_status AS transaction_status, o.order_date
FROM o JOIN ({FEED_PAYMENTS_SQL}) p ON o.order_id = p.order_id JOIN shoppers s ON o.customer_id = s.customer_id
WHERE o.customer_id = 1000007 AND lower(trim(payment_status)) = 'paid'
  AND lower(trim(transaction_payment_status)) = 'completed'
"""
