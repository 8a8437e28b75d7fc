-- Orders with a positive total; status and country upper-cased, payment method lower-cased.
SELECT id AS order_id, user_id AS customer_id, created_at AS order_date, total_amount AS order_amount,
       upper(status) AS order_status, upper(country) AS country_code,
       lower(payment_method) AS payment_method,
       TIMESTAMP '2025-01-01 02:00:00' AS _loaded_at
FROM shop_orders
WHERE total_amount > 0
