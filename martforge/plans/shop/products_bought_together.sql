-- Product pairs of the same completed orders, with confidence and lift.
WITH baskets AS (
    SELECT DISTINCT o.id AS basket, i.product_id AS product
    FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
    WHERE o.status IN ('paid', 'shipped', 'delivered') AND o.created_at >= TIMESTAMP '2023-01-01'
), sold AS (SELECT product, count(*) AS n FROM baskets GROUP BY product),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.basket = b.basket AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, orders_together, orders_together / a.n AS confidence_a_b, orders_together / b.n AS confidence_b_a,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT basket) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON a.product = product_a JOIN sold b ON b.product = product_b
