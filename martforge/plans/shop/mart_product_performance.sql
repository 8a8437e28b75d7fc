-- Revenue rank, share, cumulative share, ABC class and tier of every product sold.
WITH pm AS (
    SELECT p.id AS product_key, p.name AS product_name, p.category AS product_category,
           count(DISTINCT o.id) AS total_orders,
           CAST(sum(i.quantity) AS BIGINT) AS total_quantity_sold,
           CAST(sum(i.line_total) AS DECIMAL(20, 2)) AS total_revenue,
           avg(CAST(i.unit_price AS DOUBLE)) AS avg_unit_price,
           CAST(sum(i.line_total * 0.2) AS DECIMAL(22, 3)) AS total_margin,
           CASE WHEN sum(i.line_total) = 0 THEN NULL
                ELSE CAST(sum(i.line_total * 0.2) AS DOUBLE) / CAST(sum(i.line_total) AS DOUBLE) END AS margin_rate,
           min(o.created_at) AS first_sale_date, max(o.created_at) AS last_sale_date
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.id
    JOIN shop_products p ON p.id = i.product_id
    WHERE o.created_at >= TIMESTAMP '2023-01-01 00:00:00'
      AND o.status IN ('paid', 'shipped', 'delivered')
    GROUP BY p.id, p.name, p.category
), r AS (
    SELECT pm.*,
           row_number() OVER (ORDER BY total_revenue DESC, product_key) AS rk,
           sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_key
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(total_revenue) OVER () AS tot
    FROM pm
)
SELECT product_key, product_name, product_category, total_orders, total_quantity_sold,
       total_revenue, avg_unit_price, total_margin, margin_rate, first_sale_date, last_sale_date,
       CAST(rk AS INTEGER) AS revenue_rank,
       CAST(total_revenue AS DOUBLE) / CAST(tot AS DOUBLE) AS revenue_pct,
       CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) AS cumulative_revenue_pct,
       CASE WHEN cum * 100 <= tot * 80 THEN 'A' WHEN cum * 100 <= tot * 95 THEN 'B' ELSE 'C' END AS abc_class,
       CASE WHEN rk <= 10 THEN 'Top 10' WHEN rk <= 50 THEN 'Top 50' ELSE 'Long Tail' END AS performance_tier
FROM r
