-- Cart adds per product, and those that the same user bought within 30 days.
WITH adds AS (
    SELECT DISTINCT ON (id) id, user_id, event_ts, CAST(json_extract_string(metadata, '$.product_id') AS BIGINT) AS product_id
    FROM shop_events
    WHERE lower(trim(event_type, e' \t\n\r\f\v')) = 'add_to_cart' AND user_id IS NOT NULL AND event_ts IS NOT NULL
      AND regexp_full_match(json_extract_string(metadata, '$.product_id'), '-?[0-9]+')
), bought AS (
    SELECT o.user_id, i.product_id, o.created_at
    FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
    WHERE o.status IN ('paid', 'shipped', 'delivered') AND o.created_at >= TIMESTAMP '2023-01-01'
), marked AS (
    SELECT product_id, EXISTS (
        SELECT 1 FROM bought b WHERE b.user_id = a.user_id AND b.product_id = a.product_id
            AND b.created_at BETWEEN a.event_ts AND a.event_ts + INTERVAL 30 DAY) AS converted
    FROM adds a
)
SELECT product_id, count(*) AS cart_adds, count(*) FILTER (converted) AS converted_adds,
       count(*) FILTER (converted) / count(*) AS conversion_rate
FROM marked GROUP BY product_id
