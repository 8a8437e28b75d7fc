-- Visits: a user's events in order of time, cut wherever more than 30 minutes pass.
WITH e AS (
    SELECT DISTINCT ON (id) user_id, event_ts, lower(trim(event_type, e' \t\n\r\f\v')) AS kind
    FROM shop_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN event_ts <= lag(event_ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (kind = 'page_view') AS page_views, count(*) FILTER (kind = 'add_to_cart') AS cart_adds,
       count(*) FILTER (kind = 'checkout_start') AS checkouts, count(*) FILTER (kind = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
