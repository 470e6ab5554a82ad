-- Status versions per order: the snapshot row, then each distinct feed row
-- by synced_at; consecutive equal (status, deleted) versions merge.
WITH versions AS (
    SELECT order_id, lower(trim(order_status, ' ')) AS order_status,
           CAST(NULL AS TIMESTAMP) AS valid_from, false AS is_deleted
    FROM market_orders
    UNION
    SELECT DISTINCT order_id, lower(trim(order_status, ' ')), synced_at, is_deleted
    FROM (SELECT DISTINCT * FROM order_changes)),
ordered AS (
    SELECT *, lag(order_status) OVER w AS prev_status, lag(is_deleted) OVER w AS prev_deleted,
           row_number() OVER w AS rn
    FROM versions
    WINDOW w AS (PARTITION BY order_id ORDER BY valid_from ASC NULLS FIRST, is_deleted, order_status ASC NULLS FIRST)),
kept AS (
    SELECT * FROM ordered
    WHERE rn = 1 OR prev_status IS DISTINCT FROM order_status OR prev_deleted IS DISTINCT FROM is_deleted)
SELECT order_id, order_status, valid_from,
       lead(valid_from) OVER w AS valid_to, is_deleted,
       (lead(1) OVER w) IS NULL AS is_current
FROM kept
WINDOW w AS (PARTITION BY order_id ORDER BY valid_from ASC NULLS FIRST, is_deleted, order_status ASC NULLS FIRST)
