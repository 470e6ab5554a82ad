-- Each order's payments split by item value: rounded down to the cent, then one
-- more cent each for those that lost most.
WITH totals AS (
    SELECT order_id, CAST(sum(payment_value) * 100 AS HUGEINT) AS total
    FROM order_payments GROUP BY order_id HAVING count(payment_value) > 0),
weights AS (
    SELECT t.order_id, i.order_item_id, t.total,
           CAST(greatest(coalesce(i.price, 0) + coalesce(i.freight_value, 0), 0) * 100 AS HUGEINT) AS weight
    FROM totals t LEFT JOIN order_items i ON i.order_id = t.order_id),
shares AS (
    SELECT order_id, order_item_id, total,
           CASE WHEN sum(weight) OVER w = 0 THEN 1 ELSE weight END AS share,
           CASE WHEN sum(weight) OVER w = 0 THEN count(*) OVER w ELSE CAST(sum(weight) OVER w AS HUGEINT) END AS shares
    FROM weights WINDOW w AS (PARTITION BY order_id)),
lost AS (SELECT *, (total * share % shares + shares) % shares AS rest FROM shares),
down AS (SELECT *, (total * share - rest) // shares AS cents FROM lost)
SELECT order_id, order_item_id,
       CAST((cents + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, order_item_id)
                               <= total - sum(cents) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END)::DECIMAL(20, 0) * 0.01
            AS DECIMAL(22, 2)) AS paid_amount
FROM down
