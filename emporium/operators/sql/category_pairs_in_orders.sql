-- uses models
-- Category pairs bought in the same order with order counts and lift.
, order_cats AS (
    SELECT DISTINCT i.order_id, p.product_category_name AS category
    FROM stg_order_items i JOIN stg_products p ON i.product_id = p.product_id
    WHERE p.product_category_name IS NOT NULL),
singles AS (SELECT category, count(*) AS n FROM order_cats GROUP BY category),
total AS (SELECT count(DISTINCT order_id) AS n FROM order_cats),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS pair_orders
    FROM order_cats a JOIN order_cats b ON a.order_id = b.order_id AND a.category < b.category
    GROUP BY 1, 2)
SELECT p.category_a, p.category_b, p.pair_orders, sa.n AS orders_a, sb.n AS orders_b,
       CAST(p.pair_orders * t.n AS DOUBLE) / (sa.n * sb.n) AS lift
FROM pairs p JOIN singles sa ON p.category_a = sa.category JOIN singles sb ON p.category_b = sb.category, total t
