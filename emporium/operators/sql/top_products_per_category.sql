-- uses models
-- The five best-selling products by delivered item revenue per cleaned category.
, per_product AS (
    SELECT i.product_id, CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue, count(*) AS item_count
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered' AND i.product_id IS NOT NULL
    GROUP BY i.product_id),
ranked AS (
    SELECT p.product_category_name, pp.product_id, pp.revenue, pp.item_count,
           CAST(row_number() OVER (PARTITION BY p.product_category_name
                                   ORDER BY pp.revenue DESC NULLS LAST, pp.product_id) AS INTEGER) AS rank
    FROM per_product pp LEFT JOIN stg_products p ON pp.product_id = p.product_id)
SELECT product_category_name, rank, product_id, revenue, item_count FROM ranked WHERE rank <= 5
