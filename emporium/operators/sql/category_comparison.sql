-- uses models
-- Top ten categories by delivered item revenue.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_product_revenue DESC NULLS LAST,
                                   product_category_name_english ASC NULLS LAST) AS INTEGER) AS rank,
           product_category_name_english, total_product_revenue, item_count, average_item_price,
           CAST(total_freight_value AS DOUBLE) / nullif(item_count, 0) AS average_freight
    FROM mart_product_category_performance)
WHERE rank <= 10
