-- uses: product_frame
, per AS (SELECT product_id, SUM(total_price_paid) AS revenue, SUM(quantity) AS units FROM sales GROUP BY product_id)
SELECT p.product_id, COALESCE(per.revenue, 0)::DECIMAL(12,2) AS revenue_generated,
       COALESCE(per.units, 0)::BIGINT AS units_sold,
       (p.initial_inventory_quantity - COALESCE(per.units, 0))::BIGINT AS inventory_quantity
FROM products p LEFT JOIN per USING (product_id)
