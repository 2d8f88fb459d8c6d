-- uses: product_frame
, stored AS (SELECT product_id, COALESCE(revenue_generated, 0)::DECIMAL(12,2) AS revenue_generated FROM products),
top AS (
  SELECT row_number() OVER (ORDER BY revenue_generated DESC, product_id)::INT AS rank, product_id, revenue_generated
  FROM stored ORDER BY rank LIMIT 20
),
per AS (SELECT product_id, COUNT(*) AS sale_count, SUM(quantity) AS units FROM sales GROUP BY product_id),
totals AS (
  SELECT COUNT(*) FILTER (WHERE revenue_generated > 0)::BIGINT AS products_with_revenue,
         COALESCE(SUM(revenue_generated), 0)::DECIMAL(38,2) AS total_revenue
  FROM stored
)
SELECT t.rank, t.product_id, t.revenue_generated, COALESCE(p.sale_count, 0)::BIGINT AS sale_count,
       COALESCE(p.units, 0)::BIGINT AS units, x.products_with_revenue, x.total_revenue
FROM top t LEFT JOIN per p USING (product_id) CROSS JOIN totals x
ORDER BY t.rank
