-- uses: product_frame
, cats AS (
  SELECT category, COUNT(*)::BIGINT AS products, SUM(inv)::BIGINT AS stock,
         COALESCE(SUM(revenue), 0)::DOUBLE AS revenue, COALESCE(SUM(total_cost), 0)::DOUBLE AS inventory_value,
         AVG(CASE WHEN initial_inventory_quantity IS NULL OR initial_inventory_quantity = 0 THEN 0e0
                  ELSE units_sold::DOUBLE / initial_inventory_quantity END) AS mean_turnover
  FROM scored GROUP BY category
),
rows AS (
  SELECT category, products, stock, revenue, inventory_value, mean_turnover,
         revenue - inventory_value * mean_turnover AS profit FROM cats
  UNION ALL
  SELECT NULL, SUM(products)::BIGINT, SUM(stock)::BIGINT, SUM(revenue), SUM(inventory_value), AVG(mean_turnover),
         SUM(revenue - inventory_value * mean_turnover) FROM cats
)
SELECT category, products, stock, revenue, inventory_value,
       CASE WHEN revenue = 0 THEN 0e0 ELSE 100e0 * (revenue - inventory_value) / revenue END AS margin_pct,
       mean_turnover, profit
FROM rows
