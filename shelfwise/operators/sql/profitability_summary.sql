-- uses: product_frame
, rows AS (
  SELECT total_cost AS initial_investment, revenue_generated,
         revenue_generated - (initial_inventory_quantity - inv) * cost_price AS gross_profit,
         initial_inventory_quantity - inv AS units_sold,
         CASE WHEN revenue_generated = 0 THEN 0e0
              ELSE round(100 * (revenue_generated - (initial_inventory_quantity - inv) * cost_price)
                         / revenue_generated, 2)::DOUBLE END AS profit_margin
  FROM prod WHERE initial_inventory_quantity > inv
)
SELECT COALESCE(SUM(initial_investment), 0)::DECIMAL(38,2) AS total_investment,
       COALESCE(SUM(revenue_generated), 0)::DECIMAL(38,2) AS total_revenue,
       COALESCE(SUM(gross_profit), 0)::DECIMAL(38,2) AS total_profit,
       COALESCE(SUM(units_sold), 0)::BIGINT AS total_units, COALESCE(AVG(profit_margin), 0e0) AS mean_margin,
       COUNT(*)::BIGINT AS products
FROM rows
