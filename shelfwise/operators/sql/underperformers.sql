-- uses: product_frame
, rows AS (
  SELECT product_id, category,
         CASE WHEN initial_inventory_quantity IS NULL OR initial_inventory_quantity = 0 THEN 0e0
              ELSE units_sold::DOUBLE / initial_inventory_quantity END AS turnover_rate,
         inv AS inventory_quantity
  FROM scored WHERE revenue > 0
)
SELECT row_number() OVER (ORDER BY turnover_rate, product_id)::INT AS rank, product_id, category, turnover_rate,
       inventory_quantity
FROM rows WHERE turnover_rate < 0.1 AND inventory_quantity > 50
ORDER BY rank LIMIT 10
