-- uses: product_frame
SELECT product_id, category, (initial_inventory_quantity - inv)::INT AS units_sold,
       total_cost::DECIMAL(12,2) AS initial_investment, revenue_generated,
       ((initial_inventory_quantity - inv) * cost_price)::DECIMAL(21,2) AS cogs,
       (revenue_generated - (initial_inventory_quantity - inv) * cost_price)::DECIMAL(22,2) AS gross_profit,
       CASE WHEN revenue_generated = 0 THEN 0e0
            ELSE round(100 * (revenue_generated - (initial_inventory_quantity - inv) * cost_price)
                       / revenue_generated, 2)::DOUBLE END AS profit_margin,
       d AS days_until_expiry
FROM prod WHERE initial_inventory_quantity > inv
ORDER BY revenue_generated DESC, product_id
