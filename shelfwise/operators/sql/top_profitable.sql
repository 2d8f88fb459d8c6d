-- uses: product_frame
SELECT row_number() OVER (ORDER BY revenue - cost_price * units_sold DESC, product_id)::INT AS rank,
       product_id, category, revenue::DECIMAL(38,2) AS revenue, units_sold,
       (revenue - cost_price * units_sold)::DECIMAL(38,2) AS profit
FROM scored WHERE revenue > 0
ORDER BY rank LIMIT 10
