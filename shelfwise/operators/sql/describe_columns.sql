-- uses: product_frame
, long AS (
  SELECT 'quantity' AS column_name, quantity::DOUBLE AS v FROM sales
  UNION ALL SELECT 'price_paid_per_unit', price_paid_per_unit::DOUBLE FROM sales
  UNION ALL SELECT 'total_price_paid', total_price_paid::DOUBLE FROM sales
  UNION ALL SELECT 'discount_percent', discount_percent::DOUBLE FROM sales
  UNION ALL SELECT 'days_to_expiry_at_purchase', days_to_expiry_at_purchase::DOUBLE FROM sales
  UNION ALL SELECT 'units_per_user', SUM(quantity)::DOUBLE FROM sales GROUP BY user_id
)
SELECT column_name, COUNT(v)::BIGINT AS count, AVG(v) AS mean, stddev_samp(v) AS stddev, MIN(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, MAX(v) AS max
FROM long GROUP BY column_name
