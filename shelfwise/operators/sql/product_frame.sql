-- Shared CTEs: clean sales, per-lot metrics, normalised lots and every per-lot score.
-- Double literals are written with e0 so products are computed in double precision.
params AS (SELECT DATE '2025-07-16' AS as_of),
sales AS (
  SELECT DISTINCT transaction_id, user_id, product_id, purchase_date, quantity, price_paid_per_unit,
         total_price_paid, discount_percent, product_diet_type, user_diet_type, days_to_expiry_at_purchase,
         user_engaged_with_deal
  FROM purchases WHERE quantity >= 1
),
metrics AS (
  SELECT product_id,
         SUM(quantity)::BIGINT AS units_sold,
         AVG(quantity::DOUBLE) AS avg_quantity,
         COUNT(*)::BIGINT AS transaction_count,
         SUM(total_price_paid) AS revenue,
         MIN(purchase_date) AS first_sale,
         MAX(purchase_date) AS last_sale,
         AVG(COALESCE(discount_percent, 0)::DOUBLE) AS avg_discount,
         AVG(CASE WHEN user_engaged_with_deal = 1 THEN 1e0 ELSE 0e0 END) AS engagement_rate,
         (MAX(purchase_date) - MIN(purchase_date) + 1)::INT AS days_on_market,
         SUM(quantity)::DOUBLE / (MAX(purchase_date) - MIN(purchase_date) + 1) AS velocity,
         ((SELECT as_of FROM params) - MAX(purchase_date))::INT AS days_since_last_sale
  FROM sales GROUP BY product_id
),
prod AS (
  SELECT product_id, name, brand, category,
         CASE WHEN diet_type IS NULL THEN 'unknown'
              WHEN lower(trim(diet_type)) = 'eggs' THEN 'eggitarian'
              ELSE lower(trim(diet_type)) END AS diet_type,
         shelf_life_days, weight_grams, packaging_date, expiry_date, price_mrp,
         COALESCE(cost_price, round(price_mrp * 0.45, 2))::DECIMAL(10,2) AS cost_price,
         COALESCE(current_discount_percent, 0)::DECIMAL(5,2) AS current_discount_percent,
         COALESCE(current_discount_percent, 0)::DOUBLE AS disc,
         COALESCE(inventory_quantity, 200) AS inv,
         initial_inventory_quantity, total_cost,
         COALESCE(revenue_generated, 0)::DECIMAL(12,2) AS revenue_generated,
         (expiry_date - (SELECT as_of FROM params))::INT AS d,
         (expiry_date - packaging_date)::INT AS total_shelf_life
  FROM products WHERE expiry_date IS NOT NULL
),
frame AS (
  SELECT p.*, m.product_id IS NOT NULL AS sold,
         COALESCE(m.units_sold, 0)::BIGINT AS units_sold, m.avg_quantity, m.transaction_count,
         COALESCE(m.revenue, 0) AS revenue, m.first_sale, m.last_sale,
         COALESCE(m.avg_discount, 0e0) AS avg_discount, COALESCE(m.engagement_rate, 0e0) AS engagement_rate,
         m.days_on_market, COALESCE(m.velocity, 0e0) AS velocity, m.days_since_last_sale
  FROM prod p LEFT JOIN metrics m ON p.product_id = m.product_id
),
cat_rate AS (
  SELECT category, AVG(shelf_life_days::DOUBLE) AS avg_shelf_life,
         SUM(CASE WHEN sold THEN units_sold END)::DOUBLE / (MAX(last_sale) - MIN(first_sale) + 1) AS avg_daily_sales
  FROM frame GROUP BY category
),
cat_thr AS (
  SELECT *, CASE WHEN avg_daily_sales > 10 THEN 0.7e0 WHEN avg_daily_sales > 5 THEN 1.0e0 ELSE 1.3e0 END AS velocity_factor
  FROM cat_rate
),
cat_base AS (
  SELECT *, trunc((avg_shelf_life * 0.2e0) * velocity_factor)::INT AS base_threshold FROM cat_thr
),
thr_factors AS (
  SELECT f.*, COALESCE(c.base_threshold, 30) AS base_threshold,
         CASE WHEN NOT f.sold THEN 2.0e0
              WHEN f.transaction_count::DOUBLE / f.days_on_market > 2 THEN 0.5e0
              WHEN f.transaction_count::DOUBLE / f.days_on_market > 1 THEN 0.7e0
              WHEN f.transaction_count::DOUBLE / f.days_on_market > 0.5 THEN 1.0e0
              ELSE 1.5e0 END AS velocity_multiplier,
         CASE WHEN f.price_mrp > 300 THEN 1.2e0 WHEN f.price_mrp < 100 THEN 0.8e0 ELSE 1.0e0 END AS price_multiplier,
         CASE WHEN f.disc > 30 THEN 0.7e0 WHEN f.disc > 0 THEN 0.9e0 ELSE 1.0e0 END AS discount_multiplier,
         CASE WHEN f.category = 'Beverages' AND month((SELECT as_of FROM params)) BETWEEN 6 AND 8 THEN 0.8e0
              WHEN f.category = 'Snacks' AND month((SELECT as_of FROM params)) IN (12, 1) THEN 0.9e0
              ELSE 1.0e0 END AS seasonal_multiplier
  FROM frame f LEFT JOIN cat_base c ON f.category = c.category
),
thr AS (
  SELECT *, trunc(least(greatest(base_threshold::DOUBLE * velocity_multiplier * price_multiplier
                                 * discount_multiplier * seasonal_multiplier,
                                 greatest(3e0, 0.05e0 * shelf_life_days)),
                        least(60e0, 0.4e0 * shelf_life_days)))::INT AS threshold
  FROM thr_factors
),
flags AS (
  SELECT *, velocity * d AS projected_sales,
         CASE WHEN d <= 0 THEN 1
              WHEN d <= threshold AND (velocity = 0 OR velocity * d < 0.5e0 * inv OR velocity * d < 80) THEN 1
              ELSE 0 END AS is_dead_stock_risk,
         CASE WHEN d <= 0 THEN 1 WHEN d < 30 AND velocity * d < 80 THEN 1 ELSE 0 END AS static_flag,
         CASE WHEN d <= 7 AND disc < 30 THEN 'expiry_low_discount'
              WHEN d <= 14 AND velocity < 0.5 THEN 'slow_near_expiry'
              WHEN inv > 100 AND NOT sold THEN 'unsold_stock' END AS rule_reason,
         CASE WHEN d < 0 THEN 1.0e0 WHEN d <= 3 THEN 0.9e0 WHEN d <= 7 THEN 0.7e0 WHEN d <= 14 THEN 0.5e0
              WHEN velocity < 0.1 AND d <= 30 THEN 0.4e0
              ELSE least(greatest((30e0 - d) / 30e0, 0e0), 1e0) END AS tiered_risk
  FROM thr
),
weighted AS (
  SELECT *,
         CASE WHEN threshold = 0 THEN 0e0
              ELSE least(greatest(0.5e0 * (threshold - d) / threshold, 0e0), 0.5e0) END
         + 0.3e0 * (1e0 - least(1e0, velocity / 5e0))
         + 0.2e0 * least(1e0, COALESCE(days_since_last_sale, 999) / 30e0) AS weighted_risk,
         CASE WHEN threshold > 0 AND d <= threshold THEN 1e0 - exp(-2e0 * (threshold - d) / threshold)
              ELSE 0e0 END AS base_urgency
  FROM flags
),
urgency AS (
  SELECT *,
         CASE WHEN d <= 0 THEN 1e0 ELSE least(1e0,
           base_urgency
           * (CASE WHEN velocity < 0.1 THEN 1.5e0 WHEN velocity < 0.5 THEN 1.2e0 ELSE 1e0 END)
           * (CASE WHEN disc > 0 THEN (CASE WHEN engagement_rate < 0.3 THEN 1.3e0 ELSE 1e0 END) ELSE 1.1e0 END)
           * (CASE WHEN is_dead_stock_risk = 1 THEN 1.5e0 ELSE 1e0 END)
           * (CASE WHEN category IN ('Dairy', 'Meat') THEN 1.3e0 WHEN category = 'Beverages' THEN 1.1e0
                   WHEN category IN ('Snacks', 'Biscuits') THEN 0.9e0 ELSE 1e0 END)
           * (CASE WHEN velocity = 0 THEN 1.3e0
                   WHEN inv / velocity > d THEN 1.2e0 + least(0.3e0, (inv / velocity - d) / d)
                   ELSE 1e0 END)) END AS urgency_score
  FROM weighted
),
scored AS (
  SELECT *,
         round_even(least(greatest(
           (CASE WHEN urgency_score >= 0.8 THEN 50e0 WHEN urgency_score >= 0.6 THEN 40e0
                 WHEN urgency_score >= 0.4 THEN 30e0 WHEN urgency_score >= 0.2 THEN 20e0 ELSE 10e0 END)
           * (CASE WHEN price_mrp > 400 THEN 0.8e0 WHEN price_mrp < 100 THEN 1.2e0 ELSE 1e0 END)
           * (CASE WHEN velocity = 0 AND d < 14 THEN 1.5e0 WHEN velocity < 0.5 THEN 1.2e0 ELSE 1e0 END),
           disc), CASE WHEN urgency_score > 0.8 THEN 70e0 ELSE 50e0 END) / 5e0, 0) * 5e0 AS recommended_discount,
         concat_ws(', ',
           CASE WHEN d <= 7 THEN 'Critical expiry window' WHEN d <= 14 THEN 'Approaching expiry' END,
           CASE WHEN velocity < 0.5 THEN 'Low sales velocity' END,
           CASE WHEN is_dead_stock_risk = 1 THEN 'High dead stock risk' END,
           CASE WHEN urgency_score > 0.7 THEN 'High urgency score' END) AS reasons
  FROM urgency
)
