-- uses: product_frame
, s AS (SELECT s.*, p.category FROM sales s JOIN products p ON p.product_id = s.product_id),
per_cat AS (SELECT user_id, category, COUNT(*)::BIGINT AS n FROM s GROUP BY user_id, category),
top AS (
  SELECT user_id, category FROM (
    SELECT user_id, category, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category) AS r FROM per_cat
  ) WHERE r = 1
),
cmap AS (SELECT user_id, map_from_entries(list({'k': category, 'v': n})) AS category_counts FROM per_cat GROUP BY user_id),
per_user AS (
  SELECT user_id, COUNT(*) AS purchases, COUNT(DISTINCT product_id) AS distinct_products,
         COUNT(DISTINCT category) AS distinct_categories, SUM(total_price_paid) AS spend,
         AVG(total_price_paid::DOUBLE) AS mean_order, MAX(purchase_date) AS last_purchase,
         MIN(purchase_date) AS first_purchase, AVG(COALESCE(discount_percent, 0)::DOUBLE) AS mean_discount,
         AVG(CASE WHEN user_engaged_with_deal = 1 THEN 1e0 ELSE 0e0 END) AS engagement
  FROM s GROUP BY user_id
)
SELECT sh.user_id, COALESCE(u.purchases, 0)::BIGINT AS purchases,
       COALESCE(u.distinct_products, 0)::BIGINT AS distinct_products,
       COALESCE(u.distinct_categories, 0)::BIGINT AS distinct_categories,
       u.spend::DECIMAL(38,2) AS spend, u.mean_order, u.last_purchase, u.mean_discount,
       COALESCE(u.engagement, 0e0) AS engagement, t.category AS top_category,
       COALESCE(c.category_counts, MAP {}) AS category_counts,
       (DATE '2025-07-16' - u.last_purchase)::INT AS days_since_last,
       CASE WHEN u.purchases IS NULL THEN 0e0
            WHEN DATE '2025-07-16' - u.first_purchase = 0 THEN NULL
            ELSE 30e0 * u.purchases / (DATE '2025-07-16' - u.first_purchase) END AS monthly_frequency
FROM shoppers sh LEFT JOIN per_user u ON u.user_id = sh.user_id LEFT JOIN top t ON t.user_id = sh.user_id
LEFT JOIN cmap c ON c.user_id = sh.user_id
