-- uses: product_frame, shopper_frame
, cand AS (
  SELECT s.user_id, f.product_id, f.d,
         CASE WHEN list_contains(sh.preferred_categories, lower(f.category)) THEN 30e0 ELSE 0e0 END
         + CASE WHEN sh.prefers_discount AND f.disc > 0 THEN least(20e0, f.disc / 2e0)
                WHEN NOT sh.prefers_discount AND f.disc = 0 THEN 10e0 ELSE 0e0 END
         + CASE WHEN f.price_mrp BETWEEN 50 AND 200 THEN 20e0 WHEN f.price_mrp > 200 AND f.price_mrp <= 350 THEN 10e0
                ELSE 0e0 END
         + 0.3e0 * CASE WHEN f.d <= 7 THEN 30e0 WHEN f.d <= 14 THEN 20e0 WHEN f.d <= 30 THEN 10e0 ELSE 0e0 END
         + 20e0 AS score
  FROM suits s JOIN ranked_shopper sh ON sh.user_id = s.user_id JOIN scored f ON f.product_id = s.product_id
  WHERE f.static_flag = 1
),
plan AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, d, product_id) AS rank
                 FROM cand WHERE score > 0) WHERE rank <= 3
),
flagged AS (SELECT product_id, price_mrp FROM scored WHERE d > 0 AND static_flag = 1),
covered AS (SELECT * FROM flagged WHERE product_id IN (SELECT product_id FROM plan)),
x AS (
  SELECT (SELECT COUNT(*) FROM flagged) AS flagged, (SELECT COUNT(*) FROM covered) AS covered,
         (SELECT AVG(price_mrp::DOUBLE) FROM covered) AS mean_price,
         (SELECT COUNT(*) FROM plan) AS plan_rows, (SELECT COUNT(DISTINCT user_id) FROM plan) AS plan_users,
         (SELECT COUNT(DISTINCT product_id) FROM plan) AS plan_products
)
SELECT flagged::BIGINT AS flagged, covered::BIGINT AS covered,
       CASE WHEN flagged = 0 THEN 0e0 ELSE 100e0 * covered / flagged END AS coverage_pct,
       floor(covered * 0.3e0)::BIGINT AS saved, plan_rows::BIGINT AS plan_rows, plan_users::BIGINT AS plan_users,
       plan_products::BIGINT AS plan_products, COALESCE(floor(covered * 0.3e0) * mean_price, 0e0) AS revenue_saved
FROM x
