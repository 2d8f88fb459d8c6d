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
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, d, product_id) AS rank
  FROM cand WHERE score > 0
)
SELECT user_id, rank::INT AS rank, product_id, score FROM ranked WHERE rank <= 3
