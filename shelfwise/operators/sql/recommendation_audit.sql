-- uses: product_frame, shopper_frame
, cand AS (
  SELECT s.user_id, f.product_id, f.d, f.static_flag,
         CASE WHEN list_contains(sh.preferred_categories, lower(f.category)) THEN 30e0 ELSE 0e0 END
         + CASE WHEN sh.prefers_discount AND f.disc > 0 THEN least(20e0, f.disc / 2e0)
                WHEN NOT sh.prefers_discount AND f.disc = 0 THEN 10e0 ELSE 0e0 END
         + CASE WHEN f.price_mrp BETWEEN 50 AND 200 THEN 20e0 WHEN f.price_mrp > 200 AND f.price_mrp <= 350 THEN 10e0
                ELSE 0e0 END
         + 0.3e0 * CASE WHEN f.d <= 7 THEN 30e0 WHEN f.d <= 14 THEN 20e0 WHEN f.d <= 30 THEN 10e0 ELSE 0e0 END
         + CASE WHEN f.static_flag = 1 THEN 20e0 ELSE 0e0 END AS score
  FROM suits s JOIN ranked_shopper sh ON sh.user_id = s.user_id JOIN scored f ON f.product_id = s.product_id
  WHERE f.d <= 30 OR f.static_flag = 1
),
lists AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, d, product_id) AS rank
                 FROM cand WHERE score > 0) WHERE rank <= 5
),
per AS (SELECT user_id, COUNT(*) AS results, COUNT(*) FILTER (WHERE static_flag = 1) AS flagged, AVG(d) AS mean_d
        FROM lists GROUP BY user_id)
SELECT sh.user_id, sh.diet_type, sh.user_id IN (SELECT user_id FROM sales) AS has_history,
       COALESCE(p.results, 0)::BIGINT AS results, COALESCE(p.flagged, 0)::BIGINT AS flagged_results,
       CASE WHEN COALESCE(p.results, 0) = 0 THEN 'no_results' WHEN p.results < 5 THEN 'short'
            WHEN p.mean_d < 7 THEN 'near_expiry' ELSE 'ok' END AS status
FROM shopper sh LEFT JOIN per p ON p.user_id = sh.user_id
