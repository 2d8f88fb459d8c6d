-- uses: product_frame
, w AS (SELECT date_trunc('week', DATE '2025-07-16')::DATE AS w1),
c AS (
  SELECT COUNT(*) FILTER (WHERE expiry_date BETWEEN w1 - 21 AND w1 + 6)::BIGINT AS recent,
         COUNT(*) FILTER (WHERE expiry_date BETWEEN w1 - 49 AND w1 - 22)::BIGINT AS previous
  FROM prod, w
)
SELECT recent, previous,
       CASE WHEN previous = 0 THEN NULL ELSE 100e0 * (recent - previous) / previous END AS change_pct,
       CASE WHEN previous = 0 THEN (CASE WHEN recent > 0 THEN 'increasing' ELSE 'stable' END)
            WHEN 100e0 * (recent - previous) / previous < -10 THEN 'decreasing'
            WHEN 100e0 * (recent - previous) / previous > 10 THEN 'increasing' ELSE 'stable' END AS trend
FROM c
