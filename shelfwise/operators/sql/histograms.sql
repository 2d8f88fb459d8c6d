-- uses: product_frame
, series AS (
  SELECT 'days_until_expiry' AS series, d::DOUBLE AS value FROM scored
  UNION ALL SELECT 'velocity', velocity FROM scored WHERE velocity > 0
  UNION ALL SELECT 'risk_score', weighted_risk FROM scored WHERE d > 0
),
bounds AS (SELECT series, MIN(value) AS lo, MAX(value) AS hi FROM series GROUP BY series),
binned AS (
  SELECT s.series,
         CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((s.value - b.lo) / ((b.hi - b.lo) / 30e0))::INT + 1, 30) END AS bin
  FROM series s JOIN bounds b USING (series)
),
counts AS (SELECT series, bin, COUNT(*) AS n FROM binned GROUP BY series, bin),
grid AS (SELECT b.series, i::INT AS bin, b.lo, b.hi FROM bounds b, range(1, 31) t(i))
SELECT g.series, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30e0) AS bin_start,
       g.lo + g.bin * ((g.hi - g.lo) / 30e0) AS bin_end, COALESCE(c.n, 0)::BIGINT AS count
FROM grid g LEFT JOIN counts c ON c.series = g.series AND c.bin = g.bin
