-- Shared CTEs: live lot descriptions and their term weights.
text_lots AS (
  SELECT product_id, name, brand, category, price_mrp, weight_grams, shelf_life_days,
         COALESCE(current_discount_percent, 0)::DOUBLE AS disc,
         CASE WHEN diet_type IS NULL THEN 'unknown' WHEN lower(trim(diet_type)) = 'eggs' THEN 'eggitarian'
              ELSE lower(trim(diet_type)) END AS diet_type,
         list_sort(list_distinct(list_filter(list_transform(COALESCE(allergens, []), lambda x: lower(trim(x))),
           lambda x: x IS NOT NULL AND x <> ''))) AS allergens
  FROM products WHERE expiry_date IS NOT NULL AND expiry_date - DATE '2025-07-16' > 0
),
bands AS (SELECT MIN(price_mrp) AS lo, (MAX(price_mrp) - MIN(price_mrp)) * 0.2 AS w FROM text_lots),
texts AS (
  SELECT l.*,
         CASE WHEN b.w = 0 THEN 'very_low' WHEN l.price_mrp <= b.lo + b.w THEN 'very_low'
              WHEN l.price_mrp <= b.lo + 2 * b.w THEN 'low' WHEN l.price_mrp <= b.lo + 3 * b.w THEN 'medium'
              WHEN l.price_mrp <= b.lo + 4 * b.w THEN 'high' ELSE 'very_high' END AS price_band
  FROM text_lots l, bands b
),
described AS (
  SELECT *, concat_ws(' ', name, category, diet_type, brand, 'price_' || price_band,
                      CASE WHEN len(allergens) = 0 THEN NULL ELSE array_to_string(allergens, ' ') END) AS text
  FROM texts
),
tokens AS (
  SELECT product_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM described
),
kept AS (SELECT * FROM tokens WHERE term NOT IN (SELECT unnest({english_stop_words}))),
tf AS (SELECT product_id, term, COUNT(*) AS tf FROM kept GROUP BY product_id, term),
vocab AS (
  SELECT term, COUNT(*) AS df FROM tf GROUP BY term ORDER BY SUM(tf) DESC, term LIMIT 100
),
idf AS (SELECT term, ln((1e0 + (SELECT COUNT(*) FROM described)) / (1e0 + df)) + 1e0 AS idf FROM vocab),
raw AS (SELECT tf.product_id, tf.term, tf.tf * idf.idf AS raw FROM tf JOIN idf USING (term)),
weights AS (
  SELECT product_id, term, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY product_id)) AS weight FROM raw
),
coded AS (
  SELECT product_id, price_mrp::DOUBLE AS price_mrp, weight_grams::DOUBLE AS weight_grams,
         shelf_life_days::DOUBLE AS shelf_life_days, disc AS discount,
         (dense_rank() OVER (ORDER BY diet_type) - 1)::DOUBLE AS diet_code,
         (dense_rank() OVER (ORDER BY category) - 1)::DOUBLE AS category_code
  FROM texts
),
long_numeric AS (
  UNPIVOT coded ON price_mrp, weight_grams, shelf_life_days, discount, diet_code, category_code
  INTO NAME feature VALUE x
),
zscores AS (
  SELECT product_id, feature,
         0.4e0 * CASE WHEN stddev_pop(x) OVER (PARTITION BY feature) = 0 THEN 0e0
                      ELSE (x - AVG(x) OVER (PARTITION BY feature)) / stddev_pop(x) OVER (PARTITION BY feature) END AS value
  FROM long_numeric
),
vectors AS (
  SELECT product_id, term AS feature, 0.6e0 * weight AS value FROM weights WHERE weight <> 0
  UNION ALL
  SELECT product_id, feature, value FROM zscores WHERE value <> 0
),
norms AS (SELECT product_id, sqrt(SUM(value * value)) AS norm FROM vectors GROUP BY product_id),
dots AS (
  SELECT a.product_id AS p, b.product_id AS q, SUM(a.value * b.value) AS dot
  FROM vectors a JOIN vectors b ON a.feature = b.feature AND a.product_id <> b.product_id GROUP BY 1, 2
),
cosines AS (
  SELECT l1.product_id AS p, l2.product_id AS q,
         CASE WHEN COALESCE(n1.norm, 0) = 0 OR COALESCE(n2.norm, 0) = 0 THEN 0e0
              ELSE COALESCE(d.dot, 0e0) / (n1.norm * n2.norm) END AS similarity
  FROM described l1 JOIN described l2 ON l1.product_id <> l2.product_id
  LEFT JOIN norms n1 ON n1.product_id = l1.product_id LEFT JOIN norms n2 ON n2.product_id = l2.product_id
  LEFT JOIN dots d ON d.p = l1.product_id AND d.q = l2.product_id
),
neighbours AS (
  SELECT * FROM (
    SELECT p, q, similarity, row_number() OVER (PARTITION BY p ORDER BY round(similarity, 9) DESC, q) AS rank
    FROM cosines
  ) WHERE rank <= 10
)
