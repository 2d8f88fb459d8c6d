-- uses: product_frame
, norm AS (
  SELECT CASE WHEN user_diet_type IS NULL THEN 'unknown' WHEN lower(trim(user_diet_type)) = 'eggs' THEN 'eggitarian'
              ELSE lower(trim(user_diet_type)) END AS u,
         CASE WHEN product_diet_type IS NULL THEN 'unknown' WHEN lower(trim(product_diet_type)) = 'eggs' THEN 'eggitarian'
              ELSE lower(trim(product_diet_type)) END AS p
  FROM sales
),
diets AS (
  SELECT unnest(['vegan', 'vegetarian', 'eggitarian', 'non-vegetarian', 'unknown']) AS diet
  UNION SELECT u FROM norm UNION SELECT p FROM norm
),
counts AS (SELECT u, p, COUNT(*) AS n FROM norm GROUP BY u, p)
SELECT a.diet AS user_diet_type, b.diet AS product_diet_type, COALESCE(c.n, 0)::BIGINT AS sales
FROM diets a CROSS JOIN diets b LEFT JOIN counts c ON c.u = a.diet AND c.p = b.diet
