-- Shared CTEs: normalised shoppers and compatibility of every shopper with every live lot.
shopper_params AS (SELECT DATE '2025-07-16' AS as_of),
shopper AS (
  SELECT user_id, age, lower(trim(gender)) AS gender,
         CASE WHEN diet_type IS NULL THEN 'unknown' WHEN lower(trim(diet_type)) = 'eggs' THEN 'eggitarian'
              ELSE lower(trim(diet_type)) END AS diet_type,
         list_sort(list_distinct(list_filter(list_transform(
           string_split(regexp_replace(trim(COALESCE(allergies, '')), '^\[|\]$', '', 'g'), ','),
           lambda x: lower(trim(regexp_replace(trim(x), '^["'']|["'']$', '', 'g')))), lambda x: x <> ''))) AS allergies,
         COALESCE(prefers_discount, false) AS prefers_discount,
         list_sort(list_distinct(list_filter(list_transform(COALESCE(preferred_categories, []), lambda x: lower(trim(x))),
           lambda x: x IS NOT NULL AND x <> ''))) AS preferred_categories,
         last_purchase_date
  FROM shoppers
),
ranked_shopper AS (
  SELECT *, CASE diet_type WHEN 'vegan' THEN 0 WHEN 'vegetarian' THEN 1 WHEN 'eggitarian' THEN 2 WHEN 'dairy' THEN 2
                           ELSE 3 END AS diet_rank
  FROM shopper
),
lot AS (
  SELECT product_id, category,
         CASE WHEN diet_type IS NULL THEN 'unknown' WHEN lower(trim(diet_type)) = 'eggs' THEN 'eggitarian'
              ELSE lower(trim(diet_type)) END AS diet_type,
         list_sort(list_distinct(list_filter(list_transform(COALESCE(allergens, []), lambda x: lower(trim(x))),
           lambda x: x IS NOT NULL AND x <> ''))) AS allergens,
         (expiry_date - (SELECT as_of FROM shopper_params))::INT AS d
  FROM products WHERE expiry_date IS NOT NULL
),
ranked_lot AS (
  SELECT *, CASE diet_type WHEN 'vegan' THEN 0 WHEN 'vegetarian' THEN 1 WHEN 'eggitarian' THEN 2 WHEN 'dairy' THEN 2
                           ELSE 3 END AS lot_rank
  FROM lot
),
suits AS (
  SELECT s.user_id, l.product_id
  FROM ranked_shopper s JOIN ranked_lot l ON l.lot_rank <= s.diet_rank AND l.d > 0
  WHERE NOT list_has_any(s.allergies, l.allergens)
)
