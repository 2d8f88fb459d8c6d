WITH offers AS (
  SELECT ROW_NUMBER() OVER () AS offer_no, * FROM (SELECT DISTINCT user_id, product_id, last_seen, discount_shown FROM seen_offers)
),
sold AS (SELECT DISTINCT transaction_id, user_id, product_id, purchase_date, quantity, total_price_paid FROM purchases WHERE quantity >= 1),
owned AS (
  SELECT s.*, o.offer_no FROM sold s JOIN offers o
    ON o.user_id = s.user_id AND o.product_id = s.product_id AND o.last_seen::DATE <= s.purchase_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY s.transaction_id ORDER BY o.last_seen DESC, o.discount_shown DESC NULLS LAST) = 1
)
SELECT o.discount_shown, COUNT(DISTINCT o.offer_no) AS sightings,
       COUNT(DISTINCT w.offer_no) AS converted,
       100.0::DOUBLE * COUNT(DISTINCT w.offer_no) / COUNT(DISTINCT o.offer_no) AS conversion_pct,
       COUNT(w.transaction_id) AS sales, COALESCE(SUM(w.quantity), 0)::BIGINT AS units,
       COALESCE(SUM(w.total_price_paid), 0)::DECIMAL(38,2) AS revenue
FROM offers o LEFT JOIN owned w ON w.offer_no = o.offer_no
GROUP BY o.discount_shown
