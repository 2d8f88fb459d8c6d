WITH active AS (SELECT user_id FROM purchases WHERE quantity >= 1 AND purchase_date > DATE '2025-07-16' - 90)
SELECT user_id, (SELECT COUNT(*) FROM purchases t WHERE t.user_id = s.user_id) AS purchases,
       (SELECT COUNT(*) FROM order_requests t WHERE t.user_id = s.user_id) AS order_requests,
       (SELECT COUNT(*) FROM feedback t WHERE t.user_id = s.user_id) AS feedback,
       (SELECT COUNT(*) FROM seen_offers t WHERE t.user_id = s.user_id) AS seen_offers
FROM (SELECT DISTINCT user_id FROM shoppers) s WHERE user_id NOT IN (SELECT user_id FROM active WHERE user_id IS NOT NULL)
