WITH latest AS (SELECT user_id, product_id, MAX(last_seen) AS last_seen, COUNT(*) AS sightings
                FROM seen_offers GROUP BY user_id, product_id)
SELECT l.user_id, l.product_id, l.last_seen, l.sightings::BIGINT AS sightings,
       (SELECT MAX(s.discount_shown) FROM seen_offers s
        WHERE s.user_id = l.user_id AND s.product_id = l.product_id AND s.last_seen = l.last_seen) AS discount_shown
FROM latest l
