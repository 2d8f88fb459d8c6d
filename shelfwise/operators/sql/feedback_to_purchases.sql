SELECT DISTINCT event_id, user_id, product_id, CAST(ts AS DATE) AS purchase_date,
       lower(trim(feedback_type)) AS feedback_type,
       CASE WHEN lower(trim(feedback_type)) = 'purchase' THEN 1 ELSE 0 END AS quantity,
       CASE WHEN lower(trim(feedback_type)) = 'purchase' THEN 0 ELSE 1 END AS user_engaged_with_deal,
       rating
FROM feedback
WHERE lower(trim(feedback_type)) IN ('purchase', 'click', 'view')
