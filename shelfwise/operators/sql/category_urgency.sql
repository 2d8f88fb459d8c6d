-- uses: product_frame
SELECT category, AVG(urgency_score) AS mean_urgency, COUNT(*) FILTER (WHERE urgency_score > 0.5)::BIGINT AS urgent,
       COUNT(*)::BIGINT AS products, AVG(urgency_score) > 0.4 AS needs_attention
FROM scored WHERE d > 0 GROUP BY category
