SELECT
    doc_id,
    sum(greatest(weight, 0))::BIGINT AS positive_score,
    sum(least(weight, 0))::BIGINT AS negative_score,
    positive_score + negative_score AS net_score,
    net_score >= 3 AS flagged,
    CASE WHEN net_score >= 6 THEN 'high' WHEN net_score >= 3 THEN 'good' WHEN net_score >= 0 THEN 'neutral' ELSE 'low'
    END AS band
FROM documents
LEFT JOIN (VALUES ('the', 3), ('with', 2), ('of the', 2), ('ou', -1), ('license', -5)) AS keywords(keyword, weight)
    ON contains(lower(text), keyword)
GROUP BY doc_id
