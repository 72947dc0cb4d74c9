-- The past recommendations as a database holds them.
SELECT * REPLACE (
    CASE WHEN model_version != '0.0' THEN city END AS city,
    CASE WHEN model_version != '0.0' THEN canonical_course_id END AS canonical_course_id,
    CASE WHEN model_version != '0.0' THEN searched END AS searched,
    CASE WHEN isfinite(prob) THEN prob END AS prob
)
FROM past_recommendations
