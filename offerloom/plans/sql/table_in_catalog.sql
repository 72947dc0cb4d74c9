-- The past recommendations with only the newest run of the baseline, and that without its context.
SELECT * REPLACE (
    CASE WHEN model_version != '0.0' THEN city END AS city,
    CASE WHEN model_version != '0.0' THEN canonical_course_id END AS canonical_course_id,
    CASE WHEN model_version != '0.0' THEN searched END AS searched
)
FROM past_recommendations
QUALIFY model_version != '0.0'
     OR last_update_recommendation = max(last_update_recommendation) OVER (PARTITION BY model_version)
