-- The distinct rows of each version's newest run.
SELECT DISTINCT *
FROM past_recommendations
QUALIFY last_update_recommendation = max(last_update_recommendation) OVER (PARTITION BY model_version)
