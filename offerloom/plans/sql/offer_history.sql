-- The baseline's user-offer pairs after a new run has been merged in.
-- uses: baseline_run
SELECT base_user_id, id_offer,
       CASE WHEN earliest IS NULL THEN 'inserted' WHEN channel IS NULL THEN 'withdrawn' ELSE 'updated' END AS status,
       prob,
       coalesce(earliest, last_update_recommendation) AS first_recommended,
       coalesce(last_update_recommendation, latest) AS last_recommended
FROM baseline_run
FULL JOIN (
    SELECT base_user_id, id_offer,
           min(last_update_recommendation) AS earliest, max(last_update_recommendation) AS latest
    FROM past_recommendations
    WHERE model_version = '0.0'
    GROUP BY base_user_id, id_offer
) USING (base_user_id, id_offer)
