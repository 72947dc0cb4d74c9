-- Each contact's current offers by falling probability.
-- uses: latest_runs
SELECT model_version, channel, contact_id,
       list(id_offer ORDER BY prob DESC NULLS LAST, id_offer) AS offer_ids, max(prob) AS best_prob
FROM (
    SELECT model_version, channel, contact_id, id_offer, max(prob) FILTER (NOT isnan(prob)) AS prob
    FROM latest_runs
    GROUP BY model_version, channel, contact_id, id_offer
)
GROUP BY model_version, channel, contact_id
