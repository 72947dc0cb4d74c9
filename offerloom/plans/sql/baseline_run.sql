-- The rows that a trial run of the baseline publishes.
-- uses: baseline_offers
SELECT channel, '0.0' AS model_version, contact_id, base_user_id, id_offer, prob,
       TIMESTAMPTZ '2025-01-06 00:00:00+00' AS last_update_recommendation
FROM baseline_offers
