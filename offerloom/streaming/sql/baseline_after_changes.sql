-- The rows that a trial run of the baseline publishes once all offer changes have taken effect.
-- uses: baseline_candidates, cheapest_after_changes, search_buy_rates
SELECT channel, '0.0' AS model_version, contact_id, base_user_id, id_offer, coalesce(prob, 0.01) AS prob,
       TIMESTAMPTZ '2025-01-06 00:00:00+00' AS last_update_recommendation
FROM baseline_candidates c
JOIN cheapest_after_changes o ON o.city = c.city AND o.canonical_course_id IS NOT DISTINCT FROM c.buy
LEFT JOIN search_buy_rates r ON r.searched = c.searched AND r.buy = c.buy
