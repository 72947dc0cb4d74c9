-- The baseline's offers, with the course behind each.
-- uses: baseline_candidates, cheapest_offers, search_buy_rates
SELECT base_user_id, contact_id, channel, id_offer, c.buy, coalesce(prob, 0.01) AS prob
FROM baseline_candidates c
JOIN cheapest_offers o ON o.city = c.city AND o.canonical_course_id IS NOT DISTINCT FROM c.buy
LEFT JOIN search_buy_rates r ON r.searched = c.searched AND r.buy = c.buy
