-- The baseline's offers for each valid search of a reachable user.
-- uses: valid_searches, user_contacts, top_copurchased, search_buy_rates, cheapest_offers
SELECT s.id AS search_id, id_offer, base_user_id, contact_id, channel, buy, prob
FROM valid_searches s
JOIN user_contacts USING (base_user_id)
JOIN top_copurchased t ON t.searched = s.canonical_course_id
JOIN search_buy_rates USING (searched, buy)
JOIN cheapest_offers o ON o.city = s.city AND o.canonical_course_id = t.buy
