-- The cheapest offers of each user's first-searched course in their top cities.
-- uses: first_search, top_searches, cheapest_offers, search_buy_rates
SELECT DISTINCT f.base_user_id, f.contact_id, o.city, o.canonical_course_id, f.channel, id_offer,
       f.canonical_course_id AS searched, coalesce(prob, 0.01) AS prob
FROM first_search f
JOIN top_searches t USING (base_user_id)
JOIN cheapest_offers o ON o.city = t.city AND o.canonical_course_id = f.canonical_course_id
LEFT JOIN search_buy_rates r ON r.searched = f.canonical_course_id AND r.buy = f.canonical_course_id
