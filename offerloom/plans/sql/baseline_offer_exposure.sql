-- The users that the baseline sends to each cheapest offer.
-- uses: cheapest_offers, baseline_offers
SELECT id_offer, city, canonical_course_id, count(base_user_id) AS n_users,
       count(*) FILTER (channel = 'whatsapp') AS n_whatsapp, coalesce(sum(prob), 0) AS expected_purchases
FROM cheapest_offers LEFT JOIN baseline_offers USING (id_offer)
GROUP BY id_offer, city, canonical_course_id
