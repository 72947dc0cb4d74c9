-- The cheapest offers of every wished course in every wished city, once per wished course.
-- uses: user_wishes, wish_interactions, cheapest_offers, search_buy_rates
WITH offered AS MATERIALIZED (
    SELECT base_user_id, contact_id, city, canonical_course_id, channel, id_offer
    FROM (SELECT DISTINCT base_user_id, contact_id, channel, city FROM user_wishes)
    JOIN wish_interactions USING (base_user_id)
    JOIN cheapest_offers USING (city, canonical_course_id)
)
SELECT o.*, anchor.canonical_course_id AS searched, coalesce(prob, 0.01) AS prob
FROM offered o
JOIN wish_interactions anchor USING (base_user_id)
LEFT JOIN search_buy_rates r ON r.searched = anchor.canonical_course_id AND r.buy = o.canonical_course_id
