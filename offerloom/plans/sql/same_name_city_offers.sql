-- Cities and courses whose offers lie in several states.
-- uses: active_offers, cheapest_offers
SELECT city, canonical_course_id, state, count(*) AS n_offers, min(offered_price) AS lowest_price,
       count(*) FILTER (id_offer IN (SELECT id_offer FROM cheapest_offers)) AS n_served
FROM (SELECT DISTINCT * FROM active_offers WHERE canonical_course_id IS NOT NULL)
GROUP BY city, canonical_course_id, state
QUALIFY count(*) OVER (PARTITION BY city, canonical_course_id) > 1
