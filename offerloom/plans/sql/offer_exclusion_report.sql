-- Offers by what keeps them from being recommended.
-- uses: cheapest_offers
SELECT status, count(*) AS n_offers, count(*) - count(offered_price) AS n_unpriced
FROM (
    SELECT offered_price,
           CASE WHEN NOT coalesce(enabled, false) THEN 'disabled'
                WHEN NOT coalesce(visible, false) THEN 'hidden'
                WHEN coalesce(restricted, true) THEN 'restricted'
                WHEN c.id IS NULL THEN 'no_course'
                WHEN p.id IS NULL THEN 'no_campus'
                WHEN NOT EXISTS (SELECT 1 FROM cities t WHERE t.name = p.city AND t.state = p.state) THEN 'no_city'
                WHEN o.id IN (SELECT id_offer FROM cheapest_offers) THEN 'cheapest'
                ELSE 'undercut' END AS status
    FROM offers o
    LEFT JOIN courses c ON c.id = o.course_id
    LEFT JOIN campuses p ON p.id = c.campus_id
)
GROUP BY status
