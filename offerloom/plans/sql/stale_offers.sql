-- Current recommendations whose offer is not a cheapest one.
-- uses: latest_runs, ranked_offers, cheapest_offers
SELECT model_version, base_user_id, id_offer,
       CASE WHEN o.id IS NULL THEN 'gone'
            WHEN o.id IN (SELECT id_offer FROM ranked_offers) THEN 'undercut'
            ELSE 'inactive' END AS reason,
       (SELECT min(x.id_offer) FROM cheapest_offers x
        WHERE x.canonical_course_id = c.canonical_course_id AND x.city = p.city) AS replacement_offer
FROM (SELECT DISTINCT model_version, base_user_id, id_offer FROM latest_runs ANTI JOIN cheapest_offers USING (id_offer))
LEFT JOIN offers o ON o.id = id_offer
LEFT JOIN courses c ON c.id = o.course_id
LEFT JOIN campuses p ON p.id = c.campus_id
