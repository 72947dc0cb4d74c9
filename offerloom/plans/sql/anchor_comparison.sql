-- How often buyers bought the course of their first, their newest and their most repeated search.
-- uses: valid_searches, newest_search, purchases
WITH anchors AS (
    SELECT 'first' AS method, base_user_id, min(canonical_course_id) AS buy FROM valid_searches GROUP BY base_user_id
    UNION ALL
    SELECT 'newest', base_user_id, canonical_course_id FROM newest_search
    UNION ALL
    SELECT 'most_repeated', base_user_id, canonical_course_id
    FROM valid_searches
    GROUP BY base_user_id, canonical_course_id
    QUALIFY row_number() OVER (PARTITION BY base_user_id ORDER BY count(*) DESC, canonical_course_id) = 1
)
SELECT method, count(base_user_id) AS n_users, count(hit) AS n_hits, n_hits / nullif(n_users, 0) AS hit_rate
FROM (VALUES ('first'), ('newest'), ('most_repeated')) methods(method)
LEFT JOIN (SELECT * FROM anchors SEMI JOIN purchases USING (base_user_id)) USING (method)
LEFT JOIN (SELECT DISTINCT base_user_id, buy, true AS hit FROM purchases) USING (base_user_id, buy)
GROUP BY method
