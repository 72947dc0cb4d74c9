-- Per listed course, the share of its searchers and of its wishers who bought it.
-- uses: valid_searches, wished_courses, purchases
WITH buyers AS (
    SELECT DISTINCT buy AS id, base_user_id, true AS bought FROM purchases
), by_search AS (
    SELECT id, count(*) AS n, count(bought) / count(*) AS share
    FROM (SELECT DISTINCT canonical_course_id AS id, base_user_id FROM valid_searches)
    LEFT JOIN buyers USING (id, base_user_id)
    GROUP BY id
), by_wish AS (
    SELECT id, count(*) AS n, count(bought) / count(*) AS share
    FROM (SELECT wished AS id, base_user_id FROM wished_courses) LEFT JOIN buyers USING (id, base_user_id)
    GROUP BY id
)
SELECT id AS canonical_course_id, coalesce(by_search.n, 0) AS n_searchers, coalesce(by_wish.n, 0) AS n_wishers,
       (SELECT count(*) FROM buyers WHERE buyers.id = c.id) AS n_buyers,
       by_search.share AS search_conversion, by_wish.share AS wish_conversion
FROM canonical_courses c LEFT JOIN by_search USING (id) LEFT JOIN by_wish USING (id)
