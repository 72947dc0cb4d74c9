-- Each course's four nearest by the overlap of their searchers.
-- uses: valid_searches
WITH audiences AS (
    SELECT base_user_id, canonical_course_id AS course, count(*) OVER (PARTITION BY canonical_course_id) AS n
    FROM valid_searches
    GROUP BY base_user_id, canonical_course_id
), shared AS (
    SELECT a.course AS canonical_course_id, b.course AS similar_course_id, count(*) AS n_shared,
           count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.base_user_id = b.base_user_id AND a.course != b.course
    GROUP BY a.course, b.course, a.n, b.n
)
SELECT canonical_course_id, CAST(row_number() OVER nearest_first AS INTEGER) AS slot,
       similar_course_id, n_shared, jaccard
FROM shared
WINDOW nearest_first AS (PARTITION BY canonical_course_id ORDER BY jaccard DESC, similar_course_id)
QUALIFY slot <= 4
