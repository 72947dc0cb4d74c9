-- Size, duplicates and density of both training sets.
-- uses: top_searches, user_wishes
WITH counts(origin, n_rows, n_pairs, n_users, n_courses) AS (
    SELECT 'searches', count(*), count(DISTINCT (base_user_id, canonical_course_id)),
           count(DISTINCT base_user_id), count(DISTINCT canonical_course_id)
    FROM top_searches
    UNION ALL
    SELECT 'wishes', count(*), count(DISTINCT (base_user_id, canonical_course_id)),
           count(DISTINCT base_user_id), count(DISTINCT canonical_course_id)
    FROM user_wishes
)
SELECT origin, n_rows, n_pairs, n_rows - n_pairs AS n_duplicates, n_users, n_courses,
       100 * n_pairs / nullif(n_users * n_courses, 0) AS density_pct
FROM counts
