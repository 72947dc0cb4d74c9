-- The baseline and the best sellers as of 15 July 2024, against later purchases.
-- uses: valid_searches, purchase_lines, user_contacts
WITH early_searches AS (
    SELECT DISTINCT base_user_id, canonical_course_id AS searched
    FROM valid_searches WHERE created_at < TIMESTAMPTZ '2024-07-15 00:00:00+00'
), early_purchases AS (
    SELECT DISTINCT global_user_id, base_user_id, buy
    FROM purchase_lines WHERE created_at < TIMESTAMPTZ '2024-07-15 00:00:00+00'
), later AS (
    SELECT DISTINCT base_user_id, buy, true AS hit
    FROM purchase_lines WHERE created_at >= TIMESTAMPTZ '2024-07-15 00:00:00+00'
), judged AS (
    SELECT base_user_id, min(searched) AS searched
    FROM early_searches SEMI JOIN user_contacts USING (base_user_id) SEMI JOIN later USING (base_user_id)
    GROUP BY base_user_id
), placed AS (
    SELECT searched, buy, count(*) AS qtd, row_number() OVER (PARTITION BY searched ORDER BY count(*) DESC) AS place
    FROM early_searches JOIN early_purchases USING (base_user_id)
    GROUP BY searched, buy
), model AS (
    SELECT searched, buy FROM placed QUALIFY avg(place) OVER (PARTITION BY searched, qtd) <= 4
), best_sellers AS (
    SELECT buy FROM early_purchases GROUP BY buy ORDER BY count(DISTINCT base_user_id) DESC, buy LIMIT 4
), proposals AS (
    SELECT 'baseline' AS method, base_user_id, buy FROM judged JOIN model USING (searched)
    UNION ALL
    SELECT 'popular', base_user_id, buy FROM judged, best_sellers
)
SELECT *, n_hits / nullif(4 * n_users, 0) AS precision_at_4
FROM (
    SELECT method, (SELECT count(*) FROM judged) AS n_users, count(buy) AS n_candidates, count(hit) AS n_hits
    FROM (VALUES ('baseline'), ('popular')) methods(method)
    LEFT JOIN proposals USING (method)
    LEFT JOIN later USING (base_user_id, buy)
    GROUP BY method
)
