-- The rates of all rows, beside each pair's count from the rows before October 2024.
-- uses: search_buy_rates, valid_searches, purchase_lines
WITH old_searches AS (
    SELECT DISTINCT base_user_id, canonical_course_id AS searched
    FROM valid_searches WHERE created_at IS NULL OR created_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
), old_purchases AS (
    SELECT DISTINCT global_user_id, base_user_id, buy
    FROM purchase_lines WHERE created_at IS NULL OR created_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
), old_counts AS (
    SELECT searched, buy, count(*) AS n FROM old_searches JOIN old_purchases USING (base_user_id) GROUP BY searched, buy
)
SELECT searched, buy, coalesce(n, 0) AS qtd_before, qtd, qtd_full, prob
FROM search_buy_rates LEFT JOIN old_counts USING (searched, buy)
