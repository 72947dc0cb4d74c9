-- Every user with their contact, their first search, and how many courses they searched, bought and both.
-- uses: user_contacts, ranked_searches, search_history, purchases
WITH accounts AS (
    SELECT base_user_id, count(DISTINCT global_user_id) AS n_identities
    FROM users WHERE base_user_id IS NOT NULL GROUP BY base_user_id
), first_searches AS (
    SELECT base_user_id, canonical_course_id AS first_course_id, city AS first_city
    FROM ranked_searches WHERE search_rank = 1
), searchers AS (
    SELECT base_user_id, count(*) AS n_searched FROM search_history GROUP BY base_user_id
), buyers AS (
    SELECT p.base_user_id, count(DISTINCT buy) AS n_bought, count(DISTINCT searched) AS n_both
    FROM purchases p LEFT JOIN search_history s ON s.base_user_id = p.base_user_id AND searched = buy
    GROUP BY p.base_user_id
)
SELECT base_user_id, n_identities, contact_id, channel, first_course_id, first_city,
       coalesce(n_searched, 0) AS n_searched, coalesce(n_bought, 0) AS n_bought,
       coalesce(n_both, 0) AS n_searched_and_bought
FROM accounts
LEFT JOIN user_contacts USING (base_user_id)
LEFT JOIN first_searches USING (base_user_id)
LEFT JOIN searchers USING (base_user_id)
LEFT JOIN buyers USING (base_user_id)
