-- Users by where they drop out of the baseline job.
-- uses: user_contacts, first_search, baseline_candidates, baseline_offers
SELECT outcome, count(*) AS n_users, count(*) / sum(count(*)) OVER () AS user_share
FROM (
    SELECT CASE WHEN id NOT IN (SELECT base_user_id FROM user_contacts) THEN 'unreachable'
                WHEN id NOT IN (SELECT base_user_id FROM first_search) THEN 'no_search'
                WHEN id IN (SELECT base_user_id FROM first_search WHERE city IS NULL) THEN 'no_city'
                WHEN id IN (SELECT base_user_id FROM baseline_offers WHERE buy IS NOT NULL) THEN 'served'
                WHEN id IN (SELECT base_user_id FROM baseline_offers) THEN 'served_unknown_course'
                WHEN id IN (SELECT base_user_id FROM baseline_candidates WHERE buy IS NULL) THEN 'no_course'
                ELSE 'no_offer' END AS outcome
    FROM (SELECT DISTINCT base_user_id AS id FROM users WHERE base_user_id IS NOT NULL)
)
GROUP BY outcome
