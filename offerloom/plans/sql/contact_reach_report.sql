-- Users by the channel that reaches them, or by why none does.
-- uses: user_contacts, contact_claims
SELECT status, count(*) AS n_users, count(*) / sum(count(*)) OVER () AS user_share
FROM (
    SELECT CASE WHEN channel IS NOT NULL THEN channel
                WHEN base_user_id IN (SELECT base_user_id FROM contact_claims) THEN 'shared_only'
                ELSE 'no_contact' END AS status
    FROM (SELECT DISTINCT base_user_id FROM users WHERE base_user_id IS NOT NULL)
    LEFT JOIN user_contacts USING (base_user_id)
)
GROUP BY status
