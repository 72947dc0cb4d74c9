-- Contacts that several users gave.
-- uses: contact_claims, user_contacts
SELECT channel, contact_id, min(base_user_id) AS owner_id, count(*) AS n_users,
       count(*) FILTER (base_user_id NOT IN (SELECT base_user_id FROM user_contacts)) AS n_unreachable
FROM contact_claims
WHERE base_user_id IS NOT NULL
GROUP BY channel, contact_id
HAVING count(*) > 1
