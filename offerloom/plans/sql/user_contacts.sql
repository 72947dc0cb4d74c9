-- The one contact of each reachable user.
-- uses: channel_contacts
SELECT base_user_id, contact_id, channel
FROM channel_contacts
WHERE base_user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY base_user_id ORDER BY channel = 'email', contact_id) = 1
