-- Current recipients whose contact is no longer the one that would be chosen for them.
-- uses: latest_runs, channel_contacts, user_contacts
SELECT r.model_version, r.base_user_id, r.channel, r.contact_id,
       CASE WHEN o.base_user_id IS NULL THEN 'unowned'
            WHEN o.base_user_id = r.base_user_id THEN 'superseded'
            ELSE 'other_owner' END AS reason,
       u.channel AS new_channel, u.contact_id AS new_contact_id
FROM (SELECT DISTINCT model_version, base_user_id, channel, contact_id FROM latest_runs) r
ANTI JOIN user_contacts USING (base_user_id, channel, contact_id)
LEFT JOIN channel_contacts o ON o.channel = r.channel AND o.contact_id = r.contact_id
LEFT JOIN user_contacts u ON u.base_user_id = r.base_user_id
