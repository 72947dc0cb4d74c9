-- Every contact with every user, known or not, whose identity gave it.
SELECT 'whatsapp' AS channel, phone_id AS contact_id, base_user_id
FROM leads JOIN users USING (global_user_id)
WHERE phone_id IS NOT NULL
UNION
SELECT 'email', email_address_id, base_user_id
FROM leads JOIN users USING (global_user_id)
WHERE email_address_id IS NOT NULL
