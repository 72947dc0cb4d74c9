-- Every contact with its owner.
-- uses: contact_claims
SELECT channel, contact_id, min(base_user_id) AS base_user_id
FROM contact_claims
GROUP BY channel, contact_id
