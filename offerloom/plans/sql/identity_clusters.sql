-- Every user with the cluster that shared identities and contacts chain them to.
-- uses: contact_claims
WITH RECURSIVE spokes AS (
    SELECT base_user_id AS a, min(base_user_id) OVER (PARTITION BY global_user_id) AS b
    FROM users WHERE base_user_id IS NOT NULL
    UNION
    SELECT base_user_id, min(base_user_id) OVER (PARTITION BY channel, contact_id)
    FROM contact_claims WHERE base_user_id IS NOT NULL
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached(origin, base_user_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) >= a
    UNION
    SELECT origin, b FROM reached JOIN links ON a = base_user_id
)
SELECT base_user_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY base_user_id
