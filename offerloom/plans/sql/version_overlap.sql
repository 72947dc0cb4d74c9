-- What the newest runs of every two versions share.
-- uses: latest_runs
WITH sets AS (
    SELECT DISTINCT model_version, base_user_id, id_offer FROM latest_runs
), sizes AS (
    SELECT model_version, count(*) AS n FROM sets GROUP BY model_version
), pairs AS (
    SELECT a.model_version AS version_a, b.model_version AS version_b, a.n AS n_a, b.n AS n_b
    FROM sizes a JOIN sizes b ON a.model_version < b.model_version
), meetings AS (
    SELECT a.model_version AS version_a, b.model_version AS version_b, base_user_id, a.id_offer = b.id_offer AS same
    FROM sets a JOIN sets b USING (base_user_id)
)
SELECT version_a, version_b, n_a, n_b, count(*) FILTER (same) AS n_shared,
       count(DISTINCT base_user_id) AS n_shared_users, n_shared / (n_a + n_b - n_shared) AS jaccard
FROM pairs LEFT JOIN meetings USING (version_a, version_b)
GROUP BY version_a, version_b, n_a, n_b
