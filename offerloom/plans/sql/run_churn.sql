-- User-offer pairs kept, added and dropped from each run to the next.
WITH sets AS (
    SELECT DISTINCT model_version, last_update_recommendation AS run_time, base_user_id, id_offer
    FROM past_recommendations
), runs AS (
    SELECT model_version, run_time, count(*) AS n, lag(run_time) OVER earlier AS previous_run_time,
           lag(count(*), 1, 0) OVER earlier AS n_before
    FROM sets
    GROUP BY model_version, run_time
    WINDOW earlier AS (PARTITION BY model_version ORDER BY run_time)
), common AS (
    SELECT model_version, a.run_time, b.run_time AS previous_run_time, count(*) AS n_common
    FROM sets a JOIN sets b USING (model_version, base_user_id, id_offer)
    GROUP BY ALL
)
SELECT model_version, run_time, previous_run_time, coalesce(n_common, 0) AS n_kept,
       n - n_kept AS n_added, n_before - n_kept AS n_dropped
FROM runs LEFT JOIN common USING (model_version, run_time, previous_run_time)
