-- Recipients, buyers and converted users per run and channel.
-- uses: orders_after_runs
SELECT model_version, last_update_recommendation AS run_time, channel,
       count(DISTINCT base_user_id) AS n_users,
       count(DISTINCT base_user_id) FILTER (order_id IS NOT NULL) AS n_buyers,
       count(DISTINCT base_user_id) FILTER (bought) AS n_converted,
       n_converted / n_users AS conversion
FROM orders_after_runs
GROUP BY model_version, last_update_recommendation, channel
