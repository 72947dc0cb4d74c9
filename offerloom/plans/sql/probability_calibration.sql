-- Stated probabilities against purchases, per version and band.
-- uses: orders_after_runs
SELECT model_version, CAST(least(floor(10 * prob), 9) AS INTEGER) AS prob_band, count(*) AS n_recommended,
       count(*) FILTER (bought) AS n_bought, avg(prob) AS mean_prob, n_bought / n_recommended AS bought_share
FROM (
    SELECT model_version, max(prob) AS prob, bool_or(bought) AS bought
    FROM orders_after_runs
    WHERE prob BETWEEN 0 AND 1
    GROUP BY model_version, last_update_recommendation, base_user_id, id_offer
)
GROUP BY model_version, prob_band
