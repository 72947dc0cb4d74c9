-- Purchase rates given a wish, beside those given a search.
-- uses: wished_courses, purchases, search_buy_rates
SELECT w.*, w.qtd / w.qtd_full AS prob, coalesce(s.prob, 0.01) AS search_prob
FROM (
    SELECT wished, buy, count(*) AS qtd, CAST(sum(count(*)) OVER (PARTITION BY wished) AS BIGINT) AS qtd_full
    FROM wished_courses JOIN purchases USING (base_user_id)
    GROUP BY wished, buy
) w
LEFT JOIN search_buy_rates s ON s.searched = w.wished AND s.buy = w.buy
