-- Bought user-offer pairs by the first rule that shuts them out, for each source of a user's cities.
-- uses: paid_orders, user_contacts, first_search, top_searches, user_wishes, ranked_offers
WITH pairs AS (
    SELECT DISTINCT base_user_id, offer_id FROM paid_orders JOIN line_items USING (order_id)
    WHERE base_user_id IS NOT NULL AND offer_id IS NOT NULL
), places AS (
    SELECT city_source, base_user_id, list(city) AS own_cities FROM (
        SELECT 'first_search' AS city_source, base_user_id, city FROM first_search
        UNION SELECT 'top_searches', base_user_id, city FROM top_searches
        UNION SELECT 'user_wishes', base_user_id, city FROM user_wishes
    ) WHERE city IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT city_source,
           CASE WHEN channel IS NULL THEN 'unreachable'
                WHEN own_cities IS NULL THEN 'no_city'
                WHEN price_rank IS NULL THEN 'inactive'
                WHEN NOT list_contains(own_cities, city) THEN 'other_city'
                WHEN price_rank > 1 THEN 'dearer'
                ELSE 'recommendable' END AS outcome
    FROM (SELECT *, unnest(['first_search', 'top_searches', 'user_wishes']) AS city_source FROM pairs)
    LEFT JOIN user_contacts USING (base_user_id)
    LEFT JOIN places USING (city_source, base_user_id)
    LEFT JOIN ranked_offers ON id_offer = offer_id
)
SELECT city_source, outcome, count(*) AS n_pairs, count(*) / (SELECT count(*) FROM pairs) AS pair_share
FROM judged GROUP BY city_source, outcome
