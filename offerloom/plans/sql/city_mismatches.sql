-- Typed cities that match no known city, with the one probably meant.
-- uses: valid_searches
SELECT city, n_searches, n_users, min(name) AS suggested_city
FROM (
    SELECT city, count(*) AS n_searches, count(DISTINCT base_user_id) AS n_users
    FROM valid_searches ANTI JOIN cities ON name = city
    WHERE city IS NOT NULL
    GROUP BY city
)
LEFT JOIN cities ON trim(lower(strip_accents(name)), ' ') = trim(lower(strip_accents(city)), ' ')
GROUP BY city, n_searches, n_users
