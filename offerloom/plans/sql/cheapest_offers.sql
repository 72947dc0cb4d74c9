-- The cheapest active offers of each city and course.
-- uses: ranked_offers
SELECT * EXCLUDE (price_rank) FROM ranked_offers WHERE price_rank = 1
