-- The search that anchors each reachable user.
-- uses: top_searches
SELECT * EXCLUDE (search_rank) FROM top_searches WHERE search_rank = 1
