-- The share of each bought course among the pairs of a searched course.
-- uses: search_buy_pairs
SELECT *, qtd / qtd_full AS prob
FROM (SELECT searched, buy, count(*) AS qtd FROM search_buy_pairs GROUP BY searched, buy)
JOIN (SELECT searched, count(*) AS qtd_full FROM search_buy_pairs GROUP BY searched) USING (searched)
