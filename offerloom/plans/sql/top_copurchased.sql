-- The most bought courses per searched course, by the mean position of their ties.
-- uses: search_buy_rates
SELECT searched, buy, qtd, avg(place) OVER (PARTITION BY searched, qtd) AS mean_rank
FROM (SELECT *, row_number() OVER (PARTITION BY searched ORDER BY qtd DESC) AS place FROM search_buy_rates)
QUALIFY mean_rank <= 4
