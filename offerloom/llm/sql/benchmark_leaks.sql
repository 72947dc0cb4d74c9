-- Every document with each benchmark item of whose five-word shingles it contains at least 80%.
-- A shorter item is one shingle, which is sought among the n-grams of its own length.
WITH worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), shingles AS (
    SELECT DISTINCT doc_id, item_id,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM worded, widths WHERE item_id IS NULL OR width = least(len(words), 5)
), items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size FROM shingles WHERE item_id IS NOT NULL
)
SELECT doc_id, items.item_id, count(*) AS n_shared, size AS n_item_shingles, count(*) / size AS containment
FROM shingles JOIN items USING (shingle)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, items.item_id, size
HAVING 5 * count(*) >= 4 * size
