-- Digests of every conversation. A turn's markers take 23 characters, the joint before a further text 8, an escape 1.
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), placed AS (
    SELECT *, row_number() OVER turns AS place, role = lag(role) OVER turns AS continues
    FROM filled WINDOW turns AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
), sized AS (
    SELECT *, if(continues, 8, 23 + length(role)) + length(text) + len(regexp_extract_all(
        text, '\\|</?s>|\[/?INST\]|<\|(turn|text|more|end|im_start|im_end|endoftext)\|>')) AS size
    FROM placed
)
SELECT conv_id,
       count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
       CAST(sum(if(role = 'assistant', length(text), 0)) AS BIGINT) AS loss_chars,
       sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY place)) AS loss_sha256,
       CAST(sum(size) AS BIGINT) AS formatted_chars
FROM sized GROUP BY conv_id
