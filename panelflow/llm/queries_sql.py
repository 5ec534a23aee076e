"""DuckDB equivalents of the queries in `panelflow.llm.queries` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[0-9a-z\x{{80}}-\x{{10ffff}}]+') AS words"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS} FROM documents), windows AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[place + 1 : place + 10], ' ')
                   FOR place IN range(greatest(len(words) - 9, 1))]) AS run
    FROM (SELECT item_id, {_WORDS} FROM benchmark) WHERE len(words) > 0
), runs AS (
    SELECT doc_id, place, size, string_agg(word, ' ') OVER (PARTITION BY doc_id, size
               ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts),
         (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM runs JOIN windows USING (size, run)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
