"""Corpus queries that can be expressed in DuckDB SQL."""

DUPLICATE_PASSAGE_WORDS = r"""
WITH split AS (
    SELECT row_number() OVER () AS number, doc_id, regexp_extract_all(coalesce(text, ''), '[^ \x09-\x0D]+') AS words
    FROM documents
),
placed AS MATERIALIZED (
    SELECT number, doc_id, len(words) AS n_words,
           unnest(words || [NULL]) AS word, unnest(range(len(words) + 1)) AS place
    FROM split
),
windows AS (
    SELECT *, CASE WHEN place + 50 <= n_words THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY number ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM covered
GROUP BY number, doc_id, n_words
"""

RESPONSES_AND_REVISITS = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[start:start + 4])::INT + 1] FOR start IN range(1, 161, 5)],
           ''
       ) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""
