"""Token and word counts in DuckDB SQL."""

WORD_SEPARATOR_PATTERN = r"[[:punct:] \t\n\v\f\r]+"

TOKEN_COUNTS = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents)
WHERE word <> ''
GROUP BY word
"""

WORD_OCCURRENCES = f"""
SELECT doc_id, lower(piece) AS word
FROM (SELECT doc_id, unnest(regexp_split_to_array(text, '{WORD_SEPARATOR_PATTERN}')) AS piece FROM documents)
WHERE piece <> ''
"""

WORD_COUNTS = f"SELECT word, count(*) AS n FROM ({WORD_OCCURRENCES}) GROUP BY word"
