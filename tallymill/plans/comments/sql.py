"""Comment tables and reports in DuckDB SQL."""

from tallymill.plans.words.sql import WORD_SEPARATOR_PATTERN


def _extract_string(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END AS {field}"


def _extract_text(field: str) -> str:
    return f"doc ->> '$.{field}' AS {field}"


def _extract_integer(field: str) -> str:
    value = f"(doc ->> '$.{field}')"
    return f"CASE WHEN regexp_full_match({value}, '[+-]?[0-9]+') THEN TRY_CAST({value} AS BIGINT) END AS {field}"


def _extract_boolean(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'BOOLEAN' THEN (doc ->> '$.{field}') = 'true' END AS {field}"


_COMMENTS_CTE = f"""
docs AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS doc
    FROM comment_lines
),
fields AS (
    SELECT *, {_extract_string("subreddit")}, {_extract_integer("score")}, {_extract_string("author")}, {_extract_string("id")},
           {_extract_string("parent_id")}, {_extract_string("body")}, {_extract_integer("retrieved_on")}
    FROM docs
),
comments AS (SELECT * FROM fields WHERE subreddit IS NOT NULL AND score IS NOT NULL),
rated AS (
    SELECT *, score / (sum(score) OVER forum / count(*) OVER forum) AS relative_score, max(score) OVER forum AS best
    FROM comments
    WINDOW forum AS (PARTITION BY subreddit)
    QUALIFY sum(score) OVER forum > 0
)"""

TYPED_COMMENTS = f"""
WITH {_COMMENTS_CTE}
SELECT {_extract_boolean("archived")}, {_extract_text("author")}, {_extract_text("author_flair_css_class")}, {_extract_text("author_flair_text")},
       {_extract_text("body")}, {_extract_integer("controversiality")}, {_extract_text("created_utc")}, {_extract_text("distinguished")},
       {_extract_integer("downs")}, {_extract_text("edited")}, {_extract_integer("gilded")}, {_extract_text("id")}, {_extract_text("link_id")},
       {_extract_text("name")}, {_extract_text("parent_id")}, retrieved_on, score, {_extract_boolean("score_hidden")}, subreddit,
       {_extract_text("subreddit_id")}, {_extract_integer("ups")}
FROM comments
"""

UNUSABLE_LINES = f"""
WITH {_COMMENTS_CTE}
SELECT file_name, line,
       CASE WHEN doc IS NULL THEN 'not_json_object' WHEN subreddit IS NULL THEN 'bad_subreddit' ELSE 'bad_score' END
           AS reason
FROM fields
WHERE subreddit IS NULL OR score IS NULL
"""

COMMENTS_BY_SIGN = f"""
WITH {_COMMENTS_CTE}
SELECT subreddit, score, author, CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS side
FROM comments
WHERE subreddit LIKE '%e%'
"""

RELATIVE_SCORES = (
    f"WITH {_COMMENTS_CTE} SELECT subreddit, author, relative_score FROM rated"
)

BEST_COMMENTS = f"WITH {_COMMENTS_CTE} SELECT subreddit, id, author, score, relative_score FROM rated WHERE score = best"

AUTHOR_RATINGS = f"""
WITH {_COMMENTS_CTE}
SELECT author, count(*) AS n_comments, count(DISTINCT subreddit) AS n_subreddits,
       avg(relative_score) AS mean_relative, max(relative_score) AS best_relative
FROM rated
WHERE author IS NOT NULL
GROUP BY author
"""

THREAD_DEPTHS = f"""
WITH RECURSIVE {_COMMENTS_CTE},
replies AS (SELECT DISTINCT id, parent_id FROM fields WHERE id IS NOT NULL),
reached(id, depth) USING KEY (id) AS (
    SELECT DISTINCT id, 1 FROM replies WHERE starts_with(parent_id, 't3_')
    UNION ALL
    SELECT DISTINCT replies.id, reached.depth + 1
    FROM reached JOIN replies ON replies.parent_id = 't1_' || reached.id
    WHERE replies.id NOT IN (SELECT id FROM recurring.reached)
)
SELECT id, depth FROM (SELECT DISTINCT id FROM replies) LEFT JOIN reached USING (id)
"""

LATEST_CRAWLS = f"""
WITH {_COMMENTS_CTE}
SELECT id, subreddit, author, score, retrieved_on
FROM comments
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, score DESC, subreddit DESC, author DESC NULLS LAST
) = 1
"""

SUBREDDIT_COUNTS_AND_AVERAGES = f"""
WITH {_COMMENTS_CTE}
SELECT subreddit, count(*) AS n, sum(score) / count(*) AS average FROM comments GROUP BY subreddit
"""

SUBREDDIT_AVERAGES = f"SELECT subreddit, average FROM ({SUBREDDIT_COUNTS_AND_AVERAGES})"

AVERAGES_BY_DELIVERY = f"""
WITH {_COMMENTS_CTE},
totals AS (
    SELECT DISTINCT file_name[10:16] AS delivery, subreddit, count(*) OVER so_far AS n, sum(score) OVER so_far AS total
    FROM comments
    WINDOW so_far AS (PARTITION BY subreddit ORDER BY file_name[10:16])
)
SELECT delivery, subreddit, n, TRY_CAST(total AS BIGINT) AS score_sum, total / n AS average FROM totals
"""

TOP_WORDS = f"""
WITH {_COMMENTS_CTE},
counted AS (
    SELECT subreddit, lower(piece) AS word, count(*) AS n
    FROM (SELECT subreddit, unnest(regexp_split_to_array(body, '{WORD_SEPARATOR_PATTERN}')) AS piece FROM comments)
    WHERE piece <> ''
    GROUP BY ALL
)
SELECT subreddit, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY n DESC, word) AS INTEGER) AS place, word, n
FROM counted
QUALIFY place <= 10
"""
