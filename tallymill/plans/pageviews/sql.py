"""DuckDB SQL equivalents of the page view tables and reports."""

_VIEWS = """
split AS (
    SELECT string_split(line, ' ') AS f, starts_with(file_name, 'timed/') AS timed,
           string_split(file_name, '/')[-1] AS base_name
    FROM pageview_lines
    WHERE starts_with(file_name, 'timed/') OR starts_with(file_name, 'hourly/')
),
counts AS (
    SELECT timed, f[1] AS slot, CASE WHEN timed THEN f[1][1:11] ELSE base_name[12:22] END AS hour_key,
           f[-4] AS language, f[-3] AS title, TRY_CAST(f[-2] AS BIGINT) AS views, TRY_CAST(f[-1] AS BIGINT) AS bytes
    FROM split
    WHERE len(f) = CASE WHEN timed THEN 5 ELSE 4 END AND NOT list_contains(f, '')
      AND regexp_full_match(f[-2], '[0-9]{1,18}') AND regexp_full_match(f[-1], '[0-9]{1,18}')
),
articles AS (SELECT * FROM counts WHERE title <> 'Main_Page' AND NOT starts_with(title, 'Special:')),
english AS (SELECT * FROM articles WHERE language = 'en')"""

TYPED_VIEWS = (
    f"WITH {_VIEWS} SELECT hour_key, language, title, views, bytes FROM counts"
)

UNUSABLE_LINES = """
WITH split AS (
    SELECT *, string_split(line, ' ') AS f,
           CASE WHEN starts_with(file_name, 'timed/') THEN 5 WHEN starts_with(file_name, 'hourly/') THEN 4 END AS width
    FROM pageview_lines
)
SELECT file_name, line, CASE WHEN width IS NULL THEN 'unknown_layout' ELSE 'bad_fields' END AS reason
FROM split
WHERE (len(f) = width AND NOT list_contains(f, '')
       AND regexp_full_match(f[-2], '[0-9]{1,18}') AND regexp_full_match(f[-1], '[0-9]{1,18}')) IS NOT TRUE
"""

MAX_VIEWS_PER_SLOT = f"WITH {_VIEWS} SELECT slot, max(views) AS max_views FROM english WHERE timed GROUP BY slot"

TOP_PAGE_PER_SLOT = f"""
WITH {_VIEWS}
SELECT slot, views, title FROM english WHERE timed
QUALIFY row_number() OVER (PARTITION BY slot ORDER BY views DESC, title DESC) = 1
"""

TOP_PAGE_PER_HOUR = f"""
WITH {_VIEWS}
SELECT hour_key, views, title FROM english WHERE NOT timed
QUALIFY row_number() OVER (PARTITION BY hour_key ORDER BY views DESC, title DESC) = 1
"""

TOP_PAGES_WITH_TIES = f"""
WITH {_VIEWS}
SELECT hour_key, title, views FROM english WHERE NOT timed QUALIFY views = max(views) OVER (PARTITION BY hour_key)
"""

DAILY_TOP_PAGES = f"""
WITH {_VIEWS},
totals AS (
    SELECT hour_key[1:8] AS day_key, language, title, CAST(sum(views) AS BIGINT) AS views
    FROM articles WHERE NOT timed GROUP BY ALL
)
SELECT day_key, language,
       CAST(row_number() OVER (PARTITION BY day_key, language ORDER BY views DESC, title) AS INTEGER) AS place,
       title, views
FROM totals
QUALIFY place <= 10
"""
