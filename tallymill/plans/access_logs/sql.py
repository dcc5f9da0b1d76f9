"""DuckDB reference queries for the access log tables and reports."""

_LOG_LINE_PATTERN = (
    r'^(\S+) - - \[(\S+) ([+-]\d+)\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)$'.replace(
        r"\S", r"[^\s\v]"
    )
)

_REQUESTS_CTE = rf"""
matched AS (
    SELECT file_name, line, regexp_matches(line, '{_LOG_LINE_PATTERN}') AS is_match,
           unnest(regexp_extract(line, '{_LOG_LINE_PATTERN}', ['host', 'written', 'zone_offset', 'path', 'digits']))
    FROM access_log_lines
),
typed AS (
    SELECT *, TRY_CAST(digits AS INTEGER) AS bytes,
           CASE WHEN regexp_full_match(written, '\d\d/[A-Z][a-z][a-z]/\d{{4}}:\d\d:\d\d:\d\d')
                 AND written[8:11] <> '0000'
                THEN try_strptime(written, '%d/%b/%Y:%H:%M:%S') END AS local_time
    FROM matched
),
transfers AS (SELECT * FROM typed WHERE is_match AND bytes IS NOT NULL),
requests AS (SELECT *, CAST(local_time AS DATE) AS log_date FROM transfers WHERE local_time IS NOT NULL)"""


def _correlation_sql(cte_name: str) -> str:
    return f"""
WITH {_REQUESTS_CTE},
hosts AS (SELECT CAST(count(*) AS DOUBLE) AS x, CAST(sum(bytes) AS DOUBLE) AS y FROM {cte_name} GROUP BY host),
fit AS (SELECT count(*) AS n_hosts, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r FROM hosts)
SELECT n_hosts, r, r * r AS r2 FROM fit
"""


TRANSFER_CORRELATION = _correlation_sql("transfers")

REQUEST_CORRELATION = _correlation_sql("requests")

REQUESTS_WITHOUT_IDS = f"""
WITH {_REQUESTS_CTE}
SELECT host, local_time AT TIME ZONE 'UTC' AS request_time, path, bytes FROM requests
"""

TIMED_REQUESTS = f"""
WITH {_REQUESTS_CTE},
zoned AS (
    SELECT *, TRY_CAST(zone_offset[2:3] AS INTEGER) AS hh, TRY_CAST(zone_offset[4:5] AS INTEGER) AS mm,
           CASE WHEN zone_offset[1] = '-' THEN -1 ELSE 1 END AS direction
    FROM requests
)
SELECT host, local_time,
       CASE WHEN length(zone_offset) = 5 AND mm < 60 AND hh * 60 + mm <= 18 * 60
            THEN (local_time - to_minutes(direction * (hh * 60 + mm))) AT TIME ZONE 'UTC' END AS utc_time,
       path, bytes
FROM zoned
"""

REJECTED_LINES = f"""
WITH {_REQUESTS_CTE},
judged AS (
    SELECT file_name, line,
           CASE WHEN ends_with(line, '-') AND regexp_matches(line[:-2] || '0', '{_LOG_LINE_PATTERN}') THEN 'no_bytes'
                WHEN NOT is_match THEN 'no_match'
                WHEN local_time IS NULL THEN 'bad_time'
                WHEN bytes IS NULL THEN 'bytes_too_large' END AS reason
    FROM typed
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

TOTAL_TRAFFIC = f"""
WITH {_REQUESTS_CTE}
SELECT count(*) AS n_requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes FROM requests
"""

TRAFFIC_PER_HOST = f"""
WITH {_REQUESTS_CTE}
SELECT host, count(*) AS n_requests, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM requests GROUP BY host
"""

DAILY_TOP_PATHS = f"""
WITH {_REQUESTS_CTE}
SELECT log_date, CAST(row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, path) AS INTEGER) AS place,
       path, count(*) AS n_requests, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(DISTINCT host) AS n_hosts
FROM requests
GROUP BY log_date, path
QUALIFY place <= 10
"""

EXACT_DAILY_HOSTS = f"""
WITH {_REQUESTS_CTE},
days AS (SELECT log_date, count(*) AS n_requests, count(DISTINCT host) AS hosts_that_day FROM requests GROUP BY ALL)
SELECT *, (SELECT count(DISTINCT host) FROM requests WHERE requests.log_date <= days.log_date) AS hosts_so_far
FROM days
"""
