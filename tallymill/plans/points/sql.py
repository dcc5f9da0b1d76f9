"""DuckDB SQL equivalents of the point parsing and regression queries."""

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_POINTS_CTE = f"""
numbers AS (
    SELECT topic_partition, msg_offset, msg_time, TRY_CAST(f[1] AS DOUBLE) AS x, TRY_CAST(f[2] AS DOUBLE) AS y,
           to_timestamp(floor(epoch(msg_time) / 600) * 600) AS period_start
    FROM (SELECT *, string_split(try(decode(payload)), ' ') AS f FROM xy_messages)
    WHERE regexp_full_match(f[1], '{_NUMBER_PATTERN}') AND regexp_full_match(f[2], '{_NUMBER_PATTERN}')
),
points AS (SELECT * FROM numbers WHERE isfinite(x) AND isfinite(y))"""

REGRESSION_COLUMNS = """
count(*) AS n,
CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept"""

CORRELATION_COLUMN = (
    "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r"
)

DISTINCT_POINTS = f"WITH {_POINTS_CTE} SELECT DISTINCT topic_partition, msg_offset, msg_time, x, y FROM points"

OVERALL_LINE = f"WITH {_POINTS_CTE} SELECT {REGRESSION_COLUMNS} FROM points"

LINES_PER_PARTITION = f"""
WITH {_POINTS_CTE} SELECT topic_partition, {REGRESSION_COLUMNS}, {CORRELATION_COLUMN} FROM points GROUP BY topic_partition
"""

LINES_PER_PERIOD = f"WITH {_POINTS_CTE} SELECT period_start, {REGRESSION_COLUMNS} FROM points GROUP BY period_start"

CONVERGENCE = f"""
WITH {_POINTS_CTE},
ends AS (SELECT DISTINCT period_start + INTERVAL 10 MINUTE AS period_end FROM points)
SELECT period_end, {REGRESSION_COLUMNS} FROM ends JOIN points ON msg_time < period_end GROUP BY period_end
"""
