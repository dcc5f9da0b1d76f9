"""Weather tables and reports in DuckDB SQL."""

RECORDS_CTE = """
split AS (SELECT file_name, line, list_transform(string_split(line, ','), lambda x: nullif(x, '')) AS f
          FROM observation_lines),
fields AS (
    SELECT file_name, line, len(f) AS n_fields, f[1] AS station, f[2] AS written_date, f[3] AS observation,
           CASE WHEN regexp_full_match(f[2], '[0-9]{8}') AND f[2] >= '0001'
                THEN CAST(try_strptime(f[2][1:4] || '-' || f[2][5:6] || '-' || f[2][7:8], '%Y-%m-%d') AS DATE)
           END AS obs_date,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS obs_value,
           f[5] AS mflag, f[6] AS qflag, f[7] AS sflag, f[8] AS obstime
    FROM split
),
records AS (SELECT * FROM fields WHERE n_fields = 8)"""

_VALID_CTE = f"""{RECORDS_CTE},
valid AS (
    SELECT * FROM records
    WHERE station IS NOT NULL AND observation IS NOT NULL AND obs_date IS NOT NULL AND obs_value IS NOT NULL
)"""

_PAIRS_CTE = f"""{RECORDS_CTE},
good AS (SELECT * FROM records WHERE qflag IS NULL AND obs_value IS NOT NULL),
pairs AS (
    SELECT station, written_date AS obs_date, CAST(h.obs_value AS BIGINT) AS high, CAST(l.obs_value AS BIGINT) AS low
    FROM good h JOIN good l USING (station, written_date)
    WHERE h.observation = 'TMAX' AND l.observation = 'TMIN'
)"""

VALID_OBSERVATIONS = f"""
WITH {_VALID_CTE}
SELECT station, obs_date, observation, obs_value, mflag, qflag, sflag, obstime FROM valid
"""

INVALID_LINES = f"""
WITH {RECORDS_CTE}
SELECT file_name, line,
       CASE WHEN n_fields <> 8 THEN 'wrong_field_count' WHEN station IS NULL THEN 'no_station'
            WHEN observation IS NULL THEN 'no_observation' WHEN obs_date IS NULL THEN 'bad_date'
            WHEN obs_value IS NULL THEN 'bad_value' END AS reason
FROM fields
WHERE reason IS NOT NULL
"""

CURRENT_OBSERVATIONS = f"""
WITH {_VALID_CTE}
SELECT station, obs_date, observation, obs_value, qflag, file_name
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY station, obs_date, observation ORDER BY file_name DESC, obs_value DESC, qflag DESC NULLS LAST
) = 1
"""

CANADIAN_HIGHS = f"""
WITH {RECORDS_CTE}
SELECT station, written_date AS obs_date, obs_value / 10 AS tmax
FROM records
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""

QUALITY_REPORT = f"""
WITH {RECORDS_CTE}
SELECT station[1:2] AS country, observation, count(*) AS n_records, count(qflag) AS n_flagged,
       count(*) FILTER (qflag IS NULL AND obs_value IS NULL) AS n_missing,
       count(obs_value) FILTER (qflag IS NULL) AS n_good, avg(obs_value) FILTER (qflag IS NULL) AS mean_value
FROM records
WHERE station IS NOT NULL AND observation IS NOT NULL
GROUP BY ALL
"""

PAIRED_RANGES = f"""
WITH {_PAIRS_CTE}
SELECT station, obs_date, high / 10 AS tmax, low / 10 AS tmin, (high - low) / 10 AS temp_range FROM pairs
"""

WIDEST_RANGES = f"""
WITH {_PAIRS_CTE}
SELECT obs_date, station, (high - low) / 10 AS temp_range
FROM pairs
QUALIFY high - low = max(high - low) OVER (PARTITION BY obs_date)
"""

CURRENT_RANGES = f"WITH {_PAIRS_CTE} SELECT station, obs_date, max(high - low) / 10 AS temp_range FROM pairs GROUP BY ALL"
