"""DuckDB SQL equivalents of the reading, example and baseline queries."""

from tallymill.plans.points.sql import CORRELATION_COLUMN, REGRESSION_COLUMNS
from tallymill.plans.weather.sql import RECORDS_CTE

EXAMPLES = """
WITH complete AS (
    SELECT * FROM tmax_readings
    WHERE isfinite(latitude) AND isfinite(longitude) AND isfinite(elevation) AND isfinite(tmax)
)
SELECT later.folder, later.station, later.obs_date, later.latitude, later.longitude, later.elevation, later.tmax,
       CAST(dayofyear(later.obs_date) AS INTEGER) AS day_of_year, earlier.tmax AS yesterday_tmax
FROM complete AS later
JOIN complete AS earlier
  ON earlier.folder = later.folder AND earlier.station = later.station AND earlier.obs_date + 1 = later.obs_date
"""

_PAIRS = f"SELECT folder, station, CAST(yesterday_tmax AS DOUBLE) AS x, CAST(tmax AS DOUBLE) AS y FROM ({EXAMPLES})"

PERSISTENCE_BASELINE = f"""
SELECT folder, count(*) AS n, sqrt(avg((y - x) ** 2)) AS rmse,
       CASE WHEN min(y) < max(y) THEN 1 - avg((y - x) ** 2) / var_pop(y) END AS r2
FROM ({_PAIRS})
GROUP BY folder
"""

STATION_PERSISTENCE = f"SELECT station, {REGRESSION_COLUMNS}, {CORRELATION_COLUMN} FROM ({_PAIRS}) GROUP BY station"

READINGS_FROM_OBSERVATIONS = f"""
WITH {RECORDS_CTE},
places AS (
    SELECT station, latitude, longitude, elevation
    FROM tmax_readings
    WHERE obs_date IS NOT NULL AND isfinite(latitude) AND isfinite(longitude) AND isfinite(elevation)
    QUALIFY row_number() OVER (
        PARTITION BY station ORDER BY obs_date DESC, latitude DESC, longitude DESC, elevation DESC
    ) = 1
)
SELECT station, obs_date, latitude, longitude, elevation, CAST(obs_value / 10 AS FLOAT) AS tmax
FROM records JOIN places USING (station)
WHERE observation = 'TMAX' AND qflag IS NULL AND obs_date IS NOT NULL AND obs_value IS NOT NULL
"""
