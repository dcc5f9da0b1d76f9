"""The first stage of the saved pipeline, which builds examples from raw readings.

It is a single SQL statement, so any Spark application can apply the model without this library. Like `salted_join`, it
handles skew by salting both sides of each hot station-day key into a grid of buckets. Other keys use an unsalted join.
"""

from pyspark.ml.feature import SQLTransformer

_PAIRS_PER_TASK = 100_000
# Caps the broadcast list of hot keys. Keys beyond the cap fall back to the unsalted join.
_MAX_HOT_KEYS = 100_000
_MAX_SALT_BUCKETS = 8192
# Fixed, because duplicate rows compress so well that Spark would coalesce their salt buckets into one partition.
_SALTED_JOIN_PARTITIONS = 256


def build_pairing_stage(pairs_per_task: int = _PAIRS_PER_TASK) -> SQLTransformer:
    """Build a transformer that adds `yesterday_tmax` and `day_of_year` to complete readings.

    It emits one row per pair of a station's complete readings on consecutive days.
    """
    statement = f"""
        WITH later AS (
            SELECT station, obs_date, struct(*) AS reading FROM __THIS__
            WHERE forall(array(latitude, longitude, elevation, tmax), value -> abs(value) < double('Infinity'))
        ),
        earlier AS (SELECT station, date_add(obs_date, 1) AS obs_date, reading.tmax AS yesterday_tmax FROM later),
        sizes AS (
            SELECT station, date_add(obs_date, ahead) AS obs_date,
                   double(count_if(ahead = 0)) AS n_later, double(count_if(ahead = 1)) AS n_earlier
            FROM (SELECT station, obs_date, explode(array(0, 1)) AS ahead FROM later)
            GROUP BY ALL
        ),
        grids AS (
            SELECT station, obs_date, least(ceil(2 * n_later * n_earlier / {pairs_per_task}), {_MAX_SALT_BUCKETS}) AS tiles,
                   least(ceil(sqrt(tiles * n_later / n_earlier)), tiles) AS later_slices,
                   ceil(tiles / later_slices) AS earlier_slices
            FROM (
                SELECT * FROM sizes WHERE n_later * n_earlier > {pairs_per_task}
                ORDER BY n_later * n_earlier DESC, station, obs_date LIMIT {_MAX_HOT_KEYS}
            )
        ),
        pairs AS (
            SELECT /*+ MERGE(a) */ reading, yesterday_tmax
            FROM ({_unskewed_rows_sql("later")}) a JOIN ({_unskewed_rows_sql("earlier")}) b USING (station, obs_date)
            UNION ALL
            SELECT /*+ MERGE(a) */ reading, yesterday_tmax
            FROM ({_salted_rows_sql("later", "earlier")}) a JOIN ({_salted_rows_sql("earlier", "later")}) b
            USING (station, obs_date, later_slice, earlier_slice)
        )
        SELECT reading.*, yesterday_tmax, dayofyear(reading.obs_date) AS day_of_year FROM pairs
    """
    return SQLTransformer(statement=statement)


def _unskewed_rows_sql(side: str) -> str:
    return f"SELECT /*+ BROADCAST(grids) */ * FROM {side} LEFT ANTI JOIN grids USING (station, obs_date)"


def _salted_rows_sql(side: str, other: str) -> str:
    """Return SQL that salts one side's hot-key rows and replicates them for each salt value of the other side.

    Salts are assigned round-robin after sorting by row content, so a retried task produces the same assignment.
    """
    return f"""
        SELECT /*+ REPARTITION({_SALTED_JOIN_PARTITIONS}, station, obs_date, later_slice, earlier_slice) */
               *, turn % {side}_slices AS {side}_slice, explode(sequence(0, {other}_slices - 1)) AS {other}_slice
        FROM (
            SELECT *, monotonically_increasing_id() + spark_partition_id() AS turn
            FROM (
                SELECT /*+ BROADCAST(grids) */ *, to_json(struct(*)) AS content
                FROM {side} JOIN grids USING (station, obs_date) SORT BY content
            )
        )
    """
