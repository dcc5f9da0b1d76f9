"""DuckDB SQL equivalents of the purchase reports, using the queries' default parameters."""

_STAR_SCHEMA_CTE = """
customers AS (
    SELECT *, CAST(EXISTS (SELECT 1 FROM amenities WHERE pcprefix = postalcode[1:3]) AS INTEGER) AS in_metro
    FROM cardholders
),
restaurants AS (
    SELECT amenid, CASE WHEN json_type(doc, '$.cuisine') = 'VARCHAR' THEN doc ->> '$.cuisine' END AS cuisines
    FROM (SELECT amenid, CASE WHEN json_valid(tags) THEN tags END AS doc FROM amenities WHERE amenity = 'restaurant')
),
spent AS (SELECT *, CAST(amount AS DOUBLE) AS paid FROM purchases JOIN customers USING (custid))"""

METRO_FLAGS = f"WITH {_STAR_SCHEMA_CTE} SELECT custid, in_metro FROM customers"

AVERAGE_BY_PAYMENT_TYPE = f"""
WITH {_STAR_SCHEMA_CTE}
SELECT mtype, avg(paid) AS avg_purchase
FROM spent JOIN payment_methods USING (custid, pmid)
WHERE province = 'ON'
GROUP BY mtype
"""

EARLY_AUGUST_AVERAGES = """
SELECT pdate, avg(CAST(amount AS DOUBLE)) AS average
FROM purchases
WHERE month(pdate) = 8 AND day(pdate) <= 5
GROUP BY pdate
ORDER BY pdate
"""

SPEND_BY_ORIGIN = f"""
WITH {_STAR_SCHEMA_CTE}
SELECT coalesce(province = 'BC', false) AND in_metro = 0 AS from_bc_non_metro, in_metro = 1 AS from_metro,
       count(paid) AS n, avg(paid) AS average, median(paid) AS median
FROM spent
GROUP BY ALL
ORDER BY median
"""

SUSHI_LOCALS_AND_TOURISTS = f"""
WITH {_STAR_SCHEMA_CTE}
SELECT in_metro, avg(paid) AS average
FROM spent JOIN restaurants USING (amenid)
WHERE regexp_matches(cuisines, '[Ss][Uu][Ss][Hh][Ii]')
GROUP BY in_metro
ORDER BY in_metro
"""

SPEND_BY_CUISINE = f"""
WITH {_STAR_SCHEMA_CTE},
served AS (
    SELECT DISTINCT amenid, lower(trim(piece, ' ')) AS cuisine
    FROM (SELECT amenid, unnest(string_split(cuisines, ';')) AS piece FROM restaurants)
)
SELECT cuisine, in_metro, count(*) AS n, avg(paid) AS average, median(paid) AS median
FROM spent JOIN served USING (amenid)
WHERE cuisine <> '' AND paid IS NOT NULL
GROUP BY ALL
"""

THRESHOLD_CROSSINGS = """
WITH running AS (
    SELECT custid, pdate, count(*) OVER so_far AS n_needed, sum(amount) OVER so_far AS total
    FROM purchases
    WHERE custid IS NOT NULL AND pdate IS NOT NULL AND amount IS NOT NULL
    WINDOW so_far AS (PARTITION BY custid ORDER BY pdate, purchid ROWS UNBOUNDED PRECEDING)
),
crossed AS (SELECT * FROM running WHERE total >= 1000 QUALIFY n_needed = min(n_needed) OVER (PARTITION BY custid))
SELECT custid, n_needed, pdate AS crossing_date, CAST(total AS DECIMAL(20, 2)) AS running_total
FROM (SELECT DISTINCT custid FROM running) LEFT JOIN crossed USING (custid)
"""

MEAN_CROSSING = f"""
SELECT count(*) AS n_customers, count(n_needed) AS n_crossed, avg(n_needed) AS mean_needed FROM ({THRESHOLD_CROSSINGS})
"""
