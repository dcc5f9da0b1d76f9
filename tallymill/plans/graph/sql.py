"""DuckDB SQL equivalents of the edge, distance and path queries, using their default parameters."""

_LINKS_CTE = r"""
lists AS (
    SELECT regexp_extract_all(halves[1], '[^ \t]+') AS heads, regexp_extract_all(halves[2], '[^ \t]+') AS neighbours
    FROM (SELECT string_split(line, ':') AS halves FROM link_lines)
    WHERE len(halves) = 2 AND len(heads) = 1
),
links AS (
    SELECT src, dst, count(*) AS n FROM (SELECT heads[1] AS src, unnest(neighbours) AS dst FROM lists) GROUP BY ALL
)"""


def _bfs_sql(start_nodes: str, continue_condition: str) -> str:
    return f"""
WITH RECURSIVE {_LINKS_CTE},
known(origin, node, source, distance, path) USING KEY (origin, node) AS (
    SELECT origin, origin, '-', CAST(0 AS BIGINT), [origin] FROM unnest([{start_nodes}]) AS starts(origin)
    UNION ALL
    SELECT origin, dst, min(src), min(distance) + 1, list_append(arg_min(path, src), dst)
    FROM known JOIN links ON src = node
    WHERE {continue_condition}
      AND NOT EXISTS (SELECT 1 FROM recurring.known AS seen WHERE seen.origin = known.origin AND seen.node = dst)
    GROUP BY origin, dst
)"""


_SINGLE_SOURCE_BFS = _bfs_sql("'1'", "distance < 6")
_MULTI_SOURCE_BFS = _bfs_sql("'1', '3', '6'", "distance < 6")
_UNBOUNDED_BFS = _bfs_sql("'1'", "true")

DISTINCT_LINKS = f"WITH {_LINKS_CTE} SELECT src, dst, n FROM links"

INVALID_LINES = r"""
WITH split AS (
    SELECT *, string_split(line, ':') AS halves, len(regexp_extract_all(halves[1], '[^ \t]+')) AS n_names
    FROM link_lines
)
SELECT file_name, line,
       CASE WHEN len(halves) < 2 THEN 'no_colon' WHEN len(halves) > 2 THEN 'several_colons'
            WHEN n_names = 0 THEN 'no_name' WHEN n_names > 1 THEN 'several_names' END AS reason
FROM split
WHERE reason IS NOT NULL
"""

HOP_DISTANCES = f"{_SINGLE_SOURCE_BFS} SELECT node, source, distance FROM known"

SHORTEST_PATH = f"""{_SINGLE_SOURCE_BFS}
SELECT CAST(generate_subscripts(path, 1) - 1 AS INTEGER) AS step, unnest(path) AS node
FROM (SELECT path FROM known WHERE node = '4')
"""

SHORTEST_PATHS = f"""{_MULTI_SOURCE_BFS},
pairs AS (SELECT origin, unnest(['1', '2', '4', '5', '7']) AS node FROM known WHERE distance = 0)
SELECT origin AS start_node, node AS end_node, distance, array_to_string(path, ' ') AS path
FROM pairs LEFT JOIN known USING (origin, node)
"""

REACH_PROFILE = f"""{_UNBOUNDED_BFS},
nodes AS (SELECT unnest(heads || neighbours) AS node FROM lists UNION SELECT '1')
SELECT coalesce(distance, -1) AS distance, count(*) AS n_nodes FROM nodes LEFT JOIN known USING (node) GROUP BY ALL
"""
