"""Graph jobs that read directories of adjacency list text files."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.staging import stage
from tallymill.plans.graph import records, routes
from tallymill.sources import filesystem, sinks
from tallymill.sources.lines import read_lines


def _load_adjacency(spark: SparkSession, source: str) -> DataFrame:
    return records.parse_adjacency(read_lines(spark, source))


def edge_list(
    spark: SparkSession, source: str, output: str, form: str = "parquet"
) -> None:
    """Write the table of distinct directed edges."""
    sinks.write_as(
        records.build_edge_list(_load_adjacency(spark, source)), output, form
    )


def set_aside(spark: SparkSession, source: str, output: str) -> None:
    """Write the invalid lines that other jobs skip to a quarantine directory, with source file and rejection reason."""
    sinks.write_table(records.invalid_lines(read_lines(spark, source)), output)


def hop_distances(
    spark: SparkSession,
    source: str,
    output: str,
    start: str,
    max_hops: int = routes.MAX_HOPS,
) -> None:
    """Write node, predecessor and distance to an iter-N directory per hop; a rerun resumes an interrupted search."""
    routes.hop_distances(_load_adjacency(spark, source), start, output, max_hops)


def shortest_path(
    spark: SparkSession,
    source: str,
    output: str,
    start: str,
    destination: str,
    max_hops: int = routes.MAX_HOPS,
) -> str:
    """Write the nodes of a shortest path as one CSV file in output/path, alongside the search's iter-N directories."""
    steps = stage(
        routes.shortest_path(
            _load_adjacency(spark, source), start, destination, output, max_hops
        )
    )
    result_dir = f"{output}/path"
    if filesystem.exists(
        spark, f"{output}/iter-{steps.n_rows - 1}" if steps.n_rows else result_dir
    ):
        raise FileExistsError(
            f"{output} holds the answer to another question; choose another path."
        )
    if not steps.n_rows:
        return f"There is no path of at most {max_hops} links from {start} to {destination}."
    sinks.write_csv(
        steps.frame.coalesce(1).sortWithinPartitions("step").select("node"), result_dir
    )
    return f"Wrote a path of {steps.n_rows - 1} links to {result_dir}."


def shortest_paths(
    spark: SparkSession,
    source: str,
    pairs: str,
    output: str,
    max_hops: int = routes.MAX_HOPS,
) -> None:
    """Read 'start,destination' pairs from CSV and write each pair's distance and shortest path as CSV with a header."""
    node_pairs = spark.read.csv(
        pairs, "start_node string, end_node string", **sinks.CSV_DIALECT
    )
    sinks.write_csv(
        routes.shortest_paths(_load_adjacency(spark, source), node_pairs, max_hops),
        output,
        header=True,
    )


def reach_profile(spark: SparkSession, source: str, output: str, start: str) -> None:
    """Traverse the whole graph from a start node and write the node count at each distance as CSV with a header."""
    sinks.write_csv(
        routes.reach_profile(_load_adjacency(spark, source), start), output, header=True
    )


JOBS = (
    edge_list,
    set_aside,
    hop_distances,
    shortest_path,
    shortest_paths,
    reach_profile,
)
