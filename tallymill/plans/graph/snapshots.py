"""Per-hop snapshots of the nodes visited by a single-source search, used to resume it after an interruption."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallymill.operators.search import Search
from tallymill.sources import filesystem
from tallymill.sources.literals import literal_frame
from tallymill.sources.sinks import CSV_DIALECT, write_csv

# Sentinel for the start node, which has no predecessor.
NO_SOURCE = "-"


def distance_table(search: Search) -> DataFrame:
    """Return `node`, `source` and `distance` for each node visited by a single-source search."""
    return search.known.select(
        "node", coalesce("source", lit(NO_SOURCE)).alias("source"), "distance"
    )


@dataclass(frozen=True)
class SearchSnapshots:
    """CSV snapshots of the distance table, stored in `iter-0` for the first hop, `iter-1` for the second, and so on.

    Each completed snapshot has a marker file named with a hash of the start node and the edges, so snapshots from a
    different start node or graph are never resumed or mixed with those of this search.
    """

    spark: SparkSession
    folder: str
    start: str
    links_checksum: str

    def save(self, search: Search) -> None:
        """Write the snapshot and completion marker for the latest hop."""
        write_csv(distance_table(search), self._path(search.hops))
        filesystem.touch(self.spark, self._marker(search.hops))

    def resume(self, max_hops: int) -> Search:
        """Restore the search from its last completed hop, or return the initial state if there is none.

        Raises FileExistsError if the directory contains snapshots from another search or beyond `max_hops`.
        """
        hops = filesystem.find_last_sequence_number(self.spark, self._marker)
        if (
            hops > max_hops
            or len(filesystem.glob(self.spark, self.folder, "iter-*/_search-*")) > hops
        ):
            raise FileExistsError(
                f"{self.folder} holds the hops of another or a longer search; choose another path."
            )
        if not hops:
            return Search.starting_at(
                literal_frame(self.spark, [(self.start,)], "origin string")
            )
        schema = "node string, source string, distance bigint"
        snapshot = self.spark.read.csv(
            self._path(hops), schema, multiLine=True, **CSV_DIALECT
        )
        source = when(col("distance") > 0, col("source")).alias("source")
        return Search(
            snapshot.select(
                lit(self.start).alias("origin"), "node", source, "distance"
            ),
            hops,
        )

    def _path(self, hops: int) -> str:
        return f"{self.folder}/iter-{hops - 1}"

    def _marker(self, hops: int) -> str:
        digest = hashlib.sha256(
            f"{self.links_checksum} {self.start}".encode()
        ).hexdigest()
        return f"{self._path(hops)}/_search-{digest}"
