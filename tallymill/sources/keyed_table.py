"""A table with one row per key, stored as plain Parquet directories.

Each load writes a new numbered directory and never modifies data from earlier loads:

    load-000002/_part=2021-10-26/    data for one partition
    load-000002/_contents.json       manifest of the loads, including earlier ones, that make up each partition
    load-000002/_finished            commit marker, written last

An interrupted load has no commit marker and leaves the previous snapshot readable. Only the latest committed manifest
is needed, regardless of how many loads preceded it. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallymill.operators.ranking import max_row_per_key
from tallymill.operators.staging import Sized, store
from tallymill.operators.upsert import upsert
from tallymill.sources import filesystem
from tallymill.sources.literals import empty_frame

_PARTITION_COLUMN = "_part"
# Lets several tasks write a partition that is too small for Spark to split automatically.
_WRITERS_PER_PARTITION = 8


def resolve_table_location(spark: SparkSession, table: str) -> str:
    """Resolve a bare table name to a directory in the session's warehouse. Paths are returned unchanged."""
    return (
        table
        if "/" in table
        else f"{spark.conf.get('spark.sql.warehouse.dir')}/{table}"
    )


@dataclass(frozen=True)
class _Contents:
    """Table manifest: the load IDs per partition, the partitions that may have duplicate keys, and the latest label."""

    loads: dict[str, list[int]] = field(default_factory=dict)
    updated: Sequence[str] = ()
    label: str = ""

    def without(self, partitions: Collection[str]) -> "_Contents":
        """Return a copy of the manifest that excludes the given partitions."""
        loads = {
            partition: load_ids
            for partition, load_ids in self.loads.items()
            if partition not in partitions
        }
        return _Contents(
            loads,
            [partition for partition in self.updated if partition in loads],
            self.label,
        )


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table at `path` with the given `schema` and one row per combination of `keys`.

    `part` is the partition expression. Its values must contain only letters, digits and hyphens, be equal for rows
    with the same key, and have bounded cardinality (dates, for example). `precedence` lists the columns used to
    deduplicate rows with the same key: the row with the greatest values is kept.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    part: Column
    precedence: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._last_finished() > 0

    def require_own_columns(self) -> None:
        """Raise unless a table with the expected columns exists at `path`. Intended for user-supplied paths."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been loaded into {self.path}.")
        for folder in self.folders()[-1:]:
            if (
                self.spark.read.parquet(folder, recursiveFileLookup=True).columns
                != self._columns()
            ):
                raise ValueError(f"{self.path} is not a table of {self.schema}.")

    def read(self, partition_prefix: str = "") -> DataFrame:
        """Read the latest committed snapshot, optionally limited to partitions starting with `partition_prefix`."""
        manifest = self._contents()
        return self._rows(
            manifest,
            {name for name in manifest.loads if name.startswith(partition_prefix)},
        )

    def rows_for(self, lookup_keys: Sized) -> DataFrame:
        """Return the stored rows that match `lookup_keys`, scanning only the relevant partitions."""
        manifest = self._contents()
        candidates = self._scan(manifest, self._touched_by(lookup_keys.frame, manifest))
        versions = candidates.join(
            lookup_keys.select(*self.keys).hinted(), list(self.keys), "left_semi"
        )
        return max_row_per_key(versions, self.keys, self.precedence)

    def merge(self, df: DataFrame, arranged: bool = False) -> None:
        """Upsert `df` by rewriting the affected partitions (copy-on-write). Idempotent; incoming rows win ties.

        Set `arranged` if `df` is already deduplicated by key and clustered by partition. This skips the shuffle when
        all of its partitions are new.
        """
        manifest = self._contents()
        if manifest.loads:
            df = store(df)
        affected_partitions = self._touched_by(df, manifest)
        if affected_partitions or not arranged:
            df = self._arrange(
                upsert(
                    self._scan(manifest, affected_partitions),
                    df,
                    self.keys,
                    self.precedence,
                )
            )
        self._load(df, manifest.without(affected_partitions))

    def update(self, df: DataFrame, label: str = "") -> None:
        """Upsert `df` without rewriting existing data (merge-on-read), so the cost depends only on the size of `df`.

        Until `compact` runs, readers deduplicate the affected partitions by `precedence`, then by the other columns.
        """
        self._add(
            self._arrange(max_row_per_key(df, self.keys, self.precedence)),
            label,
            is_update=True,
        )

    def append(self, df: DataFrame, label: str = "", arranged: bool = False) -> None:
        """Append `df` without scanning the table. Its keys must be new.

        This is a no-op if `label` matches the last committed label, as when a stream replays a micro-batch.
        """
        self._add(df if arranged else self._arrange(df), label, is_update=False)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` with new keys, scanning only the key columns of the relevant partitions."""
        manifest = self._contents()
        existing = self._scan(manifest, self._touched_by(df, manifest))
        return df.join(
            existing,
            [df[key].eqNullSafe(existing[key]) for key in self.keys],
            "left_anti",
        )

    def compact(self) -> None:
        """Rewrite partitions fragmented across several loads, such as by streaming writes. The rows are unchanged."""
        manifest = self._contents()
        fragmented = {
            partition
            for partition, load_ids in manifest.loads.items()
            if len(load_ids) > 1
        }
        if fragmented:
            self._load(
                self._arrange(self._rows(manifest, fragmented)),
                manifest.without(fragmented),
            )

    def folders(self) -> list[str]:
        """List the active data directories. After `compact`, reading them as Parquet gives exactly the table's rows."""
        manifest = self._contents()
        return self._folders(manifest, manifest.loads)

    def obsolete_folders(self) -> list[str]:
        """List superseded or orphaned data directories. They can be deleted once no job is reading them."""
        loads = self._contents().loads
        load_ids = range(1, self._last_finished() + 1)
        written = (
            (load_id, partition)
            for load_id in load_ids
            for partition in self._parts_written_by(load_id)
        )
        return [
            self._folder(load_id, partition)
            for load_id, partition in written
            if load_id not in loads.get(partition, ())
        ]

    def _folder(self, load_id: int, partition: str | None = None) -> str:
        return f"{self.path}/load-{load_id:06d}" + (
            "" if partition is None else f"/{_PARTITION_COLUMN}={partition}"
        )

    def _last_finished(self) -> int:
        load_id = filesystem.find_last_sequence_number(self.spark, self._folder)
        while load_id and not filesystem.exists(
            self.spark, f"{self._folder(load_id)}/_finished"
        ):
            load_id -= 1
        if not load_id and filesystem.exists(self.spark, f"{self.path}/_loads"):
            raise ValueError(
                f"{self.path} has the layout of version 0.1; load its sources into a new table."
            )
        return load_id

    def _contents(self) -> _Contents:
        if not (load_id := self._last_finished()):
            return _Contents()
        return _Contents(
            **json.loads(
                filesystem.read_text(
                    self.spark, f"{self._folder(load_id)}/_contents.json"
                )
            )
        )

    def _parts_written_by(self, load_id: int) -> list[str]:
        return [
            path.rpartition("=")[2]
            for path in filesystem.glob(
                self.spark, self._folder(load_id), f"{_PARTITION_COLUMN}=*"
            )
        ]

    def _touched_by(self, df: DataFrame, manifest: _Contents) -> set[str]:
        """Return the existing partitions that `df` maps to. Only partition names are collected to the driver."""
        if not manifest.loads:
            return set()
        return {
            name
            for (name,) in df.select(self._part_name()).distinct().collect()
            if name in manifest.loads
        }

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _part_name(self) -> Column:
        return self.part.cast("string").alias(_PARTITION_COLUMN)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition. The rebalance hint coalesces small partitions and splits large ones."""
        salt = pmod(xxhash64(*self.keys), lit(_WRITERS_PER_PARTITION)).alias("_writer")
        return df.select("*", self._part_name(), salt).hint(
            "rebalance", _PARTITION_COLUMN, "_writer"
        )

    def _add(self, df: DataFrame, label: str, is_update: bool) -> None:
        manifest = self._contents()
        if not label or label != manifest.label:
            self._load(df, replace(manifest, label=label or manifest.label), is_update)

    def _load(
        self, df: DataFrame, base_manifest: _Contents, is_update: bool = False
    ) -> None:
        load_id = filesystem.find_last_sequence_number(self.spark, self._folder) + 1
        df.select(*self._columns(), self._part_name()).write.parquet(
            self._folder(load_id), partitionBy=_PARTITION_COLUMN
        )
        new_entries = {
            name: [*base_manifest.loads.get(name, []), load_id]
            for name in self._parts_written_by(load_id)
        }
        updated = {
            *base_manifest.updated,
            *(
                name
                for name in new_entries
                if is_update and name in base_manifest.loads
            ),
        }
        manifest = _Contents(
            base_manifest.loads | new_entries, sorted(updated), base_manifest.label
        )
        filesystem.write_text(
            self.spark,
            f"{self._folder(load_id)}/_contents.json",
            json.dumps(asdict(manifest)),
        )
        filesystem.touch(self.spark, f"{self._folder(load_id)}/_finished")

    def _folders(self, manifest: _Contents, partitions: Collection[str]) -> list[str]:
        return [
            self._folder(load_id, name)
            for name in sorted(partitions)
            for load_id in manifest.loads[name]
        ]

    def _scan(self, manifest: _Contents, partitions: Collection[str]) -> DataFrame:
        if not partitions:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *self._folders(manifest, partitions), recursiveFileLookup=True
        )

    def _rows(self, manifest: _Contents, partitions: set[str]) -> DataFrame:
        updated_partitions = partitions.intersection(manifest.updated)
        unique_rows = self._scan(manifest, partitions - updated_partitions)
        if not updated_partitions:
            return unique_rows
        return unique_rows.union(
            max_row_per_key(
                self._scan(manifest, updated_partitions), self.keys, self.precedence
            )
        )
