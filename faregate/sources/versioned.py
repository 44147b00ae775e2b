"""Partitioned Parquet tables with atomic, crash-safe commits."""

from collections.abc import Collection, Mapping
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from faregate.sources.files import ManagedPaths, StoragePath, generate_unique_name
from faregate.sources.parquet import DEFAULT_PERIOD, PartitionPeriod, partitioned_writer

# Once a partition has this many folders, compact the small ones so that they do not accumulate.
MAX_APPENDS = 16

# Replaced data remains readable for this many subsequent commits.
KEPT_VERSIONS = 8

_PARTITION = "part"


class VersionedTable:
    """A table where each commit writes new data folders, then a small manifest that lists them.

    Overwriting partitions in place loses rows if a job fails between the delete and the rename.
    Here a commit is visible only once its manifest exists. The manifest also stores the job's
    commit metadata in `note` (load progress, last applied batch), keeping data and progress
    consistent.

    Optional `aggregates` map column names to SQL aggregate expressions. The remaining columns form
    the key, and rows with the same key are merged whenever they are read or written together. An
    append is then a merge-on-read upsert that writes only the incoming rows.

    Partitions are named by their start date. Only one writer is supported at a time: a stale
    instance fails on commit. An instance deletes only the expired folders and manifests that it
    wrote itself; `unused_folders` lists those left by earlier instances.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._root = StoragePath(spark, location)
        version = _latest_version(self._root)
        if version is None:
            raise FileNotFoundError(f"{location} holds no table")
        self._manifest = (self._root / _manifest_name(version)).read_json()
        self._own = ManagedPaths(self._root)
        self._last_used: dict[str, int] = {}

    @classmethod
    def create_if_missing(
        cls,
        spark: SparkSession,
        location: str,
        schema: str,
        time: str | None = None,
        period: PartitionPeriod = DEFAULT_PERIOD,
        aggregates: Mapping[str, str] | None = None,
    ) -> Self:
        """Open a table, or create one partitioned by the `period` of its optional `time` column."""
        initial_manifest_path = StoragePath(spark, location) / _manifest_name(0)
        if not initial_manifest_path.exists():
            table_spec = {
                "schema": schema,
                "time": time,
                "period": period,
                "aggregates": aggregates,
            }
            initial_manifest_path.write_json(
                {**table_spec, "version": 0, "folders": {}, "note": {}}
            )
        table = cls(spark, location)
        if table._manifest.get("aggregates") != aggregates:
            raise ValueError(
                f"{location} holds a table that combines its rows in another way"
            )
        return table

    @property
    def note(self) -> dict:
        """The metadata recorded with the latest commit."""
        return self._manifest["note"]

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current version's data folders, optionally limited to `partitions`."""
        return [
            f"{self._root}/{name}"
            for names in self._listed(partitions)
            for name in names
        ]

    def unused_folders(self) -> list[str]:
        """List folders from replaced data and interrupted runs, for a retention job to delete."""
        write_ids = (self._root / "data").names()
        all_folders = {
            f"{self._root}/{path}"
            for w in write_ids
            for path in self._written(w).values()
        }
        return sorted(all_folders - set(self.folders()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, which remains valid for the next `KEPT_VERSIONS` commits."""
        partition_folders = self._listed(partitions)
        merged_folders = [names[0] for names in partition_folders if len(names) == 1]
        unmerged_folders = [
            name for names in partition_folders if len(names) > 1 for name in names
        ]
        rows = self._scan(merged_folders)
        return (
            rows.union(self._combined(self._scan(unmerged_folders)))
            if unmerged_folders
            else rows
        )

    def read_last_written(self, partitions: Collection[str]) -> DataFrame:
        """Read the current rows for the keys in each given partition's latest append or compaction.

        A partition with a single folder is returned in full, so it needs no join.
        """
        folders = self._manifest["folders"]
        unmerged = {
            name: folders[name] for name in partitions if len(folders.get(name, ())) > 1
        }
        rows = self.read(set(partitions) - unmerged.keys())
        if not unmerged:
            return rows
        current_df = self._combined(
            self._scan([name for names in unmerged.values() for name in names])
        )
        last_write_df = self._scan([names[-1] for names in unmerged.values()])
        join_keys = last_write_df.drop(*self._manifest.get("aggregates") or ()).columns
        join_condition = [
            current_df[key].eqNullSafe(last_write_df[key]) for key in join_keys
        ]
        return rows.union(current_df.join(last_write_df, join_condition, "left_semi"))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partitions of `rows`. The result is small: one per calendar period."""
        start_dates = rows.select(self._partition().alias("start")).distinct()
        return sorted(
            name
            for (name,) in start_dates.select(col("start").cast("string")).collect()
        )

    def append(self, rows: DataFrame, *, combined: bool = False, **note) -> None:
        """Append `rows`. See `replace` for `combined`."""
        self.replace([], rows, combined=combined, **note)

    def overwrite(self, rows: DataFrame, **note) -> None:
        """Overwrite the entire table with `rows`."""
        self.replace(self._manifest["folders"], rows, **note)

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        *,
        combined: bool = False,
        **note,
    ) -> None:
        """Truncate the given partitions and append `rows` in one atomic commit.

        Set `combined` if a shuffle has just aggregated `rows` to one per key, to write them without
        another shuffle. Daily partitions are still rebalanced, or each task would write hundreds
        of files.
        """
        folders, folders_to_compact = {}, []
        for partition, names in self._manifest["folders"].items():
            if partition not in partitions:
                folders[partition] = names[: self._staying(names)]
                folders_to_compact += names[len(folders[partition]) :]
        if folders_to_compact:
            rows = rows.unionByName(self._scan(folders_to_compact))
            combined = False
        if not combined:
            rows = self._combined(rows)
        rebalance = not combined or self._manifest["period"] == PartitionPeriod.DAY
        write_id = generate_unique_name()
        writer = partitioned_writer(rows, _PARTITION, self._partition(), rebalance)
        writer.save(str(self._own.claim(f"data/{write_id}")))
        new_folders = self._written(write_id)
        for partition, name in new_folders.items():
            folders[partition] = [*folders.get(partition, ()), name]
        self._commit(folders, note)
        self._expire([*new_folders.values(), f"data/{write_id}"])

    def _commit(self, folders: dict[str, list[str]], note: dict) -> None:
        version = self._manifest["version"] + 1
        if _latest_version(self._root) >= version:
            raise FileExistsError(f"another writer has changed {self.location}")
        manifest = {
            **self._manifest,
            "version": version,
            "folders": folders,
            "note": note,
        }
        self._own.claim(_manifest_name(version)).write_json(manifest)
        self._manifest = manifest

    def _expire(self, new_folders: list[str]) -> None:
        """Delete paths this instance wrote that none of the last `KEPT_VERSIONS` versions uses."""
        version = self._manifest["version"]
        in_use = {name for names in self._listed() for name in names}
        in_use |= {name.rpartition("/")[0] for name in in_use}
        tracked_in_use = in_use & self._last_used.keys()
        for name in (*new_folders, _manifest_name(version), *tracked_in_use):
            self._last_used[name] = version
        for name, last_used in list(self._last_used.items()):
            if last_used < version - KEPT_VERSIONS:
                self._own.remove(name)
                del self._last_used[name]

    def _staying(self, folder_names: list[str]) -> int:
        """Return how many of a partition's oldest folders to exclude from compaction.

        A folder is compacted only once the newer ones add up to its size. This limits write
        amplification to about one rewrite per row each time the partition doubles in size.
        """
        if len(folder_names) < MAX_APPENDS:
            return len(folder_names)
        sizes = [(self._root / name).size().bytes for name in folder_names]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return next(compactable_indices, len(folder_names))

    def _listed(self, partitions: Collection[str] | None = None) -> list[list[str]]:
        folders = self._manifest["folders"]
        return [
            folders[name]
            for name in folders
            if partitions is None or name in partitions
        ]

    def _scan(self, folder_names: list[str]) -> DataFrame:
        paths = (f"{self._root}/{name}" for name in folder_names)
        return self.spark.read.schema(self._manifest["schema"]).parquet(*paths)

    def _combined(self, rows: DataFrame) -> DataFrame:
        aggregates = self._manifest.get("aggregates")
        if not aggregates:
            return rows
        agg_exprs = (expr(sql).alias(name) for name, sql in aggregates.items())
        return (
            rows.groupBy(*rows.drop(*aggregates).columns)
            .agg(*agg_exprs)
            .select(*rows.columns)
        )

    def _partition(self) -> Column:
        time_col = self._manifest["time"]
        period = PartitionPeriod(self._manifest["period"])
        return period.start(time_col) if time_col else lit("all")

    def _written(self, write_id: str) -> dict[str, str]:
        """Map each partition in a write to its folder, relative to the table root."""
        return {
            name.removeprefix(f"{_PARTITION}="): f"data/{write_id}/{name}"
            for name in (self._root / f"data/{write_id}").names()
            if name.startswith(f"{_PARTITION}=")
        }


def sum_aggregates(*columns: str) -> dict[str, str]:
    """Build an `aggregates` mapping that sums each of `columns`."""
    return {name: f"sum({name})" for name in columns}


def _manifest_name(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _latest_version(root: StoragePath) -> int | None:
    manifests = [
        name for name in (root / "_versions").names() if name.endswith(".json")
    ]
    return int(manifests[-1].removesuffix(".json")) if manifests else None
