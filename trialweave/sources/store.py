"""Parquet table store with appends, upserts and atomic multi-table commits."""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import cache, cached_property, partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialweave.operators.dedupe import dedupe_keep_last
from trialweave.operators.partitioning import n_shuffle_partitions
from trialweave.operators.skew import skew_join
from trialweave.sources.filesystem import FileSystem
from trialweave.sources.sinks import write_all
from trialweave.workspace import checkpoint, materialize, new_shared_path

_COMMIT_MARKER = "_COMMITTED"
_PART_METADATA_FILE = "_part.json"
_PARTITION = "partition"


class TableStore:
    """A folder of numbered commits, each holding the new or changed rows of one or more tables.

    A commit is visible only once its marker file exists, so a failed run leaves the tables unchanged. Tables
    listed in ``keys`` are upserted: a newer row replaces the row with the same non-null key. Others are append-only.

    To enable partition pruning, keyed tables are partitioned by a hash bucket of their key. Other tables can be
    partitioned through ``partition_by``, which takes columns to bucket by or an integer expression such as a time
    period. The bucket count is fixed at the number of shuffle partitions in the session that created the store.

    An upsert writes only its own rows (merge-on-read). Once a table has ``compact_every`` parts, the upsert also
    compacts the most recent ones, stopping at a part much larger than all later parts combined. The bulk of a table is
    therefore rewritten only after comparable growth. Older commits are retained. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        keys: Mapping[str, Sequence[str]] | None = None,
        partition_by: Mapping[str, Sequence[str] | Column] | None = None,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.folder = str(folder or new_shared_path(spark, "store")).rstrip("/")
        self._keys = {name: list(columns) for name, columns in (keys or {}).items()}
        self._partition_by = {**self._keys, **(partition_by or {})}
        self._compact_every = compact_every
        self._commits_folder = f"{self.folder}/commits"
        self._files = FileSystem(spark, self.folder)
        self._note = cache(
            lambda part: json.loads(
                self._files.read_text(f"{part}/{_PART_METADATA_FILE}")
            )
        )
        self._commit_numbers = count(len(self._commits()))

    def has_commit(self, label: str) -> bool:
        """Return whether a commit with this label has completed, so that a restarted run can skip it."""
        return any(commit.split("~")[1] == label for commit in self._commits())

    def has_table(self, name: str) -> bool:
        """Return whether any completed commit contains this table, even if it is empty."""
        return bool(self._parts(name))

    def commit(self, label: str, tables: Mapping[str, DataFrame]) -> None:
        """Atomically append to or upsert into ``tables``. Rows for a keyed table must have unique keys."""
        folder = f"{self._commits_folder}/{next(self._commit_numbers):09d}~{label}~{uuid.uuid4().hex[:8]}"
        outputs = {}
        for name, df in tables.items():
            if parts_to_merge := self._parts_to_merge(name):
                df = _upsert(
                    self._read(name, parts_to_merge), materialize(df), self._keys[name]
                )
            outputs[name] = partial(
                self._write, df, self._partition(name), len(parts_to_merge)
            )
        write_all(self.spark, folder, outputs)
        self._files.touch(f"{folder}/{_COMMIT_MARKER}")

    def commit_once(self, label: str, tables: Mapping[str, DataFrame]) -> None:
        """Commit ``tables`` idempotently: do nothing if a commit with this label has already completed."""
        if not self.has_commit(label):
            self.commit(label, tables)

    def read(self, name: str, partitions: DataFrame | None = None) -> DataFrame:
        """Read a table as of the last completed commit, optionally pruned to ``partitions`` (one column of IDs)."""
        parts = self._parts(name)
        if not parts:
            raise FileNotFoundError(f"{self.folder} holds no table {name}")
        partition_ids = (
            None
            if partitions is None
            else {partition_id for (partition_id,) in partitions.distinct().collect()}
        )
        return self._read(name, parts, partition_ids)

    def with_stored(self, name: str, incoming_df: DataFrame) -> DataFrame:
        """Union ``incoming_df`` with the stored rows matching its keys, flagged by ``stored``, to prepare an upsert."""
        if not self.has_table(name):
            return incoming_df.withColumn("stored", F.lit(False))
        keys = self._keys[name]
        incoming_df = checkpoint(incoming_df)
        matched_df = self._near(name, incoming_df).join(
            incoming_df.select(*keys).distinct(), keys, "left_semi"
        )
        return incoming_df.withColumn("stored", F.lit(False)).unionByName(
            matched_df.withColumn("stored", F.lit(True))
        )

    def unseen(
        self, name: str, incoming_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the incoming rows whose ``keys`` are not in the table yet. Equal keys must share a partition."""
        if not self.has_table(name):
            return incoming_df
        incoming_df = checkpoint(incoming_df)
        existing_keys_df = self._near(name, incoming_df).select(*keys)
        return skew_join(incoming_df, existing_keys_df, keys, "left_anti").select(
            *incoming_df.columns
        )

    def _near(self, name: str, incoming_df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``incoming_df`` map to."""
        partition_expr = self._partition(name)
        return self.read(
            name, None if partition_expr is None else incoming_df.select(partition_expr)
        )

    def _partition(self, name: str) -> Column | None:
        spec = self._partition_by.get(name)
        return (
            F.pmod(F.xxhash64(*spec), F.lit(self._n_buckets))
            if isinstance(spec, Sequence)
            else spec
        )

    @cached_property
    def _n_buckets(self) -> int:
        folder = f"{self.folder}/buckets"
        if not self._files.subfolders_holding(folder, _COMMIT_MARKER):
            self._files.touch(
                f"{folder}/{n_shuffle_partitions(self.spark)}/{_COMMIT_MARKER}"
            )
        return int(self._files.subfolders_holding(folder, _COMMIT_MARKER)[0])

    def _write(
        self, df: DataFrame, partition_expr: Column | None, n_merged: int, path: str
    ) -> None:
        if partition_expr is None:
            df.write.parquet(path)
        else:
            partitioned_df = df.withColumn(_PARTITION, partition_expr).hint(
                "rebalance", _PARTITION
            )
            partitioned_df.write.partitionBy(_PARTITION).parquet(path)
        self._files.write_text(
            f"{path}/{_PART_METADATA_FILE}",
            json.dumps({"schema": df.schema.jsonValue(), "merges": n_merged}),
        )

    def _read(
        self, name: str, parts: list[str], partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._note(parts[-1])["schema"])
        )

        def read_parts(*folders: str) -> DataFrame:
            if partition_ids is not None:
                partition_dirs = {
                    f"{_PARTITION}={partition_id}" for partition_id in partition_ids
                }
                folders = [
                    f"{part}/{entry}"
                    for part in folders
                    for entry in partition_dirs & {*self._files.entries(part)}
                ]
            return reader.parquet(*folders, recursiveFileLookup=True)

        if name not in self._keys or len(parts) == 1:
            return read_parts(*parts)
        upsert_dfs = [
            read_parts(part).withColumn("_age", F.lit(index))
            for index, part in enumerate(parts[1:])
        ]
        updates_df = reduce(DataFrame.unionByName, upsert_dfs)
        if len(upsert_dfs) > 1:
            updates_df = dedupe_keep_last(updates_df, self._keys[name], ["_age"])
        return _upsert(read_parts(parts[0]), updates_df.drop("_age"), self._keys[name])

    def _parts_to_merge(self, name: str) -> list[str]:
        parts = self._parts(name) if name in self._keys else []
        if len(parts) < self._compact_every:
            return []
        sizes = list(map(self._files.size, parts))
        start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= 2 * sum(sizes[index + 1 :])
            ),
            -1,
        )
        return parts[start:]

    def _commits(self) -> list[str]:
        return self._files.subfolders_holding(self._commits_folder, _COMMIT_MARKER)

    def _parts(self, name: str) -> list[str]:
        """List the table's part folders, oldest first, excluding those superseded by compaction."""
        parts = []
        for commit in sorted(
            {*self._commits()}
            & {*self._files.subfolders_holding(self._commits_folder, name)}
        ):
            part = f"{self._commits_folder}/{commit}/{name}"
            n_merged = self._note(part)["merges"] if name in self._keys else 0
            parts = [*parts[: len(parts) - n_merged], part]
        return parts


def _upsert(base_df: DataFrame, updates_df: DataFrame, keys: list[str]) -> DataFrame:
    return updates_df.unionByName(
        base_df.join(updates_df.select(*keys), keys, "left_anti")
    ).select(*base_df.columns)
