"""Versioned Parquet tables that support updates alongside concurrent reads.

Overwriting a directory deletes the old rows before the new ones are written, which is unsafe for an
incremental job that reads the old rows as input. Instead, each change is staged in a new directory and
published atomically by a small commit file that lists the table's current data directories::

    orders/_data/write=w1f0c.../month_key=202609/part-....parquet
    orders/_commits/0000000002.json

The commit also records the job's progress (a high-water mark or batch ID), so data and progress
stay consistent. A job that stops before committing leaves only orphan files.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.types import StructType

from tillhouse.errors import UnfinishedLoad
from tillhouse.operators.frames import column_signatures
from tillhouse.operators.joins import coerce_join_keys, skew_join, filter_to_key_range
from tillhouse.operators.sieve import sift
from tillhouse.runtime import cached
from tillhouse.sources.catalog import NULL_PARTITION
from tillhouse.sources.files import parquet_codec, read_parquet
from tillhouse.sources.folder import Folder

Partition = int | None
Progress = Mapping[str, Any]

# Identifies the write that produced a data directory. Exposed to SQL as an extra partition column.
WRITE_COLUMN = "write"

_STREAM_LOG = "_spark_metadata"

# This non-Parquet file makes direct Parquet reads of a converted directory fail instead of returning stale rows.
_SUPERSEDED_MARKER = "SUPERSEDED-read-this-table-through-its-commits.txt"


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written but not yet committed."""

    folders: list[str]
    rows: DataFrame


class VersionedTable:
    """A snapshot of a table taken when it is opened, plus any changes committed through this instance.

    ``partition_by`` is a low-cardinality integer column, such as a month or a hash bucket.
    Changes rewrite only the affected partitions. Readers can omit it.

    A plain Parquet directory can also be opened. The first change rewrites it by partition, after
    which it must be read through this class or the SQL catalog. Concurrency control is optimistic:
    if two writers open the same version, the second commit fails.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._data = f"{self.path}/_data"
        self._root = Folder(spark, self.path)
        latest_version = self._newest_version()
        self._commit = (
            json.loads(self._root.read_text(_commit_file_path(latest_version)))
            if latest_version
            else {}
        )
        self.partition_by = self._commit.get("partition_by", partition_by)
        if partition_by not in (None, self.partition_by):
            raise ValueError(
                f"{path} is partitioned by {self.partition_by}, not by {partition_by}"
            )

    @property
    def exists(self) -> bool:
        """Whether the table exists, even if it is empty."""
        return bool(self._commit) or self.is_plain

    @property
    def is_plain(self) -> bool:
        """Whether the directory contains a plain Parquet dataset with no commits."""
        return not self._commit and bool(self._plain_files())

    @property
    def progress(self) -> Progress:
        """The progress metadata that jobs recorded in their commits."""
        return self._commit.get("progress", {})

    @property
    def folders(self) -> list[str]:
        """The data directories of this version, relative to ``_data``."""
        return self._commit.get("folders", [])

    @property
    def folder_paths(self) -> dict[str, str]:
        """A mapping from each data directory of this version to its full path."""
        return {folder: f"{self._data}/{folder}" for folder in self.folders}

    def finished(self) -> VersionedTable:
        """Return this table if a commit, streaming log or ``_SUCCESS`` marker shows its load completed, or raise.

        A failed write leaves an empty or partial directory, which would otherwise be read as a smaller dataset.
        """
        write_succeeded = self._root.holds("_SUCCESS") and not self._root.holds(
            "_temporary"
        )
        if not (self._commit or write_succeeded or self._last_stream_batch()):
            raise UnfinishedLoad(self.path)
        return self

    def fingerprint(self) -> str:
        """Return a short string that changes whenever the data in a fully loaded table changes."""
        if self._commit:
            return " ".join(self.folders)
        marker_file = self._last_stream_batch() or "_SUCCESS"
        return (
            f"{marker_file} {self._root.changed_at(marker_file)} {self._root.extent()}"
        )

    def folders_outside(self, partitions: Collection[Partition]) -> list[str]:
        """Return the data directories that do not belong to the given partitions."""
        return [
            folder for folder in self.folders if partition_of(folder) not in partitions
        ]

    def read(self, schema: str | None = None) -> DataFrame:
        """Read all rows, using the DDL ``schema`` if given. Supports partition pruning."""
        if self._commit:
            return self._scan(
                self.folders, StructType.fromDDL(schema) if schema else self._schema()
            )
        if schema:
            return read_parquet(self.spark, self.path, StructType.fromDDL(schema))
        return self.spark.read.parquet(self.path)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        return self._scan(
            [folder for folder in self.folders if partition_of(folder) in partitions],
            self._schema(),
        )

    def partitions_in(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.partition_by).distinct().collect()}

    def draft(self, df: DataFrame, rows_per_file: int | None = None) -> StagedWrite:
        """Stage rows without committing them.

        Rows are rebalanced so that a small partition produces one file and a large one is split across
        tasks. Setting ``rows_per_file`` skips the rebalance to preserve the caller's data layout.
        """
        output_df = df if rows_per_file else df.hint("rebalance", self.partition_by)
        return self.draft_unshuffled(output_df, rows_per_file)

    def draft_unshuffled(
        self, df: DataFrame, rows_per_file: int | None = None
    ) -> StagedWrite:
        """Like :meth:`draft`, but without a shuffle: each task writes one file per partition value in its rows.

        Use this for rows read directly from files, which the scan has already distributed evenly.
        """
        write_dir = f"{WRITE_COLUMN}=w{uuid.uuid4().hex}"
        writer = df.write.partitionBy(self.partition_by).option(
            "maxRecordsPerFile", rows_per_file or 0
        )
        writer.parquet(
            f"{self._data}/{write_dir}", compression=parquet_codec(self.spark)
        )
        folders = self._partition_folders(write_dir)
        return StagedWrite(folders, self._scan(folders, df.schema))

    def commit(
        self,
        staged: StagedWrite,
        keep: Collection[str] = (),
        progress: Progress | None = None,
    ) -> None:
        """Commit a new version consisting of the staged write and the existing directories listed in ``keep``."""
        if keep and not column_signatures(self._schema()) <= column_signatures(
            staged.rows.schema
        ):
            raise ValueError(
                f"The new rows for {self.path} lack columns of the stored ones, or change their types"
            )
        commit = {
            "version": self._commit.get("version", 0) + 1,
            "partition_by": self.partition_by,
            "schema": staged.rows.schema.jsonValue(),
            "folders": [*keep, *staged.folders],
            "progress": {**self.progress, **(progress or {})},
        }
        was_plain = self.is_plain
        self._root.publish_text(
            _commit_file_path(commit["version"]), json.dumps(commit)
        )
        self._commit = commit
        if was_plain:
            self._root.publish_text(
                _SUPERSEDED_MARKER,
                "The newest file in _commits lists the current data folders.\n",
            )

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Replace all rows."""
        self.commit(self.draft(df), progress=progress)

    def append(self, staged: StagedWrite, progress: Progress | None = None) -> None:
        """Append a staged write without rewriting existing files."""
        self._refuse_plain()
        self.commit(staged, self.folders, progress)

    def add(
        self, df: DataFrame, partition_expr: Column, progress: Progress | None = None
    ) -> None:
        """Append rows, computing their partition values with ``partition_expr``.

        A plain Parquet dataset is rewritten in the same commit, but only the new rows are shuffled.
        """
        df = (
            df.withColumn("_partition", partition_expr)
            .hint("rebalance", "_partition")
            .drop("_partition")
        )
        if self.is_plain:
            df = self.finished().read().unionByName(df, allowMissingColumns=True)
        elif self._commit:
            df = self.read_partitions(()).unionByName(df, allowMissingColumns=True)
        self.commit(
            self.draft_unshuffled(df.withColumn(self.partition_by, partition_expr)),
            self.folders,
            progress,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        progress: Progress | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Any listed partition with no rows in ``df`` is dropped."""
        self._refuse_plain()
        self.commit(self.draft(df), self.folders_outside(partitions), progress)

    def fold(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
        also: Collection[Partition] = (),
    ) -> set[Partition]:
        """Overwrite the partitions in ``df`` and those listed in ``also`` with ``combine(existing rows + df)``.

        Returns the partitions that were overwritten.
        """
        with cached(df):
            affected_partitions = self.partitions_in(df).union(also)
            union_df = (
                df.unionByName(
                    self.read_partitions(affected_partitions), allowMissingColumns=True
                )
                if self._commit
                else df
            )
            self.replace_partitions(combine(union_df), affected_partitions, progress)
        return affected_partitions

    def merge(
        self, keys_df: DataFrame, source_df: DataFrame, partition_expr: Column
    ) -> None:
        """Delete existing rows that match ``keys_df`` and insert ``source_df``, across all partitions.

        ``partition_expr`` computes each row's partition value. Columns missing from either side are filled with null.
        Existing rows are shuffled only if they match a prefilter on the key hashes; the rest are rewritten directly.
        """
        with cached(
            source_df.withColumn(self.partition_by, partition_expr)
        ) as inserts_df:
            if self._commit:
                in_range_df = filter_to_key_range(
                    self.read(), keys_df, keys_df.columns[0]
                )
                matched_partitions_df = skew_join(
                    in_range_df, keys_df, keys_df.columns, "left_semi"
                ).select(self.partition_by)
                affected_partitions = self.partitions_in(
                    inserts_df.select(self.partition_by).union(matched_partitions_df)
                )
                target_df, retained_folders = self.read_partitions(
                    affected_partitions
                ), self.folders_outside(affected_partitions)
            else:
                target_df, retained_folders = (
                    self.finished()
                    .read()
                    .withColumn(self.partition_by, partition_expr),
                    [],
                )
            key_hash = xxhash64(*coerce_join_keys(target_df, keys_df, keys_df.columns))
            flagged_df = sift(target_df, key_hash, keys_df.select(key_hash))
            unmatched_df = skew_join(
                flagged_df.filter("caught").select("row.*"),
                keys_df,
                keys_df.columns,
                "left_anti",
            )
            rebalanced_df = inserts_df.unionByName(
                unmatched_df, allowMissingColumns=True
            ).hint("rebalance", self.partition_by)
            passthrough_df = flagged_df.filter("NOT caught").select("row.*")
            self.commit(
                self.draft_unshuffled(
                    rebalanced_df.unionByName(passthrough_df, allowMissingColumns=True)
                ),
                retained_folders,
            )

    def file_counts(self) -> DataFrame:
        """Return the ``file_count`` of each partition, to help decide when to compact."""
        files_df = (
            self.read().select(self.partition_by, "_metadata.file_path").distinct()
        )
        return files_df.groupBy(self.partition_by).agg(count("*").alias("file_count"))

    def unused_folders(self) -> list[str]:
        """Return the data paths this version does not reference, including superseded plain Parquet files.

        A retention job can delete these paths. The commit files are small and must never be deleted.
        """
        write_dirs = Folder(self.spark, self._data).names()
        all_folders = {
            folder
            for write_dir in write_dirs
            for folder in self._partition_folders(write_dir)
        }
        superseded_paths = (
            [f"{self.path}/{name}" for name in self._plain_files()]
            if self._commit
            else []
        )
        return [
            *superseded_paths,
            *(
                f"{self._data}/{folder}"
                for folder in sorted(all_folders - set(self.folders))
            ),
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, or return 0 if there are no commits.

        Versions are consecutive from 1, so there is no need to list a long-running stream's many commit files.
        """
        upper_bound = 1
        while self._root.holds(_commit_file_path(upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates,
            True,
            key=lambda version: not self._root.holds(_commit_file_path(version)),
        )

    def _plain_files(self) -> list[str]:
        return [
            name
            for name in self._root.names()
            if name[0] not in "_." and name != _SUPERSEDED_MARKER
        ]

    def _last_stream_batch(self) -> str | None:
        log_files = [
            name
            for name in Folder(self.spark, f"{self.path}/{_STREAM_LOG}").names()
            if name[0].isdigit()
        ]
        return (
            f"{_STREAM_LOG}/{max(log_files, key=lambda name: int(name.partition('.')[0]))}"
            if log_files
            else None
        )

    def _partition_folders(self, write_dir: str) -> list[str]:
        names = Folder(self.spark, f"{self._data}/{write_dir}").names()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _schema(self) -> StructType:
        return StructType.fromJson(self._commit["schema"])

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _refuse_plain(self) -> None:
        if self.is_plain:
            raise ValueError(
                f"{self.path} holds a plain Parquet dataset, whose rows this change would hide"
            )


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def partition_of(folder: str) -> Partition:
    """Parse the partition value from a data directory's path."""
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else int(value)
