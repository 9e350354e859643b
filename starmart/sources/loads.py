"""Crash-safe Parquet tables for incremental loads.

Each load is written to its own folder and becomes visible only once its commit marker exists.
Committed data is never rewritten, so writes don't affect readers and an interrupted load can
simply be retried. Concurrent writers are not supported.

If ``retained_loads`` is set, each table version stays readable for that many subsequent loads,
after which rows that no later version needs are deleted. A writer only cleans up folders it
created, so data that an earlier process had not yet expired is left in place.
"""

import json
from collections.abc import Collection, Iterable
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.membership import rows_with_keys, rows_without_keys
from starmart.operators.relational import latest_per_key
from starmart.session import with_settings
from starmart.sources import filesystem
from starmart.sources.files import UNSORTED_PARTITION_WRITES, write_parquet

_COMMIT_MARKER = "_COMMITTED"
_EXPIRY_MARKER = "_EXPIRED"
_ALL_PARTS = "all"
_BROADCAST_KEY_BYTES = 32_000_000
_BYTES_PER_ROW = 32


class ExpiredLoadError(LookupError):
    """Raised when reading rows that have been superseded and deleted."""


class LoadLog:
    """An append-only log that stores one DataFrame per load ID."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._seen: dict[int, str] = {}
        self._made: dict[int, filesystem.ManagedFolder] = {}

    def loads(self) -> list[int]:
        """Return the committed load IDs in commit order."""
        return list(self._paths())

    def append(self, load_id: int, df: DataFrame, metadata: dict | None = None) -> None:
        """Commit a load's rows and optional ``metadata``, unless the load is already committed.

        If ``df`` has an integer ``_part`` column, the output is partitioned by it.
        """
        load_ids = self.loads()
        if load_id not in load_ids:
            name = f"{len(load_ids):09d}_load_{load_id}"
            with suppress(
                FileExistsError
            ):  # The folder may remain from an interrupted attempt.
                self._made[load_id] = filesystem.ManagedFolder(
                    self.spark, self.folder, name
                )
            path = f"{self.folder}/{name}"
            write_parquet(
                df, path, partition_by=["_part"] if "_part" in df.columns else []
            )
            if metadata is not None:
                filesystem.write_text(self.spark, f"{path}/_NOTE", json.dumps(metadata))
            filesystem.write_text(self.spark, f"{path}/{_COMMIT_MARKER}", "")

    def expire(self, load_id: int, part: int | None = None) -> None:
        """Delete a load's data, or one ``_part`` partition, if this instance created its folder.

        The load stays committed and keeps its metadata. Reading the deleted rows raises an error.
        """
        folder = (
            self._made.pop(load_id, None) if part is None else self._made.get(load_id)
        )
        if folder:
            suffix = _ALL_PARTS if part is None else part
            filesystem.write_text(
                self.spark, f"{folder.path}/{_EXPIRY_MARKER}_{suffix}", ""
            )
            folder.remove_matching(
                "{_part=,part-}*" if part is None else f"_part={part}"
            )

    def note(self, load_id: int) -> dict:
        """Return the metadata stored with a load."""
        return json.loads(
            filesystem.read_text(self.spark, f"{self._paths()[load_id]}/_NOTE")
        )

    def read(self, *load_ids: int) -> DataFrame:
        """Read the rows of the given loads."""
        paths = self._paths()
        return self._scan([self._unexpired(paths[load_id]) for load_id in load_ids])

    def read_parts(self, load_parts: Collection[tuple[int, int]]) -> DataFrame:
        """Read the given (load ID, ``_part``) pairs without scanning other partitions."""
        paths, folders = self._paths(), []
        for load_id in sorted({load_id for load_id, _ in load_parts}):
            parts = {
                str(part)
                for part_load_id, part in load_parts
                if part_load_id == load_id
            }
            part_paths = filesystem.glob_paths(
                self.spark, self._unexpired(paths[load_id], parts), "_part=*"
            )
            folders += [
                folder for folder in part_paths if folder.rpartition("=")[2] in parts
            ]
        return self._scan(folders)

    def latest(self) -> DataFrame:
        """Read the last committed load, or return an empty DataFrame if there is none."""
        return self.read(*self.loads()[-1:])

    def _unexpired(self, path: str, parts: set[str] | None = None) -> str:
        """Return a load's path, raising if any of ``parts`` (default: all) has expired."""
        markers = filesystem.glob_paths(self.spark, path, f"{_EXPIRY_MARKER}_*")
        expired_parts = {marker.rpartition("_")[2] for marker in markers}
        if expired_parts and (parts is None or expired_parts & {_ALL_PARTS, *parts}):
            raise ExpiredLoadError(f"Rows of {path} have expired; retain more loads.")
        return path

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _paths(self) -> dict[int, str]:
        """Map load IDs to paths. Commits are immutable, so later calls only list new loads."""
        paths = dict(self._seen)
        while folders := self._committed(f"{len(paths):09d}" if paths else "*"):
            for folder in folders:
                version, load_id = map(int, folder.rpartition("/")[2].split("_load_"))
                if version != len(paths) or load_id in paths:
                    raise RuntimeError(
                        f"A load is missing or stored twice at or before {folder}."
                    )
                paths[load_id] = folder
        self._seen = paths
        return paths

    def _committed(self, version_glob: str) -> list[str]:
        markers = filesystem.glob_paths(
            self.spark, self.folder, f"{version_glob}_load_*/{_COMMIT_MARKER}"
        )
        return [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]


class PartitionedTable:
    """A table in which each load overwrites selected partitions, such as months.

    ``partition_expr`` is a SQL expression for a low-cardinality integer. Each load stores a
    manifest that maps every partition to the load containing its current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_expr: str,
        retained_loads: int | None = None,
    ):
        self.retained_loads = _validate_retention(retained_loads)
        self._partition = F.expr(partition_expr).alias("_part")
        self._log = LoadLog(spark, folder, schema)

    def loads(self) -> list[int]:
        """Return the committed load IDs in commit order."""
        return self._log.loads()

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``."""
        return {part for (part,) in df.select(self._partition).distinct().collect()}

    def replace(
        self,
        load_id: int,
        df: DataFrame,
        partitions: Iterable[int],
        unchanged_df: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df`` and ``unchanged_df``. Committed loads are skipped.

        ``unchanged_df`` holds rows read from this table, which are already partitioned and need
        no shuffle.
        """
        manifest = self.holders() | dict.fromkeys(partitions, load_id)
        partitioned_df = df.select("*", self._partition).hint("rebalance", "_part")
        if unchanged_df is not None:
            partitioned_df = partitioned_df.unionByName(
                unchanged_df.select("*", self._partition)
            )
            partitioned_df = with_settings(partitioned_df, UNSORTED_PARTITION_WRITES)
        self._log.append(load_id, partitioned_df, manifest)
        if self.retained_loads is not None:
            self._expire()

    def holders(self, as_of: int | None = None) -> dict[int, int]:
        """Map each partition to the load that last wrote it, as of ``as_of`` or the latest load."""
        load_ids = self.loads()[-1:] if as_of is None else [as_of]
        return {
            int(part): part_load_id
            for load_id in load_ids
            for part, part_load_id in self._log.note(load_id).items()
        }

    def read(
        self, partitions: Collection[int] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read some or all partitions. Later loads don't affect the result until it expires."""
        entries = self.holders(as_of).items()
        load_parts = {
            (load_id, part)
            for part, load_id in entries
            if partitions is None or part in partitions
        }
        return self._log.read_parts(load_parts)

    def _expire(self) -> None:
        """Delete the partition data superseded by the oldest retained version."""
        load_ids = self.loads()
        oldest_index = len(load_ids) - 1 - self.retained_loads
        if oldest_index > 0:
            before = self.holders(load_ids[oldest_index - 1])
            after = self.holders(load_ids[oldest_index])
            for part, load_id in before.items() - after.items():
                self._log.expire(load_id, part)


class KeyedTable:
    """A merge-on-read table with one row per ``key``, where each load writes only its upserts.

    Rows are hash-partitioned by key into ``buckets``, so small lookups avoid a full scan. The
    first load fixes the bucket count; aim for about 1 GB per bucket.

    A full snapshot is written every ``snapshot_every`` loads, which limits the number of folders
    that a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        snapshot_every: int = 10,
        buckets: int = 8,
        retained_loads: int | None = None,
    ):
        self.retained_loads = _validate_retention(retained_loads)
        self.key = key
        self.snapshot_every = snapshot_every
        self._changes = LoadLog(spark, f"{folder}/changes", f"{schema}, _turn int")
        self._snapshots = LoadLog(spark, f"{folder}/snapshots", f"{schema}, _turn int")
        load_ids = self.loads()
        self.buckets = (
            self._changes.note(load_ids[0])["buckets"] if load_ids else buckets
        )

    def loads(self) -> list[int]:
        """Return the committed load IDs in commit order."""
        return self._changes.loads()

    def upsert(self, load_id: int, df: DataFrame, shuffled: bool = False) -> None:
        """Upsert ``df``, which must have one row per key. Committed loads are skipped.

        If ``df`` was just ``shuffled`` by key, it keeps its partitioning and is written to one file
        per task and bucket. Otherwise it is first repartitioned by bucket.
        """
        versioned_df = df.withColumn("_turn", F.lit(len(self.loads())))
        self._changes.append(
            load_id, self._in_buckets(versioned_df, shuffled), {"buckets": self.buckets}
        )
        load_ids = self.loads()
        if len(load_ids) % self.snapshot_every == 0:
            self._snapshots.append(load_ids[-1], self._in_buckets(self._combined()))
        if self.retained_loads is not None:
            self._expire(load_ids[: -self.retained_loads - 1])

    def written_by(self, *load_ids: int) -> DataFrame:
        """Return the rows written by the given loads, including any superseded since."""
        return self._changes.read(*load_ids).drop("_turn")

    def current(self) -> DataFrame:
        """Return the current table. Later loads don't affect the result until it expires."""
        return self._combined().drop("_turn")

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, reading only their buckets.

        Key sets of up to 32 MB are broadcast, so unmatched rows are never shuffled.
        For larger key sets, see :func:`rows_with_keys`.
        """
        if not self.loads():
            return self.current()
        key_bytes = F.sum(
            F.octet_length(F.col(self.key).cast("string")) + _BYTES_PER_ROW
        )
        bucket_bytes = dict(
            keys_df.dropna().groupBy(self._bucket()).agg(key_bytes).collect()
        )
        base_df, changes_df = (
            log.read_parts(
                {(load_id, bucket) for load_id in load_ids for bucket in bucket_bytes}
            )
            for log, load_ids in self._base_and_recent()
        )
        stored_df = base_df.unionByName(changes_df)
        if sum(bucket_bytes.values()) <= _BROADCAST_KEY_BYTES:
            matched_df = stored_df.join(F.broadcast(keys_df), self.key, "left_semi")
        else:
            matched_df = rows_with_keys(stored_df, keys_df, self.key)
        return latest_per_key(matched_df, [self.key], ["_turn"]).drop("_turn")

    def _expire(self, expired_load_ids: list[int]) -> None:
        """Delete the data superseded by a snapshot once it predates all retained versions."""
        snapshot_ids = self._snapshots.loads() if expired_load_ids else []
        if snapshot_ids and expired_load_ids[-1] in snapshot_ids:
            for load_id in expired_load_ids:
                self._changes.expire(load_id)
            for load_id in snapshot_ids[: snapshot_ids.index(expired_load_ids[-1])]:
                self._snapshots.expire(load_id)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def _in_buckets(self, df: DataFrame, shuffled: bool = False) -> DataFrame:
        if not shuffled:
            # Spark partitions by the same hash, so each task writes one bucket.
            df = df.repartition(self.buckets, self.key)
        return df.withColumn("_part", self._bucket())

    def _base_and_recent(self) -> list[tuple[LoadLog, list[int]]]:
        """Return (log, load IDs) pairs for the latest full snapshot and the changes since."""
        load_ids = self.loads()
        base_ids = self._snapshots.loads()[-1:]
        if not base_ids:
            return [(self._changes, load_ids[:1]), (self._changes, load_ids[1:])]
        return [
            (self._snapshots, base_ids),
            (self._changes, load_ids[load_ids.index(base_ids[0]) + 1 :]),
        ]

    def _combined(self) -> DataFrame:
        """Merge later changes into the base snapshot.

        The large base is only filtered; just the changes are shuffled.
        """
        (base_log, base_ids), (_, change_ids) = self._base_and_recent()
        base_df = base_log.read(*base_ids)
        if not change_ids:
            return base_df
        changes_df = self._changes.read(*change_ids)
        unchanged_df = rows_without_keys(base_df, changes_df, self.key)
        return latest_per_key(changes_df, [self.key], ["_turn"]).unionByName(
            unchanged_df
        )


def _validate_retention(retained_loads: int | None) -> int | None:
    if retained_loads is not None and retained_loads < 0:
        raise ValueError("The number of retained loads must not be negative.")
    return retained_loads
