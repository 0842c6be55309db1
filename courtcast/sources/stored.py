"""Versioned Parquet tables with atomic overwrites and appends, backed by plain folders.

Each write goes to a new folder and becomes visible once a small commit file references it. If a job fails before
committing, the previous version stays readable. Data is never deleted. Each path supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtcast.core import files
from courtcast.core.workspace import create_empty_df

# Number of buckets per season for new tables. A table's bucket count is fixed at creation.
BUCKETS_SETTING = "spark.courtcast.buckets"
DEFAULT_BUCKETS = 8

# A whole season, or a (season, bucket) pair.
PartitionKey = int | tuple[int, int]


class DeliveryConflictError(ValueError):
    """Raised when a delivery reuses the name of a committed delivery with different content."""


class Delivery(NamedTuple):
    """Idempotency key for a write: a batch name and a fingerprint that detects conflicting reuse of that name."""

    name: str
    fingerprint: str


def content_fingerprint(table: DataFrame) -> str:
    """Compute a fingerprint of all values in the table, independent of row order and partitioning."""
    row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns))
    row_count, hash_sum = table.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def resolve_delivery(delivery: Delivery | str, *inputs: DataFrame) -> Delivery:
    """Return a `Delivery` unchanged, or build one from a name and the content fingerprints of `inputs`."""
    if isinstance(delivery, Delivery):
        return delivery
    return Delivery(delivery, " ".join(map(content_fingerprint, inputs)))


class CommitLog:
    """Consecutively numbered commit files for one stored result. The latest commit describes its current state."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = f"{path}/_commits"
        self._last_seen = 0

    def version(self) -> int:
        """Return the latest commit version, or 0 if there is none. Uses exponential search to avoid listing the log."""
        latest, step = self._last_seen, 1
        while self._exists(latest + step):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step if self._exists(latest + step) else 0
        self._last_seen = latest
        return latest

    def current(self) -> dict | None:
        return self._read(version)["state"] if (version := self.version()) else None

    def has(self, delivery: Delivery) -> bool:
        """Return whether this delivery was committed. Raises if its name was committed with a different fingerprint."""
        attempts = [
            int(name)
            for name in files.list_names(self.spark, self._attempts(delivery))
            if name.isdigit()
        ]
        for version in filter(self._exists, attempts):
            name, fingerprint = self._read(version)["delivery"] or (None, None)
            if name == delivery.name:
                if fingerprint != delivery.fingerprint:
                    raise DeliveryConflictError(
                        f"{self.folder} already has a delivery {name!r} with other content"
                    )
                return True
        return False

    def new_folder_name(self) -> str:
        """Generate a unique data folder name for the next version, so retries do not collide."""
        return f"version=v{self.version() + 1}-{uuid.uuid4().hex[:12]}"

    def commit(self, state: dict, delivery: Delivery | None = None) -> None:
        """Commit `state`. A delivery's target version is recorded first, so its commit can be looked up by name."""
        version = self.version() + 1
        if delivery:
            files.make_folder(self.spark, f"{self._attempts(delivery)}/{version}")
        payload = json.dumps({"delivery": delivery, "state": state})
        files.publish_bytes(
            self.spark, self.folder, _commit_filename(version), payload.encode()
        )

    def _attempts(self, delivery: Delivery) -> str:
        return f"{self.folder}/deliveries/named-{quote(delivery.name, safe='')}"

    def _exists(self, version: int) -> bool:
        return files.exists(self.spark, f"{self.folder}/{_commit_filename(version)}")

    def _read(self, version: int) -> dict:
        return json.loads(
            files.read_bytes(self.spark, f"{self.folder}/{_commit_filename(version)}")
        )


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"


class StoredTable:
    """A Parquet table with a commit log, where updates rewrite only the affected partitions.

    `by_season` partitions by season. `bucket_by` further splits each season into buckets by a hash of those columns.
    Writes tagged with a delivery are idempotent: replaying the same delivery is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_season: bool = False,
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.bucket_by = list(bucket_by)
        self.log = CommitLog(spark, path)
        self._levels = (
            ["season", "bucket"] if bucket_by else ["season"] if by_season else []
        )
        self._layout_log = self.log

    def split_alike(self, path: str) -> StoredTable:
        """Return a co-partitioned table at `path`, which can be derived from this one partition by partition."""
        derived = StoredTable(self.spark, path, bool(self._levels), self.bucket_by)
        derived._layout_log = self.log
        return derived

    def exists(self) -> bool:
        return self.log.version() > 0

    def has_merged(self, delivery: Delivery | None) -> bool:
        return delivery is not None and self.log.has(delivery)

    def folders(self) -> list[str]:
        """List the current version's Parquet folders, relative to the table path."""
        state = self.log.current()
        return state["folders"] if state else []

    def superseded_folders(self) -> list[str]:
        """List folders the current version does not reference. They are safe to delete while no job uses the table."""
        version_folders = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("version=")
        ]
        return sorted(set(self._data_folders(version_folders)) - set(self.folders()))

    def seasons(self) -> list[int]:
        return sorted({part_of(folder)[0] for folder in self.folders()})

    def parts_of(self, rows: DataFrame) -> set[tuple[int, int]]:
        """Collect the distinct (season, bucket) keys of `rows`. The result size is bounded by the partition count."""
        return set(
            map(tuple, rows.select("season", self._bucket()).distinct().collect())
        )

    def read(self, partitions: Collection[PartitionKey] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later commits do not affect the result."""
        state = self.log.current()
        if state is None:
            raise FileNotFoundError(f"No stored table at {self.path}")
        return self._scan(
            state,
            [
                folder
                for folder in state["folders"]
                if _is_in_partitions(folder, partitions)
            ],
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[PartitionKey] | None = None,
        delivery: Delivery | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `rows`."""
        self._commit(
            rows,
            [
                folder
                for folder in self.folders()
                if not _is_in_partitions(folder, partitions)
            ],
            delivery,
        )

    def append(self, rows: DataFrame, delivery: Delivery | None = None) -> None:
        self._commit(rows, self.folders(), delivery)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        delivery: Delivery,
    ) -> None:
        """Overwrite the affected partitions with `combine` applied to the union of their rows and `changes`.

        `combine` receives the columns of `changes` and must preserve them; it may add derived columns. Rows that
        it combines must have the same season and `bucket_by` values.
        """
        if self.has_merged(delivery):
            return
        if not self.exists():
            self.replace(combine(changes), delivery=delivery)
            return
        partitions = self.parts_of(changes)
        existing_rows = self.read(partitions).select(*changes.columns)
        self.replace(combine(existing_rows.unionByName(changes)), partitions, delivery)

    def _layout(self) -> dict:
        state = self.log.current() or self._layout_log.current()
        partition_spec = {"levels": self._levels, "bucket_by": self.bucket_by}
        if state is None:
            return {
                **partition_spec,
                "buckets": int(
                    self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
                ),
            }
        if any(
            state["layout"][name] != value for name, value in partition_spec.items()
        ):
            raise ValueError(
                f"{self.path} is split as {state['layout']}, not as {partition_spec}"
            )
        return state["layout"]

    def _bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(*self.bucket_by), F.lit(self._layout()["buckets"]))
            if self.bucket_by
            else F.lit(0)
        )

    def _scan(self, state: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(files.escape_glob(f"{self.path}/{name}") for name in folders)
        ).select(*schema.names)

    def _commit(
        self, rows: DataFrame, retained_folders: list[str], delivery: Delivery | None
    ) -> None:
        if not self.has_merged(delivery):
            new_state = self._write(rows)
            self.log.commit(
                {**new_state, "folders": retained_folders + new_state["folders"]},
                delivery,
            )

    def _write(self, rows: DataFrame, rebalance: bool = True) -> dict:
        """Write `rows` to new folders and return a table state that references only those folders.

        With `rebalance`, rows are first shuffled by season and bucket to avoid writing many small files.
        """
        state = {"schema": rows.schema.jsonValue(), "layout": self._layout()}
        version = self.log.new_folder_name()
        if self.bucket_by:
            rows = rows.withColumn("bucket", self._bucket())
            rows = rows.hint("rebalance", *self._levels) if rebalance else rows
        rows.write.parquet(f"{self.path}/{version}", partitionBy=self._levels)
        return {**state, "folders": self._data_folders([version])}

    def _data_folders(self, version_folders: list[str]) -> list[str]:
        state, paths = self.log.current(), version_folders
        for level in state["layout"]["levels"] if state else self._levels:
            listings = (
                (parent, files.list_names(self.spark, f"{self.path}/{parent}"))
                for parent in paths
            )
            paths = [
                f"{parent}/{name}"
                for parent, names in listings
                for name in names
                if name.startswith(f"{level}=")
            ]
        return paths


def part_of(folder: str) -> tuple[int, int]:
    """Parse the (season, bucket) partition key from a data folder path."""
    season, bucket = re.search(r"season=(-?\d+)(?:/bucket=(\d+))?$", folder).groups("0")
    return int(season), int(bucket)


def _is_in_partitions(folder: str, partitions: Collection[PartitionKey] | None) -> bool:
    return (
        partitions is None
        or (partition_key := part_of(folder)) in partitions
        or partition_key[0] in partitions
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored table at `path` with `rows` and read it back."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
