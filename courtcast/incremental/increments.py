"""Incremental aggregates that accept new deliveries without a full rewrite.

A day's games involve nearly all teams, so they touch every bucket of a season. Their totals are therefore appended as
an increment and merged on read. Increments of similar size are compacted on write (Bentley and Saxe 1980): after n
similarly sized deliveries, a bucket has about log n increments, and each row has been written about log n times
instead of n. The same compaction keeps the folder count of an append-only table low as it grows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.core.workspace import stage
from courtcast.sources.stored import Delivery, PartitionKey, StoredTable, part_of

# An increment is compacted into a new one unless the ratio of their delivered row counts exceeds this threshold.
_SIZE_RATIO = 2
# An append-only table skips the shuffle if the resulting files would average at least this many rows.
_ROWS_PER_FILE = 10_000


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class IncrementalTable(StoredTable):
    """A merge-on-read table that merges its increments with `combine` and transforms the result with `finalize`.

    `combine` must accept its own output as input and return the same result however the rows are batched. Rows that it
    merges must share a season and `bucket_by` values. If `bucket_by` is empty, there is no season partitioning either.

    With `reread`, a delivery is scanned twice instead of being staged in scratch storage. Use it for rows read directly
    from files, where scans are cheap and deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_by: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] = _identity,
        finalize: Callable[[DataFrame], DataFrame] = _identity,
        reread: bool = False,
    ):
        super().__init__(spark, path, bucket_by=bucket_by)
        self._combine = combine
        self._present = finalize
        self._reread = reread

    def read(self, partitions: Collection[PartitionKey] | None = None) -> DataFrame:
        return self._present(self._combine(super().read(partitions)))

    def append(self, rows: DataFrame, delivery: Delivery | None = None) -> None:
        """Append `rows` in a single commit, compacting them with existing increments of similar or smaller size."""
        if self.has_merged(delivery):
            return
        rows = self._combine(rows)
        state = self.log.current() or {"folders": []}
        rows = rows if self._reread else stage(rows)
        folders_to_compact = []
        new_sizes, new_file_count = self._measure(rows)
        needs_shuffle = (
            self._combine is not _identity
            or sum(new_sizes.values()) < _ROWS_PER_FILE * new_file_count
        )
        sizes = {
            folder: state.get("sizes", {}).get(folder, 0) for folder in state["folders"]
        }
        for folder in reversed(state["folders"]):
            if (partition := self._part(folder)) in new_sizes and sizes[
                folder
            ] <= _SIZE_RATIO * new_sizes[partition]:
                new_sizes[partition] += sizes.pop(folder)
                folders_to_compact.append(folder)
        if folders_to_compact:
            rows = self._combine(
                self._scan(state, folders_to_compact).select(*rows.columns).union(rows)
            )
        new_state = self._write(rows, needs_shuffle)
        sizes |= {
            folder: new_sizes[self._part(folder)] for folder in new_state["folders"]
        }
        self.log.commit({**new_state, "folders": list(sizes), "sizes": sizes}, delivery)

    def _measure(self, rows: DataFrame) -> tuple[dict[tuple[int, ...], int], int]:
        """Return the row count per table partition and the number of files a write without a shuffle would create."""
        keys = ["season", self._bucket()] if self.bucket_by else []
        grouped = rows.withColumn("_task", F.spark_partition_id()).groupBy(keys)
        counts = grouped.agg(F.count("*"), F.count_distinct("_task")).collect()
        return {tuple(partition): count for *partition, count, _ in counts}, sum(
            num_tasks for *_, num_tasks in counts
        )

    def _part(self, folder: str) -> tuple[int, ...]:
        return part_of(folder) if self.bucket_by else ()
