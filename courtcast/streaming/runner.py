"""Helpers for reading a file stream and writing a stream to a stored table."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtcast.core import files
from courtcast.core.workspace import passing_scratch
from courtcast.sources.stored import Delivery, StoredTable
from courtcast.sources.tables import get_schema_ddl


class StreamingTable(NamedTuple):
    """A stored table and the streaming query that updates it."""

    table: StoredTable
    query: StreamingQuery

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `folder`, using the declared schema of an input table."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(get_schema_ddl(table))
        .options(**options)
        .parquet(folder)
    )


def feed(
    stream: DataFrame,
    table: StoredTable,
    merge: Callable[[DataFrame, Delivery], None],
    interval: str | None = None,
) -> StreamingTable:
    """Call `merge(batch, delivery)` for each micro-batch. Restarts resume from a checkpoint stored with the table.

    With a trigger `interval`, such as '10 minutes', the query runs indefinitely; otherwise it processes all
    available input and stops.
    """
    spark = stream.sparkSession
    checkpoint_dir = f"{table.path}/_progress"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(files.read_bytes(spark, f"{checkpoint_dir}/metadata"))[
            "id"
        ]
        with passing_scratch(spark):
            merge(batch, Delivery(f"batch-{batch_id}", query_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return StreamingTable(table, writer.start(checkpointLocation=checkpoint_dir))
