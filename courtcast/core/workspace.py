"""Manage intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import atexit
import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtcast.core import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 10

Result = TypeVar("Result")

_SCRATCH_PROPERTY = "courtcast.scratch"
_PASSING_CHECKPOINTS_PROPERTY = "courtcast.passingCheckpoints"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setup_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is configured, only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        current_folder = sc.getCheckpointDir()
        if configured_folder:
            if current_folder is None or not files.is_subpath(
                spark, current_folder, configured_folder
            ):
                sc.setCheckpointDir(configured_folder)
        elif current_folder is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            temp_folder = tempfile.TemporaryDirectory(
                prefix="courtcast-", ignore_cleanup_errors=True
            )
            atexit.register(temp_folder.cleanup)
            sc.setCheckpointDir(temp_folder.name)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    parent = spark.sparkContext.getLocalProperty(
        _SCRATCH_PROPERTY
    ) or get_checkpoint_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def passing_scratch(
    spark: SparkSession, with_checkpoints: bool = False
) -> Iterator[None]:
    """Create scratch paths in a temporary folder deleted on exit, so long-running streams do not accumulate them.

    If `with_checkpoints` is set, checkpoints are staged there too instead of being left to Spark's context cleaner.
    """
    sc = spark.sparkContext
    property_names = (
        [_SCRATCH_PROPERTY, _PASSING_CHECKPOINTS_PROPERTY]
        if with_checkpoints
        else [_SCRATCH_PROPERTY]
    )
    previous_values = {name: sc.getLocalProperty(name) for name in property_names}
    with files.draft_folder(spark, get_checkpoint_folder(spark), "passing") as folder:
        for name in property_names:
            sc.setLocalProperty(name, folder)
        try:
            yield
        finally:
            for name, value in previous_values.items():
                sc.setLocalProperty(name, value)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config value, and restore the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files after each query, so loops that materialize each step do not accumulate them."""
    return session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def get_details_folder(output_path: str) -> str:
    """Return the folder for an output's reports, quarantined rows and intermediate tables."""
    return f"{output_path.rstrip('/')}.details"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate the lineage. Best for aggregates that are read back in full."""
    if rows.sparkSession.sparkContext.getLocalProperty(_PASSING_CHECKPOINTS_PROPERTY):
        return stage(rows)
    get_checkpoint_folder(rows.sparkSession)
    # toDF assigns new expression IDs to the columns, without which Spark may fail to join the result to its source.
    return rows.toDF(*rows.columns).checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet and read them back.

    Unlike a checkpoint, the result supports column pruning and has an accurate size estimate, which suits large
    tables and the state of long iterative jobs.
    """
    folder = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from a query plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in struct_type))
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model statistics, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def estimate_partition_count(
    spark: SparkSession, rows: float, rows_per_task: int
) -> int:
    """Return a partition count based on row count, at least one per core, for stages costlier than their bytes imply."""
    return max(math.ceil(rows / rows_per_task), spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
