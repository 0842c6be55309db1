"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from courtcast.plans.definitions import read_definition, resolve_dependencies
from courtcast.sources.tables import COLUMN_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in COLUMN_TYPES[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def rows_to_dicts(table: str, rows: Iterable[tuple]) -> list[dict]:
    """Convert tuples in the table's column order to dicts, filling omitted trailing columns with nulls."""
    columns = COLUMN_TYPES[table]
    return [{**dict.fromkeys(columns), **dict(zip(columns, row))} for row in rows]


def make_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows_to_dicts(table, rows)))


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in COLUMN_TYPES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def read_table_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_values, [round(value, 6) for value in float_values], float_values


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=2 * tolerance)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates. `tolerance` applies only to floats."""
    collected = [
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    ]
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in collected
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


class DuckDbRunner:
    """Runs SQL definitions in DuckDB over one folder of tables, computing each dependency once."""

    def __init__(self, folder: str):
        self._connection = duckdb.connect()
        self._made: set[str] = set()
        for table in COLUMN_TYPES:
            self._connection.read_parquet(f"{folder}/{table}.parquet").create_view(
                table
            )

    def query(self, sql: str) -> duckdb.DuckDBPyRelation:
        for name in resolve_dependencies(sql):
            if name not in self._made:
                self._connection.sql(read_definition(name)).create(name)
                self._made.add(name)
        return self._connection.sql(sql)

    def check(self, actual: DataFrame, sql: str) -> None:
        expected = self.query(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs run so far inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex

    def get_job_count() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group_id))

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield get_job_count
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


# Make Spark process small inputs like large ones: many input splits, many partitions and no automatic broadcast joins.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "512",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}

# Lower the thresholds so that a few kilobytes are too large to broadcast and count as a skewed partition.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
