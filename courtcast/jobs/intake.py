"""Raw data ingestion: load the inputs and quarantine invalid records."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.core.workspace import run_concurrently, stage
from courtcast.operators import quality
from courtcast.operators.matchups import malformed_requests
from courtcast.sources.league_files import FILE_KINDS, read_league_table
from courtcast.sources.stored import store

_log = logging.getLogger(__name__)


class ValidatedGames(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


def set_aside(rows: DataFrame, path: str, what: str) -> DataFrame:
    """Quarantine rows for manual review and log a warning if there are any."""
    quarantined = store(rows, path)
    if count := quarantined.count():
        _log.warning("%d %s are listed in %s", count, what, path)
    return quarantined


def quarantine_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    return set_aside(
        malformed_requests(requests),
        f"{output_dir}/malformed_requests",
        "malformed requests",
    )


def validate_games(games: DataFrame, output_dir: str) -> ValidatedGames:
    """Write each game report to exactly one of two tables: clean games, or invalid games with their rule violations."""
    validated = stage(quality.with_broken_rules(games))
    is_invalid = F.array_size("broken_rules") > 0
    writes = [
        partial(
            store,
            validated.where(~is_invalid).drop("broken_rules"),
            f"{output_dir}/clean_games",
        ),
        partial(
            set_aside,
            validated.where(is_invalid),
            f"{output_dir}/faulty_games",
            "faulty game reports",
        ),
    ]
    return ValidatedGames(*run_concurrently(games.sparkSession, writes))


def ingest_league_folder(
    spark: SparkSession, data_dir: str, output_dir: str, parse_text_nulls: bool = False
) -> dict[str, DataFrame]:
    """Load a folder of league CSV files into one stored table per file kind and return the tables by name.

    With `parse_text_nulls`, markers such as `NA` are also read as null in string columns, as other tools export them.
    """

    def load_table(name: str) -> DataFrame:
        return store(
            read_league_table(spark, data_dir, name, parse_text_nulls),
            f"{output_dir}/{name}",
        )

    return dict(
        zip(
            FILE_KINDS,
            run_concurrently(spark, [partial(load_table, name) for name in FILE_KINDS]),
        )
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile columns per table and league: row, null and exact distinct counts, plus integer min, max and mean."""
    group_keys = ["table_name", "league", "column_name"]
    number = F.col("number")
    frequency = F.col("count")
    value_counts = reduce(
        DataFrame.unionByName, (_count_values(name, df) for name, df in tables.items())
    )
    is_null = number.isNull() & F.isnull("text")
    mean = F.sum(number.cast("decimal(19, 0)") * frequency).cast("double") / F.sum(
        F.when(~is_null, frequency)
    )
    return value_counts.groupBy(*group_keys).agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(is_null, frequency).otherwise(0)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        mean.alias("mean_value"),
    )


def _count_values(table_name: str, df: DataFrame) -> DataFrame:
    """Count each `number` or `text` value per league and column. Table and column names are added after aggregation."""
    types = {"number": "bigint", "text": "string"}
    column_kinds = {
        column: "text" if dtype == "string" else "number"
        for column, dtype in df.dtypes
        if column != "league"
    }

    def count_for_kind(kind: str) -> DataFrame:
        columns = [column for column in column_kinds if column_kinds[column] == kind]
        cells = F.posexplode(
            F.array(*(F.col(column).cast(types[kind]) for column in columns))
        ).alias("place", kind)
        keys = (
            F.lit(table_name).alias("table_name"),
            "league",
            F.get(F.lit(columns), "place").alias("column_name"),
        )
        values = (
            kind if other == kind else F.lit(None).cast(dtype).alias(other)
            for other, dtype in types.items()
        )
        return (
            df.select("league", cells)
            .groupBy("league", "place", kind)
            .count()
            .select(*keys, *values, "count")
        )

    return reduce(
        DataFrame.unionByName, map(count_for_kind, sorted(set(column_kinds.values())))
    )


def load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct team counts and the first and last season for each table and league."""
    team_references = reduce(
        DataFrame.unionByName,
        (_explode_team_references(name, df) for name, df in tables.items()),
    )
    aggregates = [
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.count("*").alias("teams"),
        F.min("first_season").alias("first_season"),
        F.max("last_season").alias("last_season"),
    ]
    per_team = team_references.groupBy("table_name", "league", "team_id").agg(
        *aggregates
    )
    return per_team.groupBy("table_name", "league").agg(*aggregates)


def _explode_team_references(table_name: str, df: DataFrame) -> DataFrame:
    """Explode each row into one row per team reference. Only the first carries its counts, to avoid double counting."""
    team_ids = F.array(*(column for column in df.columns if column.endswith("team_id")))
    null_count = F.expr(" + ".join(f"int({column} is null)" for column in df.columns))
    exploded = df.select(
        "league",
        "season",
        null_count.alias("nulls"),
        F.posexplode(team_ids).alias("mention", "team_id"),
    )
    is_first_reference = (F.col("mention") == 0).cast("long")
    return exploded.select(
        *(F.lit(table_name).alias("table_name"), "league", "team_id"),
        is_first_reference.alias("row_count"),
        (is_first_reference * F.col("nulls")).alias("null_count"),
        F.col("season").alias("first_season"),
        F.col("season").alias("last_season"),
    )
