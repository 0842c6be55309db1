"""Schemas and Parquet readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.core import files
from courtcast.core.workspace import run_concurrently
from courtcast.sources.stored import StoredTable

# Field goals made and attempted, three-pointers made, free throws attempted, offensive and defensive
# rebounds, turnovers.
BOX_SCORE_STATS = ("fgm", "fga", "fgm3", "fta", "or", "dr", "to")
BOX_SCORE_COLUMNS = tuple(f"{side}_{stat}" for side in "wl" for stat in BOX_SCORE_STATS)

_GAME_RESULT_TYPES = {
    "game_seq": "bigint",
    "league": "string",
    "season": "bigint",
    "day_num": "bigint",
    "w_team_id": "bigint",
    "w_score": "bigint",
    "l_team_id": "bigint",
    "l_score": "bigint",
}
_TEAM_ROW_TYPES = {
    "row_seq": "bigint",
    "league": "string",
    "season": "bigint",
    "team_id": "bigint",
}
_BRACKET_ROW_TYPES = {
    "row_seq": "bigint",
    "league": "string",
    "season": "bigint",
    "bracket_id": "bigint",
}

COLUMN_TYPES = {
    "regular_games": {
        **_GAME_RESULT_TYPES,
        "w_loc": "string",
        **dict.fromkeys(BOX_SCORE_COLUMNS, "bigint"),
    },
    "tourney_games": _GAME_RESULT_TYPES,
    "bracket_entries": {**_TEAM_ROW_TYPES, "line_code": "string"},
    "team_conferences": {**_TEAM_ROW_TYPES, "conf_abbrev": "string"},
    "ordinal_rankings": {
        "league": "string",
        "season": "bigint",
        "ranking_day_num": "bigint",
        "system_name": "string",
        "team_id": "bigint",
        "ordinal_rank": "bigint",
    },
    "matchup_requests": {
        "row_seq": "bigint",
        "matchup_id": "string",
        "pred": "double",
        "note": "string",
    },
    "prediction_runs": {
        "run_id": "bigint",
        "run_name": "string",
        "run_kind": "string",
        "baseline_run_id": "bigint",
        "column_names": "array<string>",
    },
    "stored_predictions": {
        "row_seq": "bigint",
        "run_id": "bigint",
        "matchup_id": "string",
        "pred": "double",
    },
    "submission_files": {
        "file_id": "bigint",
        "file_path": "string",
        "reference_id": "bigint",
        "file_bytes": "binary",
    },
    "bracket_slots": {
        **_BRACKET_ROW_TYPES,
        "slot": "string",
        "feed1": "string",
        "feed2": "string",
    },
    "bracket_lines": {**_BRACKET_ROW_TYPES, "line_code": "string", "team_id": "bigint"},
    "bracket_forecasts": {
        "row_seq": "bigint",
        "matchup_id": "string",
        "pred": "double",
    },
}
OPTIONAL_COLUMNS = frozenset({"w_loc", "note"})

LEAGUE_SEASON_KEY = ["league", "season"]
TEAM_SEASON_KEY = ["league", "season", "team_id"]


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnError(
            f"{source} lacks the required columns {', '.join(missing)}"
        )


def get_schema_ddl(table: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMN_TYPES[table].items())


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet`, falling back to the ingested stored table at `<folder>/<table>`.

    The result is cast to the declared schema; missing optional columns are filled with nulls.
    """
    path = f"{folder}/{table}.parquet"
    ingested_table = StoredTable(spark, f"{folder}/{table}")
    if files.exists(spark, path):
        df = spark.read.parquet(files.escape_glob(path))
    elif ingested_table.exists():
        df = ingested_table.read()
    else:
        raise FileNotFoundError(f"No table {table} in {folder}")
    columns = df.columns
    column_types = COLUMN_TYPES[table]
    require_columns(columns, column_types.keys() - OPTIONAL_COLUMNS, path)
    return df.selectExpr(
        *(
            f"cast({name if name in columns else 'null'} as {dtype}) as {name}"
            for name, dtype in column_types.items()
        )
    )


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return run_concurrently(
        spark, [partial(read_table, spark, folder, table) for table in tables]
    )


class FeatureInputs(NamedTuple):
    """Input tables for building team features. Each contains the rows of all leagues."""

    regular_games: DataFrame
    bracket_entries: DataFrame
    team_conferences: DataFrame
    ordinal_rankings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> FeatureInputs:
        return cls(*read_tables(spark, folder, *cls._fields))

    def check_columns(self) -> None:
        for name, table in zip(self._fields, self):
            require_columns(
                table.columns, COLUMN_TYPES[name].keys() - OPTIONAL_COLUMNS, name
            )

    def where(self, condition: Column) -> FeatureInputs:
        return FeatureInputs(*(table.where(condition) for table in self))

    def as_of(self, season: int, day: int) -> FeatureInputs:
        """Filter `season` to the data available as of `day`, dropping its later games, later rankings and bracket."""
        is_other_season = F.col("season") != season
        return self._replace(
            regular_games=self.regular_games.where(
                is_other_season | (F.col("day_num") <= day)
            ),
            bracket_entries=self.bracket_entries.where(is_other_season),
            ordinal_rankings=self.ordinal_rankings.where(
                is_other_season | (F.col("ranking_day_num") <= day)
            ),
        )
