"""A stored feature table whose latest season can be rebuilt independently."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from courtcast.incremental.ratings import get_first_seasons, get_initial_ratings
from courtcast.operators.elo import elo_ratings
from courtcast.operators.features import team_features
from courtcast.sources.stored import StoredTable
from courtcast.sources.tables import FeatureInputs


class FeatureStore:
    """Stores team features alongside Elo ratings, the only state carried over from one season to the next."""

    def __init__(self, spark: SparkSession, path: str):
        self.ratings = StoredTable(spark, f"{path}/elo_ratings", by_season=True)
        self.features = StoredTable(spark, f"{path}/team_features", by_season=True)

    def build(self, inputs: FeatureInputs) -> None:
        self.ratings.replace(elo_ratings(inputs.regular_games))
        self.features.replace(team_features(inputs, self.ratings.read()))

    def refresh_season(self, inputs: FeatureInputs, season: int) -> None:
        """Rebuild the latest season from its rows in `inputs`, without reprocessing or rewriting earlier seasons."""
        if any(stored_season > season for stored_season in self.ratings.seasons()):
            raise ValueError(
                f"Later seasons build on {season}; use build to restate them all"
            )
        season_inputs = inputs.where(F.col("season") == season)
        initial_ratings = get_initial_ratings(
            self.ratings.read(), get_first_seasons(season_inputs.regular_games)
        )
        self.ratings.replace(
            elo_ratings(season_inputs.regular_games, opening=initial_ratings), [season]
        )
        self.features.replace(
            team_features(season_inputs, self.ratings.read([season])), [season]
        )
