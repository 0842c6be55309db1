"""Expressions to compute, blend and evaluate win probabilities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.functions.numeric import clamp_min, clamp

# The rating difference that corresponds to 10:1 odds.
ELO_SCALE = 400.0
MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class BlendSettings:
    """Ensemble weights of the two models, and clipping bounds that cap the loss from a confident wrong prediction."""

    primary_weight: float = 0.65
    secondary_weight: float = 0.35
    low: float = 0.025
    high: float = 0.975

    def mix(self, primary: Column, secondary: Column) -> Column:
        return self.primary_weight * primary + self.secondary_weight * secondary

    def clip(self, probability: Column) -> Column:
        return clamp(probability, self.low, self.high)

    def apply(self, primary: Column, secondary: Column) -> Column:
        return self.clip(self.mix(primary, secondary))


def expected_score(rating_diff: Column) -> Column:
    """Return the Elo win probability of a team rated `rating_diff` points above its opponent."""
    return 1 / (1 + F.pow(10.0, -rating_diff / ELO_SCALE))


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def outcome_probability(pred: Column, outcome: Column) -> Column:
    """Return the predicted probability of the actual `outcome`, which is 1 or 0."""
    return F.when(outcome == 1, pred).otherwise(1 - pred)


def squared_error(pred: Column, outcome: Column) -> Column:
    return F.pow(pred - outcome, 2)


def log_loss(pred: Column, outcome: Column) -> Column:
    return 0.0 - F.log(clamp_min(outcome_probability(pred, outcome), MIN_PROBABILITY))
