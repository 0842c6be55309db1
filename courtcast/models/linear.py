"""A linear win probability model, used as the baseline for the tree models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numeric import FLOAT_TOLERANCE
from courtcast.functions.probability import logistic
from courtcast.models.validation import hold_out_newest
from courtcast.operators.pairs import DIFF_FEATURES, mirror_pairs


def fit_linear_weights(
    pairs: DataFrame, l2_penalty: float = 0.005, max_steps: int = 500
) -> dict[str, float]:
    """Fit ridge logistic regression without an intercept and return the log odds per unit of each difference feature.

    `l2_penalty` multiplies the sum of squared weights, with every feature scaled to a root mean square of 1.
    Features that are always 0 are omitted. Raises RuntimeError if the fit has not converged after `max_steps`.
    """
    feature_rms = (
        pairs.agg(
            *(F.sqrt(F.avg(F.pow(name, 2))).alias(name) for name in DIFF_FEATURES)
        )
        .first()
        .asDict()
    )
    scales = {
        name: rms
        for name, rms in feature_rms.items()
        if rms is not None and rms >= FLOAT_TOLERANCE
    }
    if not scales:
        return {}
    scaled_features = array_to_vector(
        F.array(*(F.col(name) / scale for name, scale in scales.items()))
    )
    # The estimator needs both classes; mirroring the pairs provides them without changing the optimum.
    train = mirror_pairs(pairs).select("label", scaled_features.alias("features"))
    estimator = LogisticRegression(
        fitIntercept=False,
        standardization=False,
        regParam=2 * l2_penalty,
        tol=1e-14,
        maxIter=max_steps,
    )
    model = estimator.fit(train)
    if model.summary.totalIterations >= max_steps:
        raise RuntimeError(f"The linear model has not settled after {max_steps} steps")
    weights = model.coefficients
    return {
        name: float(weight) / scale
        for (name, scale), weight in zip(scales.items(), weights.toArray())
    }


def logistic_baseline(pairs: DataFrame) -> DataFrame:
    """Train on earlier tournaments and return the winner's predicted win probability for each game of the latest."""
    train, holdout = hold_out_newest(pairs)
    log_odds = sum(
        (weight * F.col(name) for name, weight in fit_linear_weights(train).items()),
        F.lit(0.0),
    )
    return holdout.select("game_seq", "season", logistic(log_odds).alias("p_winner"))
