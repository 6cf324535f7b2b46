"""Ordinary least squares with a separate intercept (fixed effect) for each level of a categorical column."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, lit, when

from tallyhouse.functions.columns import column

# Relative singular value cutoff below which the standardised features are treated as collinear.
_RANK_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    category: str,
    levels: Sequence[str],
    output_col: str = "fitted",
) -> DataFrame:
    """Fit the model and add a column of fitted values. Every row must have a target, all features and one of `levels`.

    A single aggregation computes each level's means and covariances, and only those are collected to the driver.
    Constant and collinear features are supported: fitted values are unique even when the coefficients are not.
    """
    variables = [column(variable).cast("double") for variable in (*features, target)]
    moments = (
        df.where(column(category).isin(*levels))
        .groupBy(column(category).alias("level"))
        .agg(
            count("*").alias("size"),
            array(*map(avg, variables)).alias("means"),
            array(*[F.min(variable) < F.max(variable) for variable in variables]).alias(
                "varies"
            ),
            array(*[covar_pop(x, y) for x in variables[:-1] for y in variables]).alias(
                "covariances"
            ),
        )
        .collect()
    )
    moments.sort(key=lambda stats: stats.level)
    scatter = np.zeros((len(features), len(variables)))
    for stats in moments:
        # Variables that are constant within a level have zero covariance, so mask out any floating-point error.
        non_constant_mask = np.outer(stats.varies[:-1], stats.varies)
        scatter += (
            stats.size
            * np.reshape(stats.covariances, scatter.shape)
            * non_constant_mask
        )
    slopes = _solve_normal_equations(scatter[:, :-1], scatter[:, -1])

    fitted = lit(None).cast("double")
    for stats in moments:
        effects = [
            float(slope) * (value - mean)
            for slope, value, mean in zip(slopes, variables, stats.means)
        ]
        fitted = when(
            column(category) == stats.level, sum(effects, lit(stats.means[-1]))
        ).otherwise(fitted)
    return df.withColumn(output_col, fitted)


def _solve_normal_equations(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    correlations = gram / np.outer(scale, scale)
    return (
        np.linalg.pinv(correlations, rcond=_RANK_TOLERANCE, hermitian=True)
        @ (xty / scale)
        / scale
    )
