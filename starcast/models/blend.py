"""A linear blend of several predictions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, lit


@dataclass(frozen=True)
class Blend:
    """A linear model with an intercept and one weight per prediction column."""

    constant: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.constant))


def fit_blend(df: DataFrame, prediction_columns: Sequence[str]) -> Blend:
    """Fit a least-squares blend from means and covariances computed in a single pass.

    Collinear predictions share their weight. Empty input yields equal weights.
    """
    columns = [*prediction_columns, "rating"]
    means, covariances = df.agg(
        array(*map(avg, columns)),
        array(
            *(array(*(covar_pop(a, b) for b in columns)) for a in prediction_columns)
        ),
    ).first()
    if None in means:
        return Blend(
            0.0, dict.fromkeys(prediction_columns, 1 / len(prediction_columns))
        )
    cov_matrix = np.array(covariances)
    weights = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-12)[0]
    return Blend(
        float(means[-1] - weights @ means[:-1]),
        dict(zip(prediction_columns, weights.tolist())),
    )
