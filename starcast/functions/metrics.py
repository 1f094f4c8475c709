"""Aggregate metrics that compare predictions with the ``rating`` column.

Each takes an optional ``where`` filter, so one pass can evaluate many models on different rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def _apply_filter(where: Column | None, value: Column) -> Column:
    return value if where is None else when(where, value)


def squared_error(pred: Column) -> Column:
    """Return the per-row squared error between the rating and the prediction."""
    return F.pow(col("rating") - pred, 2)


def count_rows(where: Column | None = None) -> Column:
    """Count rows matching the optional filter."""
    return count(_apply_filter(where, lit(1)))


def count_missing(pred: Column, where: Column | None = None) -> Column:
    """Count rows with a null prediction."""
    return count_if(_apply_filter(where, pred.isNull()))


def rmse(pred: Column, where: Column | None = None) -> Column:
    """Return the root mean squared error, or null if any row cannot be scored.

    ``avg`` alone would skip such rows, favouring a model that only predicts the easy cases.
    """
    error = _apply_filter(where, squared_error(pred))
    return when(count(error) == count_rows(where), sqrt(avg(error)))


def imputed_rmse(pred: Column, where: Column | None = None) -> Column:
    """Return the RMSE after imputing missing predictions with the mean prediction.

    The error of the imputed rows is derived from the mean and variance of their ratings, which
    avoids a second pass. Returns null if there are no predictions.
    """
    unscored = _apply_filter(where, when(pred.isNull(), col("rating")))
    bias = avg(unscored) - avg(_apply_filter(where, pred))
    imputed_sse = count(unscored) * (var_pop(unscored) + F.pow(bias, 2))
    sse = F.sum(_apply_filter(where, squared_error(pred))) + coalesce(
        imputed_sse, lit(0.0)
    )
    return sqrt(try_divide(sse, count_rows(where)))
