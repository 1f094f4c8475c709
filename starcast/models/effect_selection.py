"""Greedy forward selection of a model's effects and their fitting order."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from starcast.functions.metrics import rmse
from starcast.models.effects import EFFECT_KEYS, EffectModel, effect_column
from starcast.sources.scratch import spill
from starcast.sources.sized import aggregate_by_each_key


def select_effects(
    train: DataFrame,
    test: DataFrame,
    candidates: Sequence[str],
    lam: float,
    min_gain: float,
) -> list[tuple[str, float | None]]:
    """Starting from the mean, add the best candidate while RMSE drops by more than ``min_gain``.

    Both DataFrames must have the candidates' key columns, and every key in ``test`` must occur in
    ``train``. Returns the name and test RMSE of each step, beginning with ``mean``. Ties go to the
    first candidate listed. Each step scans each DataFrame once, however many candidates remain.
    """
    n_ratings, mu = train.agg(count("*"), avg("rating")).first()
    baseline = EffectModel(mu, n_ratings, lam, {})
    current_rmse = test.agg(rmse(baseline.mean)).first()[0]
    steps = [("mean", current_rmse)]
    remaining = list(candidates)
    while remaining and current_rmse is not None:
        model = _fit_candidates(baseline, train, remaining)
        scores = model.attach(test).agg(
            *(rmse(model.prediction([name])) for name in remaining)
        )
        best_rmse, best_effect = min(
            zip(scores.first(), remaining), key=lambda pair: pair[0]
        )
        if current_rmse - best_rmse <= min_gain:
            break
        train, test = (_subtract_effect(df, model, best_effect) for df in (train, test))
        current_rmse = best_rmse
        steps.append((best_effect, current_rmse))
        remaining.remove(best_effect)
    return steps


def _fit_candidates(
    baseline: EffectModel, df: DataFrame, names: Sequence[str]
) -> EffectModel:
    """Fit each candidate effect independently to the current residuals."""
    effect = F.sum(col("rating") - baseline.mean) / (count("*") + baseline.lam)
    aggregates = [count("*").alias("n_ratings"), effect.alias("effect")]
    tables = aggregate_by_each_key(
        df, [EFFECT_KEYS[name] for name in names], aggregates
    )
    return replace(baseline, tables=dict(zip(names, tables.values())))


def _subtract_effect(df: DataFrame, model: EffectModel, effect: str) -> DataFrame:
    """Subtract an effect from ``rating``, spilling after a shuffle join to avoid repeating it."""
    column = effect_column(effect)
    residuals = (
        model.only([effect]).attach(df).withColumn("rating", expr(f"rating - {column}"))
    )
    return (
        residuals
        if model.tables[effect].broadcastable
        else spill(residuals.select(*df.columns))
    )
