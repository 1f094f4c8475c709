"""Summary tables for an effect model and its predictions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from starcast import defaults
from starcast.functions import metrics
from starcast.functions.ratings import RATING_COLUMNS
from starcast.models.effects import (
    ID_EFFECTS,
    MAIN_EFFECTS,
    TEST_FILTER_EFFECTS,
    EffectModel,
    effect_column,
    has_effects,
)
from starcast.operators.features import with_rating_count
from starcast.operators.frames import aggregate_rows
from starcast.operators.summaries import (
    describe_predictions,
    impute_with_mean,
    compute_histograms,
)
from starcast.sources.scratch import spill


def effect_histograms(
    model: EffectModel, n_bins: int = defaults.HISTOGRAM_BINS
) -> DataFrame:
    """Count the groups in equal-width bins of each effect."""
    values = {
        effect: table.frame.select("effect") for effect, table in model.tables.items()
    }
    renames = {"name": "effect_name", "n_values": "n_groups"}
    return compute_histograms(values, n_bins).withColumnsRenamed(renames)


def summarize_predictions(
    df: DataFrame, predictions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per named prediction: counts, range, mean, exact quartiles and ``rmse``."""
    columns = {f"pred_{name}": pred for name, pred in predictions.items()}
    spilled = spill(df.withColumns(columns).select("rating", *columns))
    summaries = zip(predictions, columns, describe_predictions(spilled, columns))
    return aggregate_rows(
        spilled,
        (
            {"model": name, **stats, "rmse": metrics.rmse(col(column))}
            for name, column, stats in summaries
        ),
    )


def summarize_stages(model: EffectModel, scored: DataFrame) -> DataFrame:
    """Summarize the prediction after each stage, for scored rows with a known user and movie."""
    matched = scored.where(has_effects(ID_EFFECTS))
    return summarize_predictions(matched, model.stage_predictions()).drop("rmse")


def summarize_imputation(imputed: DataFrame) -> DataFrame:
    """Summarize ``impute_with_mean`` output by ``stage``: before and after imputation."""
    stages = {"before": when(~col("imputed"), col("pred")), "after": col("pred")}
    return summarize_predictions(imputed, stages).withColumnRenamed("model", "stage")


def attach_with_rating_count(model: EffectModel, test: DataFrame) -> DataFrame:
    """Attach all seven effects to the test rows with a known user and movie.

    The rating count effect is keyed on a movie's number of test rows, not training rows. Only the
    rows used to compare the final models are counted.
    """
    matched = model.only(MAIN_EFFECTS).attach(test).where(has_effects(ID_EFFECTS))
    scored = spill(matched.select(*RATING_COLUMNS, *map(effect_column, MAIN_EFFECTS)))
    with_counts = with_rating_count(scored, has_effects(TEST_FILTER_EFFECTS))
    return model.only(["rating_count"]).attach(with_counts)


def predict_with_rating_count(model: EffectModel, scored: DataFrame) -> DataFrame:
    """Compute the seven-effect ``pred`` for the evaluation rows of ``attach_with_rating_count``.

    Missing predictions are imputed with the mean.
    """
    eval_df = scored.where(has_effects(TEST_FILTER_EFFECTS))
    pred = model.prediction().alias("pred")
    return impute_with_mean(eval_df.select(*RATING_COLUMNS, "rating_count", pred))


def effect_scoreboard(model: EffectModel, scored: DataFrame) -> DataFrame:
    """Evaluate the constant and mean baselines and all seven stages in a single pass.

    ``scored`` is the output of ``attach_with_rating_count``. From the week effect onward, only rows
    with a known week and weekday are evaluated. The rating count effect is often missing, so that
    stage's null predictions are imputed with the mean prediction.
    """
    predictions = {
        "constant": lit(defaults.CONSTANT_PREDICTION),
        "mean": model.mean,
        **model.stage_predictions(),
    }
    records, condition = [], None
    for step, (name, pred) in enumerate(predictions.items(), start=1):
        if name == "week":
            condition = has_effects(TEST_FILTER_EFFECTS)
        rmse = (metrics.imputed_rmse if name == "rating_count" else metrics.rmse)(
            pred, condition
        )
        records.append(
            {
                "step": step,
                "model": name,
                "n_rows": metrics.count_rows(condition),
                "n_missing": metrics.count_missing(pred, condition),
                "rmse": rmse,
                "improvement": records[-1]["rmse"] - rmse if records else 0.0,
            }
        )
    return aggregate_rows(scored, records)
