"""Streaming jobs over the rating feed, whose events may be late, out of order or duplicated.

Each job processes all available events and returns its updated table. Rerunning with the same
``out_dir`` resumes from the checkpoint; setting ``interval`` keeps the query running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, sqrt, struct

from starcast import defaults
from starcast.functions.calendar import nearest_sunday
from starcast.functions.metrics import squared_error
from starcast.functions.ratings import ID_COLUMNS, RATING_COLUMNS, is_valid_rating
from starcast.models.effects import ID_EFFECTS, MAIN_EFFECTS, effect_column
from starcast.models.movie_totals import merge_movie_totals, movie_totals
from starcast.operators.features import sqrt_tenure, user_activity
from starcast.plans.inputs import RatingData
from starcast.plans.updates import filter_mergeable_ratings
from starcast.sources.outputs import Draft, resolve_output_folder
from starcast.sources.scratch import checkpoint
from starcast.sources.tables import stream_table
from starcast.streaming import sink


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    events = stream_table(spark, data_dir, "rating_feed", sink.FILES_PER_BATCH)
    return events.where(is_valid_rating()).select("event_id", *RATING_COLUMNS)


def _read_deduplicated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed, deduplicated by ``event_id``.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state retains all ids.
    """
    return _read_feed(spark, data_dir).dropDuplicates(["event_id"])


def stream_score_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    lam: float = defaults.LAMBDA,
) -> DataFrame:
    """Score incoming ratings with the saved regularized model; missing effects default to 0."""
    data = RatingData(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    model = data.load_or_fit(f"{folder}/model", MAIN_EFFECTS, lam)
    n_missing = sum(
        isnull(effect_column(effect)).cast("int") for effect in model.tables
    )
    pred_cols = (
        model.lenient_prediction().alias("pred"),
        n_missing.alias("missing_effects"),
    )

    def score_batch(txn: Draft, batch_df: DataFrame) -> None:
        events = checkpoint(batch_df)
        txn.append(
            predictions=model.attach(data.keyed(events)).select(
                *events.columns, *pred_cols
            )
        )

    output = sink.run_stream(
        _read_deduplicated_feed(spark, data_dir), folder, score_batch, interval
    )
    return output.table("predictions")


def stream_weekly_rmse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    lam: float = defaults.LAMBDA,
) -> DataFrame:
    """Track the movie and user effects model's weekly RMSE; late events update past weeks."""
    folder = resolve_output_folder(spark, out_dir)
    model = RatingData(spark, data_dir).load_or_fit(f"{folder}/model", ID_EFFECTS, lam)
    rmse = sqrt(col("squares") / col("n_events"))
    metric_cols = {"rmse": rmse, "meets_target": rmse < defaults.TARGET_RMSE}

    def update_rmse(txn: Draft, batch_df: DataFrame) -> None:
        errors_df = model.attach(checkpoint(batch_df)).select(
            nearest_sunday(col("rated_at")).alias("rating_week"),
            lit(1).cast("long").alias("n_events"),
            squared_error(model.lenient_prediction()).alias("squares"),
        )
        by_week = sink.union_with_existing(txn, "weeks", errors_df).groupBy(
            "rating_week"
        )
        weekly_df = by_week.agg(
            *(F.sum(name).alias(name) for name in ("n_events", "squares"))
        )
        txn.write(weeks=weekly_df.withColumns(metric_cols))

    output = sink.run_stream(
        _read_deduplicated_feed(spark, data_dir), folder, update_rmse, interval
    )
    return output.table("weeks").drop("squares")


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    lam: float = defaults.LAMBDA,
) -> DataFrame:
    """Maintain unregularized and regularized movie effects.

    Each batch changes the global mean, so all effects are recomputed.
    """

    def update_effects(txn: Draft, batch_df: DataFrame) -> None:
        combined_df = sink.union_with_existing(
            txn, "movie_effects", movie_totals(batch_df)
        )
        totals_df = checkpoint(merge_movie_totals(combined_df))
        n_ratings = col("n_ratings")
        mu = totals_df.agg(F.sum("total") / F.sum(n_ratings)).first()[0]
        residual_sum = col("total") - n_ratings * lit(mu).cast("double")
        effects = {
            "effect": residual_sum / n_ratings,
            "shrunk_effect": residual_sum / (n_ratings + lam),
        }
        txn.write(movie_effects=totals_df.withColumns(effects))

    events = _read_deduplicated_feed(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    output = sink.run_stream(events, folder, update_effects, interval)
    return output.table("movie_effects").drop("total")


def _get_latest_per_pair(events: DataFrame) -> DataFrame:
    latest = F.max(struct("rated_at", "event_id", "rating")).alias("latest")
    latest_df = events.groupBy(*ID_COLUMNS).agg(latest)
    return latest_df.select(
        *ID_COLUMNS, "latest.event_id", "latest.rating", "latest.rated_at"
    )


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest rating per user and movie, by event time rather than arrival time.

    The upsert is idempotent, so redelivered events need no stateful deduplication.
    """

    def upsert_latest(txn: Draft, batch_df: DataFrame) -> None:
        txn.upsert("latest_ratings", batch_df, ID_COLUMNS, _get_latest_per_pair)

    events = filter_mergeable_ratings(_read_feed(spark, data_dir))
    folder = resolve_output_folder(spark, out_dir)
    return sink.run_stream(events, folder, upsert_latest, interval).table(
        "latest_ratings"
    )


def _merge_activity(parts: DataFrame) -> DataFrame:
    merged_df = parts.groupBy("user_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.min("first_rated_at").alias("first_rated_at"),
        F.max("last_rated_at").alias("last_rated_at"),
    )
    return merged_df.select("*", sqrt_tenure())


def stream_user_tenure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each user's rating count, first and last rating timestamps, and tenure feature."""

    def upsert_activity(txn: Draft, batch_df: DataFrame) -> None:
        txn.upsert(
            "user_activity", user_activity(batch_df), ["user_id"], _merge_activity
        )

    events = _read_deduplicated_feed(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return sink.run_stream(events, folder, upsert_activity, interval).table(
        "user_activity"
    )
