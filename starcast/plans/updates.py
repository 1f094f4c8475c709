"""Incremental, idempotent updates to published tables and models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, max_by, struct, when

from starcast import defaults
from starcast.functions.metrics import rmse
from starcast.functions.ratings import ID_COLUMNS, all_not_null, is_valid_rating
from starcast.models.effect_fitting import fit_grid
from starcast.models.effect_grid import shared_shrinkage
from starcast.models.effects import ID_EFFECTS, EffectModel, has_effects
from starcast.models.movie_totals import (
    fit_movie_effects,
    movie_totals,
    recover_movie_totals,
)
from starcast.operators.frames import aggregate_rows, union_all
from starcast.operators.joins import lookup_distinct
from starcast.plans.inputs import RatingData
from starcast.sources.outputs import open_output, resolve_output_folder, read_output
from starcast.sources.scratch import releasing_spills, spill
from starcast.sources.sized import materialize
from starcast.sources.tables import read_table


def filter_mergeable_ratings(rows: DataFrame) -> DataFrame:
    """Return the rows with a valid rating and a non-null user ID, movie ID and timestamp."""
    return rows.where(is_valid_rating() & all_not_null([*ID_COLUMNS, "rated_at"]))


def _get_latest_per_pair(rows: DataFrame) -> DataFrame:
    """Return the latest row for each user-movie pair.

    On timestamp ties, prefer feed events over historical rows, then the highest event ID.
    """
    merged = rows.groupBy(*ID_COLUMNS).agg(
        F.max(struct("rated_at", "event_id", "rating")).alias("winner"),
        bool_or(col("outcome") != "inserted").alias("in_history"),
    )
    outcome = (
        when(isnull("winner.event_id"), "kept")
        .when(col("in_history"), "updated")
        .otherwise("inserted")
    )
    latest_columns = ("winner.rating", "winner.rated_at", "winner.event_id")
    return merged.select(*ID_COLUMNS, *latest_columns, outcome.alias("outcome"))


def merge_events(events: DataFrame, table_dir: str) -> DataFrame:
    """Upsert feed events into a published table of current ratings.

    The result is independent of event order and batching. Only changed user-movie pairs are
    written, and no version is committed if there are none.
    """
    snapshot = read_output(events.sparkSession, table_dir)
    incoming = filter_mergeable_ratings(events).withColumn("outcome", lit("inserted"))
    txn = snapshot.revise().upsert(
        "current_ratings", incoming, ID_COLUMNS, _get_latest_per_pair
    )
    return (snapshot if txn.entries == snapshot.entries else txn.commit()).table(
        "current_ratings"
    )


def merge_rating_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the table of current ratings per user and movie.

    The table is initialized from the historical ratings if it doesn't exist yet.
    """
    snapshot = open_output(spark, out_dir)
    if not snapshot.version:
        history = filter_mergeable_ratings(
            read_table(spark, data_dir, "ratings")
        ).withColumns({"event_id": lit(None).cast("long"), "outcome": lit("kept")})
        snapshot.revise().upsert(
            "current_ratings", history, ID_COLUMNS, _get_latest_per_pair
        ).commit()
    return merge_events(
        read_table(spark, data_dir, "rating_feed"), snapshot.folder
    ).drop("event_id")


@releasing_spills()
def apply_events_to_movie_effects(events: DataFrame, model_dir: str) -> DataFrame:
    """Incrementally update a saved movie effect model, applying each feed event exactly once.

    The IDs of the applied events are committed in the same transaction as the model. The effects
    from before the first update are preserved as ``history_effects``.
    """
    snapshot = read_output(events.sparkSession, model_dir)
    saved_model = EffectModel.read_from(snapshot)
    if list(saved_model.tables) != ["movie"]:
        raise ValueError(
            "later effects depend on the movie effect, so it must be the only one"
        )
    new_events = (
        events.where(is_valid_rating())
        .select("event_id", "movie_id", "rating")
        .distinct()
    )
    if "applied_events" in snapshot.entries:
        new_events = new_events.join(
            snapshot.table("applied_events"), "event_id", "left_anti"
        )
    new_events = spill(new_events)
    if not new_events.isEmpty():
        totals = recover_movie_totals(saved_model).unionByName(movie_totals(new_events))
        txn = snapshot.revise().keep_copy("movie_effects", "history_effects")
        fit_movie_effects(totals, saved_model.lam).write_to(txn)
        snapshot = txn.append(applied_events=new_events.select("event_id")).commit()
    return EffectModel.read_from(snapshot).tables["movie"].frame


def refresh_movie_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = defaults.LAMBDA,
) -> DataFrame:
    """Apply the feed to the saved movie effects and return each movie's before and after values.

    "Before" always reflects only the historical ratings, which are read only if there is no saved
    model yet.
    """
    folder = resolve_output_folder(spark, out_dir)
    RatingData(spark, data_dir).load_or_fit(folder, ["movie"], lam)
    snapshot = read_output(spark, folder)
    is_refreshed = "history_effects" in snapshot.entries
    before = snapshot.sized("history_effects" if is_refreshed else "movie_effects")
    after = apply_events_to_movie_effects(
        read_table(spark, data_dir, "rating_feed"), folder
    )
    joined = lookup_distinct(
        after.toDF("movie_id", "n_after", "effect_after"), before, ["movie_id"]
    )
    return joined.selectExpr(
        "movie_id",
        "nvl(n_ratings, 0) AS n_before",
        "effect AS effect_before",
        "n_after",
        "effect_after",
    )


def add_new_users(events: DataFrame, model_dir: str) -> DataFrame:
    """Append an effect for each user in ``events`` who is missing from the saved model.

    The global mean and movie effects stay fixed, and unseen movies have an effect of zero.
    Returns the users in ``events`` who were unseen in training, whether added by this run or an
    earlier one. They are tracked in ``folded_in_users``.
    """
    snapshot = read_output(events.sparkSession, model_dir)
    model = EffectModel.read_from(snapshot)
    if tuple(model.tables)[:2] != ID_EFFECTS:
        raise ValueError("the model must start with the movie and the user effect")
    valid_events = events.where(is_valid_rating() & all_not_null(["user_id"]))
    distinct_events = valid_events.select("event_id", *ID_COLUMNS, "rating").distinct()
    movie_model = model.only(["movie"])
    effect = F.sum(col("rating") - movie_model.lenient_prediction()) / (
        count("*") + model.lam
    )
    by_user = movie_model.attach(distinct_events).groupBy("user_id")
    user_effects = materialize(
        by_user.agg(count("*").alias("n_ratings"), effect.alias("effect"))
    )
    unmatched = lookup_distinct(
        user_effects.frame, model.tables["user"], ["user_id"], "left_anti"
    )
    new_users = materialize(unmatched)
    if new_users.n_rows:
        to_append = dict.fromkeys(["user_effects", "folded_in_users"], new_users.frame)
        snapshot = snapshot.revise().append(**to_append).commit()
    if "folded_in_users" not in snapshot.entries:
        return new_users.frame
    folded_in = snapshot.table("folded_in_users")
    return lookup_distinct(
        folded_in, user_effects.select("user_id"), ["user_id"], "left_semi"
    )


def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = defaults.LAMBDA,
) -> DataFrame:
    """Fit effects for feed users unseen in training, leaving the rest of the model unchanged.

    The historical ratings are only read if there is no saved model yet.
    """
    folder = resolve_output_folder(spark, out_dir)
    RatingData(spark, data_dir).load_or_fit(folder, ID_EFFECTS, lam)
    return add_new_users(read_table(spark, data_dir, "rating_feed"), folder)


def upsert_scores(scores: DataFrame, scoreboard_dir: str) -> DataFrame:
    """Upsert scores into a persistent scoreboard keyed on ``model``, matching columns by name.

    If ``run_no`` is present, a row never overwrites one from a later run.
    """
    snapshot = open_output(scores.sparkSession, scoreboard_dir)
    if snapshot.version:
        combined = union_all(
            [scores.withColumn("is_new", lit(True)), snapshot.table("scoreboard")]
        )
        recency = struct(
            *(name for name in ("run_no", "is_new") if name in combined.columns)
        )
        latest = max_by(struct(*combined.drop("is_new").columns), recency).alias(
            "latest"
        )
        scores = combined.groupBy("model").agg(latest).select("latest.*")
    return snapshot.revise().write(scoreboard=scores).commit().table("scoreboard")


@releasing_spills()
def scoreboard_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = defaults.LAMBDA,
) -> DataFrame:
    """Upsert unregularized baselines (run 1) and regularized models (run 2) into the scoreboard."""
    data = RatingData(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    grid = fit_grid(data.train, shared_shrinkage(ID_EFFECTS, [0, lam]))
    unregularized = grid.model(0)
    regularized = grid.model(1)

    def record_scores(
        model: EffectModel, predictions: Mapping[str, Column], **run_info: object
    ) -> DataFrame:
        scored = model.attach(data.test).where(has_effects(ID_EFFECTS))
        scores = (
            {"model": name, **run_info, "rmse": rmse(pred)}
            for name, pred in predictions.items()
        )
        return upsert_scores(aggregate_rows(scored, scores), folder)

    baselines = {
        "constant": lit(defaults.CONSTANT_PREDICTION),
        "mean": unregularized.mean,
        "movie": unregularized.prediction(["movie"]),
    }
    record_scores(unregularized, baselines, run_no=1)
    return record_scores(
        regularized, regularized.stage_predictions(), run_no=2, lam=float(lam)
    )
