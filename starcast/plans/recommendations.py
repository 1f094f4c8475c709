"""Top-N movie recommendations per genre combination, per user and per movie."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    element_at,
    expr,
    least,
    lit,
    zeroifnull,
)

from starcast import defaults
from starcast.functions.ratings import ID_COLUMNS
from starcast.models.effects import ID_EFFECTS
from starcast.models.factors import FactorModel, filter_matrix_ratings, train_factors
from starcast.operators.frames import union_with_label, union_all
from starcast.operators.joins import lookup, lookup_all, lookup_distinct
from starcast.operators.matching import top_k_by_dot_product, first_unseen_ranks
from starcast.operators.numbering import add_row_index, top_n_per_group
from starcast.plans.inputs import RatingData
from starcast.session import map_concurrently
from starcast.sources.outputs import begin_transaction
from starcast.sources.scratch import checkpoint, releasing_spills, spill
from starcast.sources.sized import SizedTable, materialize, measure_size


def top_movies_by_genres(
    spark: SparkSession,
    data_dir: str,
    lam: float = defaults.LAMBDA,
    length: int = defaults.TOP_N,
) -> DataFrame:
    """Return the top movies per genre combination, shrinking rarely rated ones toward the mean."""
    data = RatingData(spark, data_dir)
    model = data.fit(["movie"], lam)
    movie_effects = model.tables["movie"].frame
    candidates = lookup_distinct(
        movie_effects, measure_size(data.movies), ["movie_id"], "inner"
    )
    effect = col("effect")
    n_ratings = col("n_ratings")
    scored = candidates.withColumns(
        {
            "mean_rating": model.mean + effect * (n_ratings + lam) / n_ratings,
            "score": model.mean + effect,
        }
    )
    order = [F.round("score", defaults.TIE_DECIMALS).desc(), "movie_id"]
    return top_n_per_group(scored, "genres", order, length).select(
        "genres", "place", "movie_id", "title", "n_ratings", "mean_rating", "score"
    )


def recommend_by_effects(
    spark: SparkSession,
    data_dir: str,
    lam: float = defaults.LAMBDA,
    length: int = defaults.TOP_N,
) -> DataFrame:
    """Recommend each user's top unrated catalog movies, ranked by movie effect."""
    data = RatingData(spark, data_dir)
    model = data.fit(ID_EFFECTS, lam)
    candidates = lookup_distinct(
        model.tables["movie"].frame, data.catalog, ["movie_id"], "left_semi"
    )
    ranking = add_row_index(
        candidates.select("movie_id", col("effect").alias("b_movie")),
        [F.round("b_movie", defaults.TIE_DECIMALS).desc(), "movie_id"],
        "rank",
    )
    users = model.tables["user"].where("user_id IS NOT NULL")
    seen = lookup(data.train, ranking.select("movie_id", "rank"), ["movie_id"], "inner")
    unseen_ranks = first_unseen_ranks(seen, users.frame, ranking.n_rows, length)
    user_effects = users.select("user_id", col("effect").alias("b_user"))
    return lookup_all(
        unseen_ranks, [(ranking, ["rank"]), (user_effects, ["user_id"])]
    ).select("user_id", "place", "movie_id", model.prediction().alias("pred"))


def recommend_unrated(
    model: FactorModel,
    rated: DataFrame,
    catalog: SizedTable,
    length: int = defaults.TOP_N,
) -> DataFrame:
    """Return each known user's top catalog movies by prediction, excluding those in ``rated``."""
    candidates = lookup_distinct(model.movies.frame, catalog, ["movie_id"], "left_semi")
    return _recommend_by_vectors(model.users, materialize(candidates), rated, length)


def _recommend_by_vectors(
    users: SizedTable,
    movies: SizedTable,
    rated: DataFrame,
    length: int,
    decimals: int | None = None,
) -> DataFrame:
    return top_k_by_dot_product(
        users.select(expr("user_id AS query_id"), expr("factors AS vector")),
        movies.select(expr("movie_id AS candidate_id"), expr("factors AS vector")),
        rated.selectExpr("user_id AS query_id", "movie_id AS candidate_id"),
        length,
        decimals=decimals,
    ).selectExpr(
        "query_id AS user_id", "place", "candidate_id AS movie_id", "score AS pred"
    )


def recommend_by_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    length: int = defaults.TOP_N,
) -> DataFrame:
    """Recommend each user's top unrated movies, ranked by matrix factorization prediction."""
    data = RatingData(spark, data_dir)
    train = filter_matrix_ratings(data.train)
    txn = train_factors(train).write_to(begin_transaction(spark, out_dir))
    recs = recommend_unrated(FactorModel.read_from(txn), train, data.catalog, length)
    return txn.write(recommendations=recs).commit().table("recommendations")


def find_nearest_movies(movies: SizedTable, length: int = defaults.TOP_N) -> DataFrame:
    """Find each movie's nearest neighbours by cosine similarity of ``factors`` (0 for zero vectors)."""
    norm = "sqrt(aggregate(factors, 0D, (total, x) -> total + x * x))"
    unit_vector = expr(
        f"transform(factors, x -> nvl(try_divide(x, {norm}), 0)) AS vector"
    )
    return top_k_by_dot_product(
        movies.select(expr("movie_id AS query_id"), unit_vector),
        movies.select(expr("movie_id AS candidate_id"), unit_vector),
        movies.frame.selectExpr("movie_id AS query_id", "movie_id AS candidate_id"),
        length,
        max_score=1.0,
    ).selectExpr(
        "query_id AS movie_id",
        "place",
        "candidate_id AS neighbour_id",
        "score AS similarity",
    )


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    length: int = defaults.TOP_N,
) -> DataFrame:
    """Find each movie's nearest neighbours in the learned factor space."""
    model = train_factors(filter_matrix_ratings(RatingData(spark, data_dir).train))
    txn = model.write_to(begin_transaction(spark, out_dir))
    neighbours = find_nearest_movies(FactorModel.read_from(txn).movies, length)
    return txn.write(neighbours=neighbours).commit().table("neighbours")


@releasing_spills()
def recommendation_quality(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    length: int = defaults.TOP_N,
) -> DataFrame:
    """Evaluate the saved models' recommendations against the movies users liked in the test set.

    Popularity ranking is the baseline. All three recommenders are evaluated on users who liked a
    movie and have a factor vector. Candidates are the catalog movies with a factor vector that the
    user hasn't rated in the training set.
    """
    data = RatingData(spark, data_dir)
    effects = data.saved_effects(model_dir)
    factors = data.saved_factors(model_dir)
    train = filter_matrix_ratings(data.train)
    test = filter_matrix_ratings(data.test)
    positive_ratings = test.where(col("rating") >= defaults.LIKED_RATING)
    liked = spill(positive_ratings.select(*ID_COLUMNS).distinct())
    liked_counts = liked.groupBy("user_id").agg(count("*").alias("n_liked"))
    user_vectors = factors.users.select("user_id", "factors")
    users = materialize(
        lookup_distinct(liked_counts, user_vectors, ["user_id"], "inner")
    )
    candidates = lookup_distinct(
        factors.movies.frame, data.catalog, ["movie_id"], "left_semi"
    )
    popularity = materialize(train.groupBy("movie_id").count())
    scored = effects.only(["movie"]).attach(
        lookup_distinct(candidates, popularity, ["movie_id"])
    )
    score_exprs = "nvl(count, 0) AS popular", "nvl(b_movie, 0) AS effects"
    movies = materialize(scored.selectExpr("movie_id", "factors", *score_exprs))
    rated = spill(
        lookup(train, users, ["user_id"], "left_semi").select(*ID_COLUMNS).distinct()
    )

    def evaluate(recommender: str) -> DataFrame:
        if recommender == "factors":
            recs = _recommend_by_vectors(
                users, movies, rated, length, defaults.TIE_DECIMALS
            )
        else:
            recs = _recommend_by_global_score(
                users.frame, movies.frame, recommender, rated, length
            )
        return checkpoint(
            _compute_ranking_metrics(spill(recs), liked, users.frame, length)
        )

    names = ("popular", "effects", "factors")
    return union_with_label(
        "recommender", dict(zip(names, map_concurrently(spark, evaluate, names)))
    )


def _recommend_by_global_score(
    users: DataFrame, movies: DataFrame, score: str, rated: DataFrame, length: int
) -> DataFrame:
    """Return each user's top movies from a global ranking, excluding those in ``rated``."""
    order = [F.round(score, defaults.TIE_DECIMALS).desc(), "movie_id"]
    ranking = add_row_index(movies.select("movie_id", score), order, "rank")
    users_with_counts = users.join(rated.groupBy("user_id").count(), "user_id", "left")
    rating_counts = users_with_counts.selectExpr(
        "user_id", "nvl(count, 0) AS n_ratings"
    )
    seen = lookup(rated, ranking, ["movie_id"], "inner")
    return lookup(
        first_unseen_ranks(seen, rating_counts, ranking.n_rows, length),
        ranking,
        ["rank"],
    )


def _compute_ranking_metrics(
    recs: DataFrame, liked: DataFrame, users: DataFrame, length: int
) -> DataFrame:
    """Return one row with mean precision, recall and NDCG, plus user and recommended movie counts."""
    hits = recs.join(liked, list(ID_COLUMNS), "left_semi").groupBy("user_id")
    hit_stats = hits.agg(
        count("*").alias("n_hits"), expr("sum(1 / log2(place + 1)) AS gain")
    )
    ideal_dcgs = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, length + 1))
    )
    ideal_dcg = element_at(lit(ideal_dcgs), least("n_liked", lit(length)).cast("int"))
    user_metrics = users.join(hit_stats, "user_id", "left").select(
        "user_id",
        (zeroifnull("n_hits") / length).alias("precision"),
        (zeroifnull("n_hits") / col("n_liked")).alias("recall"),
        (zeroifnull("gain") / ideal_dcg).alias("ndcg"),
    )
    return union_all([user_metrics, recs.select("movie_id").distinct()]).agg(
        count("user_id").alias("n_users"),
        *(avg(name).alias(f"mean_{name}") for name in ("precision", "recall", "ndcg")),
        count("movie_id").alias("n_movies"),
    )
