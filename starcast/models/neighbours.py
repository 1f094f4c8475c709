"""Item-based neighbourhood model: adjust predictions by the user's residuals on similar movies.

Users are partitioned once and not shuffled again. The movie-by-movie matrix is split into strips
of bounded size, which are processed a few at a time. Each partition accumulates its users' products
for the strip, so a user's movie pairs are never exploded into rows. The partial sums are merged
into the strip's similarities, which are replicated to every partition to score the strip's movies
and then discarded. This limits skew: a hot movie's raters are spread across partitions, and a hot
user is one row of distinct movies.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from starcast.functions.ratings import ID_COLUMNS
from starcast.models import co_ratings
from starcast.models.co_ratings import (
    compute_user_adjustments,
    compute_target_similarities,
    sum_cosine_terms,
)
from starcast.operators.frames import union_all
from starcast.operators.joins import lookup
from starcast.operators.numbering import add_row_index
from starcast.operators.pairs import partition_evenly
from starcast.session import map_concurrently
from starcast.sources.scratch import cached, checkpoint_and_release, spill
from starcast.sources.sized import SizedTable, materialize

# Pickle co_ratings by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(co_ratings)

# Per-task memory budget: matrix cells per strip and ratings per user partition.
CELLS_PER_STRIP = 4_000_000
RATINGS_PER_PART = 8_000_000


def compute_neighbour_adjustments(
    residuals: DataFrame, query_pairs: DataFrame, n_neighbours: int, shrinkage: float
) -> SizedTable:
    """Compute the neighbourhood adjustment to the prediction for each user-movie query pair.

    ``residuals`` has one ``residual`` per rated pair. Two movies' similarity is the cosine of the
    residuals of their ``n`` common users, times ``n / (n + shrinkage)``. A pair's neighbours are
    the user's other movies with the highest positive similarity, with ties broken by lowest id.

    Returns the two ids, ``n_neighbours`` and ``shift``, the neighbours' similarity-weighted mean
    residual. Pairs without neighbours may be omitted.
    """
    if n_neighbours < 1 or shrinkage < 0:
        raise ValueError(
            "at least one neighbour is needed, and the shrinkage can't be negative"
        )
    residuals = spill(residuals)
    movie_index = add_row_index(
        residuals.select("movie_id").distinct(), ["movie_id"], "movie_no"
    )
    movies = movie_index.select("movie_id", col("movie_no").cast("int"))
    grid = _TaskGrid(residuals, movies.n_rows)
    with cached(_group_by_user(residuals, query_pairs, movies, grid.n_parts)) as users:

        def process_strips(lane: int) -> DataFrame:
            strips = range(lane, grid.n_strips, grid.n_lanes)
            results = (
                _compute_strip_adjustments(users, grid, strip, n_neighbours, shrinkage)
                for strip in strips
            )
            return union_all(map(checkpoint_and_release, results))

        adjustments = union_all(
            map_concurrently(users.sparkSession, process_strips, range(grid.n_lanes))
        )
    return materialize(lookup(adjustments, movies, ["movie_no"]).drop("movie_no"))


class _TaskGrid:
    """Task layout with one task per movie strip and user partition.

    Only ``n_lanes`` strips run concurrently, just enough to keep all cores busy.
    """

    def __init__(self, residuals: DataFrame, n_movies: int) -> None:
        n_cores = residuals.sparkSession.sparkContext.defaultParallelism
        self.n_movies = n_movies
        self.n_parts = max(1, math.ceil(residuals.count() / RATINGS_PER_PART))
        self.n_strips = max(1, min(math.ceil(n_movies**2 / CELLS_PER_STRIP), n_movies))
        self.n_lanes = min(math.ceil(n_cores / self.n_parts), self.n_strips)


def _group_by_user(
    residuals: DataFrame, query_pairs: DataFrame, movies: SizedTable, n_partitions: int
) -> DataFrame:
    """Collect rated ``movies``, ``residuals`` and query movies per user, hash-partitioned by user."""
    entries = sort_array(collect_list(struct("movie_no", "residual"))).alias("entries")
    user_residuals = (
        lookup(residuals, movies, ["movie_id"]).groupBy("user_id").agg(entries)
    )
    queries = lookup(
        query_pairs.select(*ID_COLUMNS).distinct(), movies, ["movie_id"], "inner"
    )
    user_queries = queries.groupBy("user_id").agg(
        collect_list("movie_no").alias("asked")
    )
    users = user_residuals.join(user_queries, "user_id", "left").selectExpr(
        f"int(pmod(xxhash64(user_id), {n_partitions})) AS part",
        "user_id",
        "entries.movie_no AS movies",
        "entries.residual AS residuals",
        "asked",
    )
    partitioned = partition_evenly(checkpoint_and_release(users), "part", n_partitions)
    return partitioned.sortWithinPartitions("part")


def _similarities(
    users: DataFrame, grid: _TaskGrid, strip: int, shrinkage: float
) -> DataFrame:
    """Compute the positive ``similarities`` of each ``target`` movie in a strip to ``others``."""
    n_strips, n_movies = grid.n_strips, grid.n_movies

    def compute_similarities(
        key: tuple, sums: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield compute_target_similarities(key[0].as_py(), sums, n_movies, shrinkage)

    partial_sums = users.select("movies", "residuals").mapInArrow(
        lambda batches: sum_cosine_terms(strip, batches, n_strips, n_movies),
        "target int, others binary, sums binary",
    )
    schema = "target int, others binary, similarities binary"
    return partial_sums.groupBy("target").applyInArrow(compute_similarities, schema)


def _compute_strip_adjustments(
    users: DataFrame, grid: _TaskGrid, strip: int, n_neighbours: int, shrinkage: float
) -> DataFrame:
    """Compute adjustments for the query pairs whose movie is in the given strip."""
    n_strips, n_movies = grid.n_strips, grid.n_movies
    strip_queries = F.filter("asked", lambda movie: movie % n_strips == strip)
    query_users = users.withColumn("asked", strip_queries).where(
        array_size("asked") > 0
    )
    partition_ids = explode(sequence(lit(0), lit(grid.n_parts - 1)))
    replicated = _similarities(users, grid, strip, shrinkage).withColumn(
        "part", partition_ids
    )
    partitioned = partition_evenly(replicated, "part", grid.n_parts)
    cogrouped = query_users.groupBy("part").cogroup(partitioned.groupBy("part"))
    return cogrouped.applyInArrow(
        lambda user_rows, similarities: compute_user_adjustments(
            user_rows, similarities, n_strips, n_movies, n_neighbours
        ),
        "user_id bigint, movie_no int, n_neighbours int, shift double",
    )
