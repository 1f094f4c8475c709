"""Exact top-k lists for every user or movie, without materializing the full cross join."""

import math

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    collect_set,
    desc,
    explode,
    first,
    lit,
    pmod,
    sequence,
)

from starcast.operators import tile_search
from starcast.operators.frames import union_all
from starcast.operators.joins import lookup
from starcast.operators.numbering import top_n_per_group
from starcast.operators.pairs import partition_evenly
from starcast.sources.sized import SizedTable

# Pickle the search module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tile_search)

CANDIDATES_PER_TILE = 50_000
QUERIES_PER_BLOCK = 20_000
_RANKS_PER_PAGE = 64


def first_unseen_ranks(
    seen: DataFrame, users: DataFrame, n_ranks: int, length: int
) -> DataFrame:
    """Return each user's first ``length`` unseen ranks in a global ranking, numbered by ``place``.

    ``seen`` has ``user_id`` and ``rank``; ``users`` has ``user_id`` and ``n_ratings``. For a user
    with n ratings, only the first n + ``length`` ranks need to be checked. Seen ranks are encoded
    as bitmap pages, which are aggregated map-side regardless of how many ratings a user has.
    """
    page_size = _RANKS_PER_PAGE
    seen_bits = seen.selectExpr(
        "user_id",
        f"rank DIV {page_size} AS page",
        f"shiftleft(1L, int(rank % {page_size})) AS bits",
    )
    last_page = f"(least(n_ratings + {length}, {n_ranks}) - 1) DIV {page_size}"
    required_pages = users.selectExpr(
        "user_id",
        f"explode(sequence(0, {last_page})) AS page",
        "0L AS bits",
        "true AS needed",
    )
    pages = (
        union_all([required_pages, seen_bits])
        .groupBy("user_id", "page")
        .agg(bit_or("bits").alias("bits"), bool_or("needed").alias("needed"))
        .where("needed")
    )
    unset_bits = f"filter(sequence(0, {page_size - 1}), bit -> bit_get(bits, bit) = 0)"
    unseen = (
        pages.selectExpr(
            "user_id", "page", f"explode(slice({unset_bits}, 1, {length})) AS bit"
        )
        .selectExpr("user_id", f"page * {page_size} + bit AS rank")
        .where(col("rank") < n_ranks)
    )
    return top_n_per_group(unseen, "user_id", ["rank"], length)


def top_k_by_dot_product(
    queries: SizedTable,
    candidates: SizedTable,
    excluded: DataFrame,
    length: int,
    max_score: float = math.inf,
    decimals: int | None = None,
) -> DataFrame:
    """Return the ``length`` candidates with the highest dot product for each query vector.

    ``queries`` has ``query_id`` and ``vector``, ``candidates`` has ``candidate_id`` and ``vector``,
    and ``excluded`` has the id pairs to skip. The result has both ids, ``score`` and ``place``,
    with ties broken by ascending ``candidate_id``. ``max_score`` is a known bound on the absolute
    score, such as 1 for unit vectors, used to clip floating-point error. If ``decimals`` is set,
    scores are rounded to that precision before ranking.

    Queries are partitioned into blocks and candidates into tiles, both of bounded size. Each task
    multiplies one block by one tile and emits only each query's top k for that tile. Exclusions
    are collected per query and tile, so an exclusion list never exceeds the tile size.
    """
    n_cores = queries.frame.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_cores, math.ceil(queries.n_rows / QUERIES_PER_BLOCK))
    n_tiles = max(1, math.ceil(candidates.n_rows / CANDIDATES_PER_TILE))
    block = _hash_bucket("query_id", n_blocks)
    tile = _hash_bucket("candidate_id", n_tiles)

    exclusions = lookup(
        excluded, candidates.select("candidate_id"), ["candidate_id"], "left_semi"
    )
    per_tile = [
        queries.frame.withColumn("tile", _each(n_tiles)),
        exclusions.withColumn("tile", tile),
    ]
    query_blocks = (
        union_all(per_tile)
        .groupBy("query_id", "tile")
        .agg(
            first("vector", ignorenulls=True).alias("vector"),
            collect_set("candidate_id").alias("barred"),
        )
        .where("vector IS NOT NULL")
        .withColumn("block", block)
    )
    candidate_tiles = candidates.frame.withColumn("tile", tile).withColumn(
        "block", _each(n_blocks)
    )

    task_id = col("block") * n_tiles + col("tile")
    left, right = (
        partition_evenly(
            df.withColumn("task", task_id), "task", n_blocks * n_tiles
        ).groupBy("task")
        for df in (query_blocks, candidate_tiles)
    )
    search = tile_search.best_of_tile
    tile_top_k = left.cogroup(right).applyInArrow(
        lambda block_rows, tile_rows: search(
            block_rows, tile_rows, length, max_score, decimals
        ),
        "query_id bigint, candidate_id bigint, score double",
    )
    return top_n_per_group(
        tile_top_k, "query_id", [desc("score"), "candidate_id"], length
    )


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return pmod(F.hash(key), lit(n_buckets))


def _each(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))
