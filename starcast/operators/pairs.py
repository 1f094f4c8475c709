"""Aggregation and partitioning of the rating matrix for iterative algorithms."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, var_pop

# Shuffle overhead grows with the partition count. Above this limit, groups are hash-partitioned.
_MAX_PARTITIONS = 100_000
_PAIRS_PER_PARTITION = 2_000_000


def aggregate_rating_pairs(ratings: DataFrame, *label_cols: str) -> DataFrame:
    """Aggregate ratings per user, movie and label into sufficient statistics for squared error.

    ``n_ratings`` is the count, ``rating`` the mean and ``spread`` the sum of squared deviations.
    A user has at most one row per movie and label, regardless of how many ratings they submitted.
    """
    return ratings.groupBy(*label_cols, "user_id", "movie_id").agg(
        count("*").alias("n_ratings"),
        avg("rating").alias("rating"),
        (var_pop("rating") * count("*")).alias("spread"),
    )


def partition_by_user(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """Repartition by ``user_id``, scaling the partition count with the number of pairs."""
    n_cores = pairs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, math.ceil(n_pairs / _PAIRS_PER_PARTITION))
    return pairs.repartition(min(n_partitions, _MAX_PARTITIONS), "user_id")


def partition_evenly(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Repartition by a column holding the zero-based ids of equally sized groups.

    Up to ``_MAX_PARTITIONS``, each group gets its own partition, since hash collisions would cause
    skew and leave cores idle. DataFrames with the same ``n_groups`` are co-partitioned and can be
    joined or cogrouped without another shuffle.
    """
    if n_groups <= _MAX_PARTITIONS:
        return df.repartitionById(n_groups, group_col)
    return df.repartition(_MAX_PARTITIONS, group_col)
