"""Fold in users added after training by fitting their vectors against fixed movie vectors."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from starcast.models.least_squares import FactorSettings


def fit_user_vectors(ratings: DataFrame, settings: FactorSettings) -> DataFrame:
    """Solve each user's ridge regression on rows of ``user_id``, ``rating`` and movie ``factors``.

    Returns ``user_id``, ``n_ratings`` and ``factors``. The normal equations are plain sums that are
    partially aggregated before the shuffle, so users with many ratings don't cause skew.
    """
    dim, penalty = settings.dim, settings.user_penalty
    index_pairs = combinations_with_replacement(range(dim), 2)
    products = ", ".join(f"sum(factors[{i}] * factors[{j}])" for i, j in index_pairs)
    targets = ", ".join(f"sum(factors[{i}] * rating)" for i in range(dim))
    sums = (
        "count(*) AS n_ratings",
        f"array({products}) AS products",
        f"array({targets}) AS targets",
    )

    @arrow_udf("array<double>")
    def solve(n_ratings: pa.Array, products: pa.Array, targets: pa.Array) -> pa.Array:
        gram, (rows, columns) = np.empty((len(n_ratings), dim, dim)), np.triu_indices(
            dim
        )
        upper_triangle = products.flatten().to_numpy().reshape(-1, len(rows))
        gram[:, rows, columns] = gram[:, columns, rows] = upper_triangle
        gram += penalty * n_ratings.to_numpy()[:, None, None] * np.eye(dim)
        vectors = np.linalg.solve(
            gram, targets.flatten().to_numpy().reshape(-1, dim, 1)
        )
        return pa.FixedSizeListArray.from_arrays(vectors.ravel(), dim).cast(
            pa.list_(pa.float64())
        )

    equations = ratings.groupBy("user_id").agg(*map(expr, sums))
    factors = solve("n_ratings", "products", "targets").alias("factors")
    return equations.select("user_id", "n_ratings", factors)
