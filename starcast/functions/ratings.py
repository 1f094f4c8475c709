"""Row-level expressions for rating validation and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull, lit, shiftrightunsigned, xxhash64

from starcast.defaults import MAX_RATING, MIN_RATING

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
ID_COLUMNS = ("user_id", "movie_id")
MAX_SAMPLING_HASH = 2**63 - 1


def is_valid_rating() -> Column:
    """Check whether ``rating`` is in range. Only valid rows are used for training and testing."""
    return col("rating").between(MIN_RATING, MAX_RATING)


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return expr(" AND ".join(["true", *(f"{name} IS NOT NULL" for name in columns)]))


def sampling_hash(seed: int, columns: Sequence[str] = RATING_COLUMNS) -> Column:
    """Hash the seed and columns to a uniform integer from 0 to ``MAX_SAMPLING_HASH``.

    Unlike ``rand``, this is stable across task retries and row orderings. Null flags are included
    because ``xxhash64`` skips nulls, so ``(null, 7)`` and ``(7, null)`` would otherwise collide.
    """
    null_flags = [isnull(name) for name in columns]
    return shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), *columns, *null_flags), 1
    )


def random_fold(n_folds: int, seed: int) -> Column:
    """Assign a fold from 1 to ``n_folds``. Duplicate rows share a fold to prevent data leakage."""
    return (sampling_hash(seed) % n_folds + 1).cast("int")
