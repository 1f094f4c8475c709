"""Single-pass bootstrap resampling of RMSE."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, floor, zeroifnull

# Errors in the same 0.001-star bin are treated as equal when resampling.
_BINS_PER_STAR = 1000


def bootstrap_rmse(
    df: DataFrame, error: Column, n_resamples: int, seed: int
) -> DataFrame:
    """Return ``n_rows`` and ``rmse`` per bootstrap ``resample``; resample 0 is the original data.

    Uses the Poisson bootstrap, which samples each row Poisson(1) times. A narrow error bin with n
    rows is therefore sampled Poisson(n) times, so rows are pre-aggregated by bin and the resampling
    cost doesn't grow with the row count. Each bin's draws are deterministic for a given seed.
    """

    def sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                np.r_[n, np.random.default_rng([seed, bin_id]).poisson(n, n_resamples)]
                for bin_id, n in zip(batch["bin"].to_pylist(), batch["n"].to_pylist())
            ]
            yield pa.record_batch({"square": batch["square"], "times": counts})

    error_bin = zeroifnull(floor(F.abs(error) * _BINS_PER_STAR)).alias("bin")
    return (
        df.groupBy(error_bin)
        .agg(count("*").alias("n"), avg(F.pow(error, 2)).alias("square"))
        .mapInArrow(sample_counts, "square double, times array<bigint>")
        .selectExpr("square", "posexplode(times) AS (resample, n)")
        .groupBy("resample")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sqrt(try_divide(sum(n * square), sum(n))) AS rmse"),
        )
    )
