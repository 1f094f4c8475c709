"""Mean imputation, summary statistics and histograms for predictions and effects."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from starcast.operators.frames import aggregate_rows, union_with_label
from starcast.operators.quantiles import Extent, exact_quantiles
from starcast.sources.scratch import checkpoint, spill

# Values this close to a bin's lower edge go in that bin, to absorb floating-point summation error.
_EDGE_TOLERANCE = 1e-9
# A range narrower than this is floating-point noise, so all its values go in the first bin.
_MIN_RANGE = 1e-7


def impute_with_mean(df: DataFrame) -> DataFrame:
    """Fill null ``pred`` values with the column mean and flag those rows as ``imputed``.

    The mean is observed while the input is materialized, so upstream joins run only once.
    """
    observation = Observation()
    spilled = spill(df.observe(observation, avg("pred").alias("mean")))
    mean = lit(observation.get["mean"]).cast("double")
    return spilled.withColumns(
        {"pred": coalesce("pred", mean), "imputed": isnull("pred")}
    )


def describe_predictions(
    df: DataFrame, columns: Iterable[str]
) -> list[dict[str, Column]]:
    """Build an ``aggregate_rows`` record of counts, range, mean and exact quartiles per column.

    Computing the quartiles scans the input several times, so it should be materialized first.
    """
    columns = list(columns)
    extents = aggregate_rows(
        df,
        (
            {"n": count(name), "low": F.min(name), "high": F.max(name)}
            for name in columns
        ),
    )
    values = df.select(
        posexplode(array(*columns)).alias("series", "value"), lit(1).alias("weight")
    )
    quartiles = exact_quantiles(
        values, dict(enumerate(Extent(*row) for row in extents.collect()))
    )
    return [
        prediction_summary_aggs(
            col(name), lit(quartiles.get(series)).cast("array<double>")
        )
        for series, name in enumerate(columns)
    ]


def prediction_summary_aggs(pred: Column, quartiles: Column) -> dict[str, Column]:
    """Return summary aggregates for a prediction column, given an array of its three quartiles."""
    return {
        "n_rows": count("*"),
        "n_missing": count_if(pred.isNull()),
        "pred_min": F.min(pred),
        "pred_q1": quartiles[0],
        "pred_median": quartiles[1],
        "pred_mean": avg(pred),
        "pred_q3": quartiles[2],
        "pred_max": F.max(pred),
    }


def compute_histograms(dfs: Mapping[str, DataFrame], n_bins: int) -> DataFrame:
    """Compute an equal-width histogram from min to max for each single-column DataFrame.

    The result has ``name``, ``bin``, ``low_edge``, ``high_edge`` and ``n_values``, and includes
    empty bins.
    """
    labeled = union_with_label(
        "name", {name: df.toDF("value") for name, df in dfs.items()}
    )
    low = col("low")
    span = col("span")
    bin_id = col("bin")
    # One row per input DataFrame, so it is safe to broadcast.
    ranges = checkpoint(
        labeled.groupBy("name").agg(
            F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
        )
    )
    raw_bin = floor((col("value") - low + _EDGE_TOLERANCE) / (span / n_bins))
    value_bin = when(span < _MIN_RANGE, 0).otherwise(least(raw_bin, lit(n_bins - 1)))
    counts = (
        labeled.join(broadcast(ranges), "name")
        .groupBy("name", value_bin.cast("int").alias("bin"))
        .count()
    )
    bins = ranges.withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
    return bins.join(counts, ["name", "bin"], "left").select(
        "name",
        "bin",
        (low + span * bin_id / n_bins).alias("low_edge"),
        (low + span * (bin_id + 1) / n_bins).alias("high_edge"),
        coalesce("count", lit(0)).alias("n_values"),
    )
