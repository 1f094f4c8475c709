"""Row numbering and ranking without sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from starcast.sources.sized import SizedTable, materialize

_COPIES_PER_CHUNK = 100_000


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> SizedTable:
    """Add a contiguous zero-based row index, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned and numbered within each partition. Each partition is then offset by
    the number of preceding rows, using a lookup table with one row per partition.
    """
    ranges = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"range_no": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    sizes = ranges.frame.groupBy("range_no").agg(
        count("*").alias("n"), F.min(name).alias("base")
    )
    n_preceding = F.sum("n").over(Window.orderBy("range_no")) - col("n")
    offsets = sizes.select("range_no", (n_preceding - col("base")).alias("shift"))
    indexed = ranges.frame.join(broadcast(offsets), "range_no").select(
        *df.columns, (col(name) + col("shift")).alias(name)
    )
    return SizedTable(indexed, ranges.n_rows, ranges.n_bytes)


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a one-based ``copy_no`` that distinguishes duplicate rows.

    Duplicates are counted before the shuffle and exploded back into rows afterwards. To avoid
    skew, heavily duplicated rows are split into chunks that are exploded by different tasks.
    """
    n_copies = col("n_copies")
    start = col("first_copy")
    chunks = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("n_copies"))
        .withColumn(
            "first_copy", expr(f"explode(sequence(1, n_copies, {_COPIES_PER_CHUNK}))")
        )
    )
    is_skewed = n_copies > _COPIES_PER_CHUNK
    n_tasks = df.sparkSession.sparkContext.defaultParallelism
    skewed_chunks = chunks.where(is_skewed).repartition(n_tasks, *df.columns, start)
    copy_numbers = sequence(start, least(n_copies, start + (_COPIES_PER_CHUNK - 1)))
    all_chunks = chunks.where(~is_skewed).unionByName(skewed_chunks)
    return all_chunks.select(*df.columns, explode(copy_numbers).alias("copy_no"))


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], length: int
) -> DataFrame:
    """Return the first ``length`` rows of each group, with a one-based rank in ``place``.

    Spark also applies the limit before the shuffle, so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= length)
