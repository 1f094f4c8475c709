"""Tables with size statistics, so that broadcast decisions are based on measured sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, expr, grouping, struct, when
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starcast.sources.scratch import checkpoint

BROADCAST_BYTES_KEY = "spark.starcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# Row size in a join's hash table: a fixed overhead plus one slot per field or array element.
_ROW_OVERHEAD_BYTES = 48
_SLOT_BYTES = 8


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with its row count and in-memory size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def broadcastable(self) -> bool:
        return self.n_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    def select(self, *columns: Column | str) -> SizedTable:
        """Project columns. They must not widen the rows, so the size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column | str) -> SizedTable:
        """Filter the rows; the size remains an upper bound."""
        return replace(self, frame=self.frame.where(condition))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def _slot_bytes(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return 2 * _SLOT_BYTES + sum(_slot_bytes(field.dataType) for field in data_type)
    return _SLOT_BYTES


def _row_bytes_sql(df: DataFrame) -> str:
    terms = [
        f"{_ROW_OVERHEAD_BYTES + sum(_slot_bytes(field.dataType) for field in df.schema)}L"
    ]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"nvl(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            element_bytes = _slot_bytes(field.dataType.elementType)
            terms.append(f"nvl(array_size(`{field.name}`), 0) * {element_bytes}L")
    return " + ".join(terms)


def size_metrics(df: DataFrame, condition: str = "true") -> tuple[Column, Column]:
    """Build the ``n_rows`` and ``n_bytes`` aggregates for the rows matching ``condition``."""
    return (
        expr(f"count(if({condition}, 1, null)) AS n_rows"),
        expr(f"coalesce(sum(if({condition}, {_row_bytes_sql(df)}, 0)), 0) AS n_bytes"),
    )


def measure_size(df: DataFrame) -> SizedTable:
    """Measure the size of a DataFrame that is cheap to rescan, such as a stored table."""
    return SizedTable(df, *df.agg(*size_metrics(df)).first())


def materialize(df: DataFrame) -> SizedTable:
    """Checkpoint a DataFrame and measure its size in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, *size_metrics(df)))
    return SizedTable(checkpointed_df, **observation.get)


def materialize_parts(
    df: DataFrame, by: str, names: Sequence[str]
) -> dict[str, SizedTable]:
    """Checkpoint a DataFrame and split it on column ``by`` into one sized table per name."""
    observation = Observation()
    metrics = [
        struct(*size_metrics(df, f"{by} = '{name}'")).alias(name) for name in names
    ]
    checkpointed_df = checkpoint(df.observe(observation, *metrics))
    return {
        name: SizedTable(
            checkpointed_df.where(col(by) == name).drop(by), *observation.get[name]
        )
        for name in names
    }


def aggregate_by_each_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    within: Sequence[str] = (),
) -> dict[str, SizedTable]:
    """Aggregate by each key in a single pass, returning one checkpointed table per key.

    The ``within`` columns are included in every grouping set.
    """
    grouped_by = coalesce(*(when(grouping(key) == 0, key) for key in keys))
    grouped = df.groupingSets([[*within, key] for key in keys], *within, *keys)
    aggregated_df = grouped.agg(*aggregates, grouped_by.alias("grouped_by"))
    parts = materialize_parts(aggregated_df, "grouped_by", keys)
    return {
        key: replace(t, frame=t.frame.drop(*set(keys) - {key}))
        for key, t in parts.items()
    }
