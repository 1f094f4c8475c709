"""Helpers to create, union and fingerprint DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, isnull, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def aggregate_rows(df: DataFrame, records: Iterable[Mapping[str, object]]) -> DataFrame:
    """Aggregate in a single pass, returning one row per record.

    Each record maps column names to aggregate expressions or literals.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return df.agg(array(*structs).alias("records")).select(inline("records"))


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so no Python worker is needed."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    unioned, *rest = dfs
    for df in rest:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    return unioned


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's name in a new first column named by ``label``."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint made of the row count and a checksum."""
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    n_rows, checksum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows}:{checksum}"
