"""Shared test helpers for writing small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from starcast.sources.scratch import get_scratch_folder

_RATING_SCHEMA = {
    "user_id": pa.int64(),
    "movie_id": pa.int64(),
    "rating": pa.float64(),
    "rated_at": pa.int32(),
}
_LINE_SCHEMA = {"line_no": pa.int64(), "raw_line": pa.string()}
TABLE_SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "test_ratings": _RATING_SCHEMA,
    "holdout_ratings": _RATING_SCHEMA,
    "movies": {"movie_id": pa.int64(), "title": pa.string(), "genres": pa.string()},
    "rating_feed": {
        "event_id": pa.int64(),
        **_RATING_SCHEMA,
        "logged_at": pa.timestamp("us"),
    },
    "rating_lines": _LINE_SCHEMA,
    "movie_lines": _LINE_SCHEMA,
    "saved_effects": {
        "entry_id": pa.int64(),
        "effect_name": pa.string(),
        "user_id": pa.int64(),
        "movie_id": pa.int64(),
        "effect_key": pa.string(),
        "effect": pa.float64(),
    },
    "saved_user_factors": {"user_id": pa.int64(), "factors": pa.list_(pa.float64())},
    "saved_movie_factors": {"movie_id": pa.int64(), "factors": pa.list_(pa.float64())},
}


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write tuples to a Parquet file using the schema of the named input table."""
    records = [dict(zip(TABLE_SCHEMAS[table_name], row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table_name])), path
    )


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a UTF-8 text file and return its path."""
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_valid_ratings(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read rows with a rating in [0, 5], using nullable dtypes to preserve ID precision."""
    ratings_pdf = pd.read_parquet(
        f"{data_dir}/{table_name}.parquet", dtype_backend="numpy_nullable"
    )
    ratings_pdf["rating"] = ratings_pdf["rating"].astype(float)
    return ratings_pdf[ratings_pdf["rating"].between(0, 5)].reset_index(drop=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark session configs, unsetting them on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return 1, str(value)
    # Shift short decimals off rounding boundaries so floating-point noise can't change the order.
    return 0, round(value + 1.23e-8, 6) if isinstance(value, float) else value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: list(map(_sort_key, row)))


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=0, abs_tol=tolerance)
    return left == right


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match, ignoring row order."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        ), f"{left} is not {right}"


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return _sorted_rows(df.toArrow())


def root_mean_square(errors: pd.Series | np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(np.asarray(errors)))))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every write, checkpoint, count or collect, in any thread."""
    plans = []

    def with_plan_recording(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: object) -> object:
            plans.append(get_physical_plan(df))
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "toArrow"):
            patch.setattr(
                ClassicFrame, name, with_plan_recording(getattr(ClassicFrame, name))
            )
        patch.setattr(
            ClassicFrame,
            "write",
            property(with_plan_recording(ClassicFrame.write.fget)),
        )
        yield plans


def list_shuffle_ids(spark: SparkSession) -> set[str]:
    """Return the IDs of shuffles that have files on disk in a local session."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    files = (
        file
        for folder in local_dirs
        for file in Path(folder.getPath()).glob("*/shuffle_*")
    )
    return {file.name.split("_")[1] for file in files}


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the intermediate tables in the shared scratch directory."""
    return set(Path(get_scratch_folder(spark).removeprefix("file:")).glob("rows-*"))
