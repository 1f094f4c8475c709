"""Null-safe joins of ratings with lookup tables. Null keys match each other, as in a group-by."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, broadcast, col, desc, expr, lit

from starcast.operators.frames import union_all
from starcast.sources.scratch import spill
from starcast.sources.sized import (
    SizedTable,
    aggregate_by_each_key,
    get_broadcast_threshold,
    materialize,
)

# A key is hot at roughly 10,000 rows or more. Sampling only selects the join strategy for a key
# (broadcast or shuffle); it never affects the result.
_PROBE_SHARE = 0.01
_HOT_PROBE_ROWS = 100
_MAX_HOT_KEYS = 50_000

_INTEGER_CASTS = {"bigint": "bigint", "int": "int", "date": "unix_date"}

# A lookup table and its join keys.
KeyedTable = tuple[SizedTable, Sequence[str]]


def lookup(
    df: DataFrame, table: SizedTable, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` with a lookup table that has at most one row per key.

    A table within the broadcast threshold is broadcast to avoid a shuffle. Larger tables use
    ``skew_aware_lookup``. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if table.broadcastable:
        return _join(df, broadcast(table.frame), keys, how)
    return skew_aware_lookup(df, table, keys, how)


def skew_aware_lookup(
    df: DataFrame,
    table: SizedTable,
    keys: Sequence[str],
    how: str = "left",
    counted_by: str | None = None,
) -> DataFrame:
    """Perform a ``lookup`` that handles key skew without broadcasting the whole table.

    Rows with hot keys are broadcast-joined with just their table entries, and only the remaining,
    evenly distributed rows are shuffled. Unlike salting, this also works when a key's rows are all
    identical. If the table has the column ``counted_by``, it is taken as each key's row count in
    ``df``, and sampling is skipped.
    """
    hot_key_table = _find_hot_keys(df, table, keys, counted_by)
    if not hot_key_table.n_rows:
        return _join(df, table.frame, keys, how)
    hot_keys = broadcast(hot_key_table.frame)
    hot_entries = broadcast(_join(table.frame, hot_keys, keys, "left_semi"))
    broadcast_joined = _join(
        _join(df, hot_keys, keys, "left_semi"), hot_entries, keys, how
    )
    shuffle_joined = _join(
        _join(df, hot_keys, keys, "left_anti"), table.frame, keys, how
    )
    return broadcast_joined.unionByName(shuffle_joined)


def lookup_distinct(
    df: DataFrame, table: SizedTable, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a ``lookup`` without skew handling, for a DataFrame whose join keys are unique."""
    return _join(
        df, broadcast(table.frame) if table.broadcastable else table.frame, keys, how
    )


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    types = dict(lookup_df.dtypes)
    renames = {key: f"entry_{key}" for key in keys}
    condition = " AND ".join(
        _null_safe_match(key, renames[key], types[key]) for key in keys
    )
    joined = df.join(lookup_df.withColumnsRenamed(renames), expr(condition), how)
    return joined.drop(*renames.values())


def _null_safe_match(left: str, right: str, data_type: str) -> str:
    """Build a ``<=>`` condition, rewritten as a much faster single-integer join where possible."""
    if data_type not in _INTEGER_CASTS:
        return f"{left} <=> {right}"
    cast_fn = _INTEGER_CASTS[data_type]
    values_equal = f"coalesce({cast_fn}({left}), 0) = coalesce({cast_fn}({right}), 0)"
    return (
        f"{values_equal} AND if({left} IS NULL, {right} IS NULL, {right} IS NOT NULL)"
    )


def _find_hot_keys(
    df: DataFrame, table: SizedTable, keys: Sequence[str], counted_by: str | None
) -> SizedTable:
    """Find the hot keys of ``df``, capped so their table entries fit the broadcast threshold."""
    max_keys = (
        get_broadcast_threshold(df.sparkSession) * table.n_rows // max(table.n_bytes, 1)
    )
    if counted_by not in table.frame.columns:
        return sample_hot_keys(df, keys, max_keys)
    counts = table.frame.select(*keys, (col(counted_by) * _PROBE_SHARE).alias("count"))
    return _select_top_keys(counts, keys, max_keys)


def sample_hot_keys(df: DataFrame, keys: Sequence[str], max_keys: int) -> SizedTable:
    """Detect hot keys from a sample and return up to ``max_keys`` of the most frequent."""
    counts = df.select(*keys).sample(_PROBE_SHARE, seed=0).groupBy(*keys).count()
    return _select_top_keys(counts, keys, max_keys)


def _select_top_keys(
    counts: DataFrame, keys: Sequence[str], max_keys: int
) -> SizedTable:
    hot_keys = counts.where(col("count") >= _HOT_PROBE_ROWS).orderBy(desc("count"))
    return materialize(
        hot_keys.limit(max(1, min(max_keys, _MAX_HOT_KEYS))).select(*keys)
    )


def lookup_all(
    df: DataFrame, tables: Sequence[KeyedTable], counted_by: str | None = None
) -> DataFrame:
    """Left-join several lookup tables. Shuffle joins run first, while the rows are still narrow.

    Large tables with the same join keys are merged first, so ``df`` is shuffled once for them all.
    """
    large_tables: dict[tuple[str, ...], list[SizedTable]] = {}
    for table, keys in tables:
        if not table.broadcastable:
            large_tables.setdefault(tuple(keys), []).append(table)
    for i, (keys, group) in enumerate(large_tables.items()):
        # A skew-aware join scans its input more than once, so spill to avoid rerunning prior joins.
        input_df = spill(df) if i else df
        df = skew_aware_lookup(
            input_df, _outer_join_tables(group, keys), keys, counted_by=counted_by
        )
    for table, keys in tables:
        if table.broadcastable:
            df = lookup(df, table, keys)
    return df


def _outer_join_tables(tables: Sequence[SizedTable], keys: Sequence[str]) -> SizedTable:
    """Full outer join the tables into one row per key, using a union and an aggregation."""
    if len(tables) == 1:
        return tables[0]
    unioned = union_all(table.frame for table in tables)
    values = (any_value(name, True).alias(name) for name in unioned.drop(*keys).columns)
    return materialize(unioned.groupBy(*keys).agg(*values))


def _distinct_values(df: DataFrame, keys: Sequence[str]) -> dict[str, SizedTable]:
    tables = aggregate_by_each_key(df, keys, aggregates=[])
    return {
        key: tables[key].select(key, lit(True).alias(f"known_{key}")) for key in keys
    }


def filter_known_keys(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key values all occur in ``reference_df``, not necessarily in the same row."""
    for key, values in _distinct_values(reference_df, keys).items():
        df = lookup(df, values, [key], "left_semi")
    return df


def flag_known_keys(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the flags ``known_<key>`` (value occurs in ``reference_df``) and ``known`` (all do)."""
    tables = [
        (values, [key]) for key, values in _distinct_values(reference_df, keys).items()
    ]
    flags = {f"known_{key}": col(f"known_{key}").isNotNull() for key in keys}
    flags["known"] = reduce(operator.and_, flags.values())
    return lookup_all(df, tables).withColumns(flags)
