import datetime as dt
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from starcast.operators.frames import local_table
from starcast.operators.joins import filter_known_keys, lookup
from starcast.sources.sized import materialize, measure_size
from tests.support import get_physical_plan, settings, collect_sorted


@pytest.mark.parametrize(
    ("key_type", "zero"),
    [("bigint", 0), ("int", 0), ("date", dt.date(1970, 1, 1)), ("string", "")],
)
def test_lookup_uses_null_safe_equality(spark, key_type, zero):
    df = local_table(spark, [(None,), (zero,), (zero,)], f"k {key_type}")
    lookup_table = measure_size(
        local_table(spark, [(None, "null"), (zero, "zero")], f"k {key_type}, v string")
    )
    assert collect_sorted(lookup(df, lookup_table, ["k"])) == [
        (zero, "zero"),
        (zero, "zero"),
        (None, "null"),
    ]
    assert collect_sorted(
        lookup(df, lookup_table.where("v = 'zero'"), ["k"], "left_anti")
    ) == [(None,)]


def test_small_lookup_table_is_broadcast_without_shuffle(spark):
    lookup_table = materialize(spark.range(100).selectExpr("id AS k", "id AS v"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            lookup(spark.range(1000).toDF("k"), lookup_table, ["k"])
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_table_joins_skewed_and_non_skewed_keys(spark, as_if_huge, how):
    keys = [7] * 300 + [None] * 100 + [-1] * 100 + list(range(200))
    entries = {key: str(key) for key in [None, *range(1, 200, 2)]}
    df = local_table(spark, [(key,) for key in keys], "k bigint")
    lookup_table = measure_size(
        local_table(spark, entries.items(), "k bigint, v string")
    )
    expected = {
        "left": [(key, entries.get(key)) for key in keys],
        "inner": [(key, entries[key]) for key in keys if key in entries],
        "left_semi": [(key,) for key in keys if key in entries],
        "left_anti": [(key,) for key in keys if key not in entries],
    }
    assert not lookup_table.broadcastable
    assert Counter(collect_sorted(lookup(df, lookup_table, ["k"], how))) == Counter(
        expected[how]
    )


def test_skewed_key_is_spread_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k"
    )
    lookup_table = materialize(spark.range(30_000).selectExpr("id AS k", "id AS v"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(skewed_df, lookup_table, ["k"]).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = joined_df.toPandas()["task"].value_counts()
    assert partition_sizes.sum() == 30_000 and partition_sizes.max() < 4_000


def test_size_estimate_accounts_for_strings_and_arrays(spark):
    narrow = measure_size(spark.range(10))
    wide = measure_size(
        spark.range(10).selectExpr("repeat('é', 500) AS a", "sequence(1, 100) AS b")
    )
    assert narrow.n_rows == wide.n_rows == 10
    assert wide.n_bytes >= narrow.n_bytes + 10 * (1000 + 800)


def test_filter_known_keys_matches_columns_independently_without_duplicating_rows(
    spark,
):
    known_df = local_table(spark, [(1, 10), (1, 10), (2, 20)], "a bigint, b bigint")
    df = local_table(spark, [(1, 20), (1, 20), (1, 30), (3, 10)], "a bigint, b bigint")
    assert collect_sorted(filter_known_keys(df, known_df, ["a", "b"])) == [
        (1, 20),
        (1, 20),
    ]
