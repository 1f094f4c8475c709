from pyspark.sql.functions import desc, xxhash64

from starcast.operators import numbering
from starcast.operators.frames import local_table
from starcast.operators.numbering import (
    number_duplicates,
    add_row_index,
    top_n_per_group,
)
from tests.support import get_physical_plan, settings, collect_sorted


def test_row_index_is_contiguous_across_partitions(spark):
    ids_df = spark.range(5000).select(xxhash64("id").alias("id"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed = add_row_index(ids_df, ["id"], "position")
    assert indexed.frame.rdd.getNumPartitions() > 1
    assert [position for _, position in collect_sorted(indexed.frame)] == list(
        range(5000)
    )


def test_duplicates_are_numbered_from_one_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(numbering, "_COPIES_PER_CHUNK", 10)
    key_counts = {"alone": 1, "exactly a chunk": 10, "many": 35, None: 11}
    df = local_table(
        spark, [(key,) for key, n in key_counts.items() for _ in range(n)], "k string"
    )
    expected = [
        (key, copy_no) for key, n in key_counts.items() for copy_no in range(1, n + 1)
    ]
    assert collect_sorted(number_duplicates(df)) == expected


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS parity", "id")
    top_df = top_n_per_group(df, "parity", [desc("id")], length=2)
    assert collect_sorted(top_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
