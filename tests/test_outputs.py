from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from starcast.operators.frames import local_table
from starcast.session import map_concurrently
from starcast.sources import outputs, scratch
from starcast.sources.outputs import (
    begin_transaction,
    open_output,
    publish,
    publish_idempotently,
    read_output,
)
from tests.support import list_scratch_tables, collect_sorted


def test_republish_creates_new_version_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    first = publish(spark, str(tmp_path), numbers=spark.range(3), extra=spark.range(1))
    files_before = set(tmp_path.rglob("*"))
    publish(spark, str(tmp_path), numbers=spark.range(2))

    current = read_output(spark, str(tmp_path))
    assert (current.version, list(current.entries)) == (2, ["numbers"])
    assert collect_sorted(current.table("numbers")) == [(0,), (1,)]
    assert first.table("numbers").count() == 3
    assert files_before < set(tmp_path.rglob("*"))


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    publish(spark, str(tmp_path), numbers=spark.range(3))
    failing_df = spark.range(5).where(assert_true(col("id") < 4, "stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        publish(spark, str(tmp_path), numbers=spark.range(9), broken=failing_df)
    assert read_output(spark, str(tmp_path)).table("numbers").count() == 3


def test_revision_preserves_other_tables_and_appends_without_copying(spark, tmp_path):
    transaction = begin_transaction(spark, str(tmp_path)).write(
        log=spark.range(2), fixed=spark.range(1)
    )
    first = transaction.report(note="kept").commit()
    second = first.revise().append(log=spark.range(2, 5)).commit()
    assert second.table("log").count() == second.count("log") == 5
    assert (second.entries["fixed"], second.summary) == (
        first.entries["fixed"],
        {"note": "kept"},
    )
    assert first.count("log") == 2


def test_upsert_keeps_one_row_per_key_after_each_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_PARTS", 3)
    expected = Counter()
    for keys in [[*range(20), None], [1, 1, 30], [None, 1], [], [30, 31]]:
        batch_df = local_table(spark, [(key, 1) for key in keys], "k bigint, n bigint")
        transaction = open_output(spark, str(tmp_path)).revise()
        transaction.upsert(
            "t", batch_df, ["k"], lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
        )
        output = transaction.commit()
        expected.update(keys)
        assert Counter(collect_sorted(output.table("t"))) == Counter(expected.items())
        assert output.count("t") == len(expected)
    assert [part.n_rows for part in output.entries["t"].parts] == [21, 4]


def test_append_compacts_small_parts_without_rewriting_large_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_PARTS", 3)
    first = output = publish(spark, str(tmp_path), log=spark.range(100))
    for row_id in range(100, 106):
        output = output.revise().append(log=spark.range(row_id, row_id + 1)).commit()
        parts = output.entries["log"].parts
        assert len(parts) <= 3 and parts[:1] == first.entries["log"].parts
        assert read_output(spark, str(tmp_path)).version == output.version
    assert collect_sorted(output.table("log")) == [(row_id,) for row_id in range(106)]


def test_distribute_routes_rows_and_selects_columns_per_table(spark, tmp_path):
    df = spark.range(3).selectExpr(
        "id", "-id AS negated", "if(id = 1, 'odd', 'even') AS kind"
    )
    columns_by_table = {"even": ["id"], "odd": ["negated", "id"], "neither": ["id"]}
    output = (
        begin_transaction(spark, str(tmp_path))
        .distribute(df, "kind", columns_by_table)
        .commit()
    )
    assert [collect_sorted(output.table(name)) for name in columns_by_table] == [
        [(0,), (2,)],
        [(-1, 1)],
        [],
    ]
    assert [output.count(name) for name in columns_by_table] == [2, 1, 0]


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    stale_transaction = begin_transaction(spark, str(tmp_path)).report(run="slower")
    begin_transaction(spark, str(tmp_path)).report(run="faster").commit()
    with pytest.raises(FileExistsError):
        stale_transaction.commit()
    assert read_output(spark, str(tmp_path)).summary == {"run": "faster"}


def test_stage_reruns_only_when_inputs_change(spark, tmp_path):
    runs = []
    for seeds in [(1, 2), (1, 2), (1, 3)]:
        publish_idempotently(spark, str(tmp_path), {"seeds": seeds}, runs.append)
    assert len(runs) == 2


def test_read_output_fails_without_committed_version(spark, tmp_path):
    begin_transaction(spark, str(tmp_path)).write(never_committed=spark.range(1))
    with pytest.raises(FileNotFoundError):
        read_output(spark, str(tmp_path))


def test_spill_writes_to_configured_checkpoint_dir(spark):
    files = scratch.spill(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_releasing_spills_cleans_up_only_spills_in_its_scope(spark):
    outer_df = scratch.spill(spark.range(3))
    tables_before = list_scratch_tables(spark)
    with pytest.raises(InterruptedError), scratch.releasing_spills():
        map_concurrently(spark, scratch.spill, [outer_df, outer_df])
        assert len(list_scratch_tables(spark) - tables_before) == 2
        raise InterruptedError
    assert list_scratch_tables(spark) == tables_before and outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
