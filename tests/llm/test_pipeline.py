import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starcast.llm.corpus import SCHEMAS
from starcast.operators.frames import local_table
from starcast.sources.scratch import spill
from tests.llm.samples import (
    collect_by_doc_id,
    make_edge_case_texts,
    generate_text,
    apply_random_edits,
    make_dirty_documents,
)
from tests.support import recorded_plans, list_scratch_tables

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus in which documents 0 to 19 are clean and the rest each have one defect."""
    rng = random.Random(17)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [
        generate_text(rng, 150, ("ka", "ol")[i % 2], per_line=999 if i < 4 else 9)
        for i in range(20)
    ]
    benchmark_item = generate_text(rng, 30)
    unique_text = generate_text(rng, 30)
    dirty_texts = {
        20: "1234 !!!",
        22: clean_texts[4],
        24: "\n".join([*clean_texts[6].split("\n")[:5], unique_text]),
        26: clean_texts[0],
        28: apply_random_edits(rng, clean_texts[2], 2),
        30: f"{generate_text(rng, 50)} {apply_random_edits(rng, benchmark_item, 3)} {generate_text(rng, 50)}",
        32: None,
    }
    texts = dict(enumerate(clean_texts)) | dirty_texts
    rows = [
        (i, text, ("ka", "ol")[i % 2], "web", len(text or ""))
        for i, text in texts.items()
    ]
    for name, table_rows in {
        "documents": rows,
        "benchmark": [(1, benchmark_item)],
    }.items():
        local_table(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir), dict(enumerate(clean_texts)) | {24: unique_text}


def test_pipeline_removes_defects_and_tokenizes_clean_documents(
    spark, planted, library_tokenizer
):
    data_dir, expected = planted
    initial_scratch_tables = list_scratch_tables(spark)
    actual = collect_by_doc_id(corpus_pipeline.run(spark, data_dir))
    assert {
        i: library_tokenizer.decode(row.token_ids) for i, row in actual.items()
    } == expected
    assert list_scratch_tables(spark) <= initial_scratch_tables


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {2**63 - 1, -(2**63), -3, -2, -1, 0, 4}),
        ("line_dedup", {6}),
        ("jaccard_join", {2, 6, 7, 8}),
        ("decontamination", set()),
        ("bpe", set()),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, planted, no_documents, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = spill(make_dirty_documents(spark, make_edge_case_texts()))
    result_df = spill(stage(spark, docs, planted[0]))
    assert (
        collect_by_doc_id(result_df).keys() == make_edge_case_texts().keys() - dropped
    )
    assert name == "bpe" or result_df.dtypes == docs.dtypes
    assert stage(spark, no_documents, planted[0]).collect() == []


def test_tokenize_uses_one_python_worker_per_task(spark, planted):
    docs = spark.read.parquet(f"{planted[0]}/documents.parquet")
    with recorded_plans() as plans:
        corpus_pipeline.tokenize(spark, docs, planted[0]).collect()
    assert max(plan.count("MapInArrow") for plan in plans) == 1


@pytest.fixture(scope="module")
def long_documents(spark, tmp_path_factory):
    """Return a DataFrame with over 4 MiB of synthetic text, all read by a single task."""
    rng = random.Random(18)
    path = tmp_path_factory.mktemp("long") / "documents.parquet"
    rows = [
        {"doc_id": i, "text": generate_text(rng, 2000), "lang": "ka"}
        for i in range(500)
    ]
    assert sum(len(row["text"]) for row in rows) > 4 * 2**20
    pq.write_table(pa.Table.from_pylist(rows), path)
    return spark.read.parquet(str(path))


@pytest.mark.parametrize(
    "name", ["language_id", "jaccard_join", "decontamination", "bpe"]
)
def test_stage_limits_arrow_batch_size(
    spark, planted, long_documents, monkeypatch, name
):
    map_in_arrow = type(long_documents).mapInArrow
    n_small, n_large = (spark.sparkContext.accumulator(0) for _ in range(2))

    def count_batches(batches):
        for batch in batches:
            (n_small if batch.nbytes < 3 * 2**20 else n_large).add(1)
            yield batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(df, lambda batches: func(count_batches(batches)), schema)

    monkeypatch.setattr(type(long_documents), "mapInArrow", map_in_arrow_spy)
    result_df = spill(
        dict(corpus_pipeline.STAGES)[name](spark, long_documents, planted[0])
    )
    assert result_df.count() == long_documents.count()
    assert n_large.value == 0 < n_small.value
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
