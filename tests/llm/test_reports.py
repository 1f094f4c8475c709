"""End-to-end tests of the report jobs on a data directory of realistic documents."""

import hashlib
import zlib

import duckdb
import pandas as pd
import pytest

from starcast.llm import reports, reports_sql
from tests.llm import brute_force
from tests.llm.samples import collect_by_doc_id
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tables(small_dir):
    names = ("documents", "labels", "benchmark")
    return {name: pd.read_parquet(f"{small_dir}/{name}.parquet") for name in names}


@pytest.fixture(scope="module")
def texts(tables):
    return dict(zip(tables["documents"]["doc_id"], tables["documents"]["text"]))


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def in_fold(ids: pd.Series, n_folds: int, fold: int) -> pd.Series:
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == fold)


@pytest.mark.parametrize("job", [reports.near_duplicates, reports.repeated_lines])
def test_report_matches_sql(spark, small_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            getattr(reports_sql, job.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(job(spark, small_dir), expected)


def test_flags_only_documents_containing_a_benchmark_item(
    spark, small_dir, tables, texts
):
    contaminated_ids = {
        i
        for i in texts
        if any(item in texts[i] for item in tables["benchmark"]["text"])
    }
    actual = collect_by_doc_id(reports.benchmark_leaks(spark, small_dir))
    assert (
        contaminated_ids
        and {i for i in texts if actual[i].contaminated} == contaminated_ids
    )


def test_repeated_substrings_reports_counts_and_checksum_of_deduplicated_text(
    spark, small_dir, texts
):
    encoded = {i: text.encode() for i, text in texts.items()}
    actual = collect_by_doc_id(reports.repeated_substrings(spark, small_dir))
    for i, spans in brute_force.find_duplicate_spans(encoded, 100).items():
        size = len(encoded[i])
        deduped = bytes(brute_force.remove_spans(encoded[i], spans))
        assert tuple(actual[i]) == (
            i,
            size,
            size - len(deduped),
            len(spans),
            sha256(deduped),
        )


def test_predicts_held_out_quality_without_label_leakage(spark, tables, tmp_path):
    labels = tables["labels"]
    is_held_out = in_fold(labels["doc_id"], 5, 0)
    tables["documents"].to_parquet(tmp_path / "documents.parquet")
    results = []
    for quality in (
        labels["quality"],
        labels["quality"].mask(is_held_out, 1 - labels["quality"]),
    ):
        labels.assign(quality=quality).to_parquet(tmp_path / "labels.parquet")
        results.append(reports.quality_scores(spark, str(tmp_path)).toPandas())
    scores = results[0]
    assert scores.equals(results[1]) and scores["held_out"].equals(
        in_fold(scores["doc_id"], 5, 0)
    )
    assert (scores["predicted"] == (scores["score"] >= 0.3)).all()
    held_out_scores = scores.merge(labels[is_held_out])
    assert (held_out_scores["predicted"] == held_out_scores["quality"]).mean() >= 0.9


def test_predicts_held_out_languages_without_label_leakage(spark, tables, tmp_path):
    docs = tables["documents"]
    is_held_out = in_fold(docs["doc_id"], 4, 2)
    docs.assign(lang=docs["lang"].mask(is_held_out, "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )
    predictions = docs.merge(
        reports.predicted_languages(spark, str(tmp_path)).toPandas()
    )
    assert predictions["held_out"].equals(is_held_out) and "xx" not in set(
        predictions["lang_pred"]
    )
    assert (predictions["lang_pred"] == predictions["lang"])[is_held_out].mean() >= 0.97


def test_round_trips_and_lengths_match_reference_tokenizer(
    spark, small_dir, texts, library_tokenizer
):
    token_ids = {i: library_tokenizer.encode(text).ids for i, text in texts.items()}
    actual = collect_by_doc_id(reports.token_round_trips(spark, small_dir))
    for i, text in texts.items():
        serialized_ids = ",".join(map(str, token_ids[i])).encode()
        assert tuple(actual[i]) == (
            i,
            len(token_ids[i]),
            sha256(serialized_ids),
            sha256(text.encode()),
        )
    histogram = reports.token_lengths(spark, small_dir)
    assert histogram.first().total_tokens == sum(map(len, token_ids.values()))


def test_license_mentions_reports_common_licenses_separately(spark, tmp_path):
    texts = [None, "CC BY-NC, or the MIT License; cc by.", "All rights reserved."]
    pd.DataFrame({"doc_id": range(3), "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    assert list(
        map(tuple, sorted(reports.license_mentions(spark, str(tmp_path)).collect()))
    ) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 9, 3, 0, 7, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (2, 3, 0, None, None, "", "all-rights-reserved", 1.0),
    ]
