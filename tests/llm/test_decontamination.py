import random

from starcast.llm import decontamination
from starcast.llm.corpus import SCHEMAS
from starcast.llm.decontamination import find_benchmark_items, flag_contaminated
from starcast.operators.frames import local_table
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    generate_text,
    apply_random_edits,
    make_dirty_documents,
)
from tests.support import collect_sorted

# Synthetic benchmark questions.
QUESTION = "Which river, if any, runs through the old town of Émmerlé?"
UNSEGMENTED_QUESTION = "这条河流经哪座古老的城市"


def make_benchmark_df(spark, items):
    return local_table(spark, items, SCHEMAS["benchmark"])


def test_sharded_search_matches_brute_force_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 600)
    rng = random.Random(7)
    items = [
        generate_text(rng, n_words, per_line=999) for n_words in (5, 9, 10, 24, 70)
    ]
    leaks = (
        apply_random_edits(rng, item, rng.randint(0, len(item) // 22))
        for item in items * 12
    )
    texts = {
        i: f"{generate_text(rng, i % 7)} {leak} {generate_text(rng, i % 3)}"
        for i, leak in enumerate(leaks)
    }
    expected = [
        (i, item_id, *best_match)
        for i, text in texts.items()
        for item_id, words in enumerate(map(str.split, items))
        if (best_match := brute_force.closest_end(words, text.split()))[0]
        <= len(words) // 5
    ]
    matches_df = find_benchmark_items(
        make_documents(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    assert (
        collect_sorted(matches_df.select("doc_id", "item_id", "distance", "end_word"))
        == expected
    )
    assert 20 < len(expected) < len(texts)


def test_search_ignores_case_and_punctuation_and_returns_spans(spark):
    texts = {
        1: "Quiz time: “WHICH river (if any)\nruns through the old town of émmerlé” – guess!",
        2: f"问：{UNSEGMENTED_QUESTION.replace('古老', '古')}？",
    }
    benchmark_df = make_benchmark_df(
        spark, [(7, QUESTION), (None, UNSEGMENTED_QUESTION)]
    )
    matches_df = find_benchmark_items(make_documents(spark, texts), benchmark_df)
    assert collect_sorted(matches_df) == [(1, 7, 11, 0, 2, 13), (2, None, 12, 1, 1, 12)]


def test_checks_every_document_and_ignores_null_empty_and_short_items(spark):
    texts = make_edge_case_texts()
    texts[500] = f"{max(filter(None, texts.values()), key=len)} {QUESTION}"
    items = [
        (9, QUESTION),
        (9, QUESTION),
        (8, QUESTION),
        (1, None),
        (2, ""),
        (3, "one two"),
    ]
    actual = collect_by_doc_id(
        flag_contaminated(
            make_dirty_documents(spark, texts), make_benchmark_df(spark, items)
        )
    )
    assert tuple(actual.pop(500)) == (500, True, 2, 0, 8)
    assert [tuple(actual[i][1:]) for i in make_edge_case_texts()] == [
        (False, 0, None, None)
    ] * len(actual)


def test_handles_empty_documents_or_benchmark_table(spark, no_documents):
    assert (
        flag_contaminated(
            no_documents, make_benchmark_df(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    assert find_benchmark_items(
        make_documents(spark, {1: QUESTION}), make_benchmark_df(spark, [])
    ).isEmpty()
