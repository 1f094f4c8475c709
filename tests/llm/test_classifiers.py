import math
import random
from collections import Counter

import numpy as np
import pytest

from starcast.llm import quality
from starcast.llm.language import UNKNOWN_ODDS, train_language_model
from starcast.llm.quality import QualitySettings, labelled_examples, train_quality_model
from starcast.operators.frames import local_table
from starcast.sources.sized import BROADCAST_BYTES_KEY
from tests.llm.samples import (
    SYLLABLES,
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    generate_text,
    make_dirty_documents,
)
from tests.support import settings, collect_sorted

FAST_SETTINGS = QualitySettings(min_steps=3000)


def test_language_scores_match_naive_bayes_posteriors(spark):
    train_rows = [
        ("abab", "x"),
        ("abab", "x"),
        ("Ba c", "x"),
        ("cécb", "y"),
        (None, "y"),
        ("a", None),
    ]
    model = train_language_model(
        local_table(spark, train_rows, "text string, lang string"), (1, 2)
    )

    def extract_ngrams(text):
        return [
            text.lower()[i : i + n] for n in (1, 2) for i in range(len(text) - n + 1)
        ]

    counts = {
        "x": Counter(extract_ngrams("abab") * 2 + extract_ngrams("Ba c")),
        "y": Counter(extract_ngrams("cécb")),
    }
    priors = {"x": 3 / 5, "y": 2 / 5}
    texts = {1: "ab", 2: "CÉ", 3: "bc", 4: "zzz"}

    def likelihood(ngram, lang):
        lang_counts = counts[lang if ngram in counts["x"] | counts["y"] else "x"]
        return (lang_counts[ngram] + 0.1) / (lang_counts.total() + 0.1 * 2**16)

    for i, row in collect_by_doc_id(
        model.predict(make_documents(spark, texts))
    ).items():
        ngrams = extract_ngrams(texts[i])
        joint = {
            lang: priors[lang] * math.prod(likelihood(g, lang) for g in ngrams)
            for lang in priors
        }
        total = sum(joint.values()) + UNKNOWN_ODDS * 2.0 ** (-16 * len(ngrams))
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(max(joint.values()) / total, abs=1e-5)


def test_unseen_language_gets_low_confidence(spark):
    rng = random.Random(18)
    train_rows = [
        (generate_text(rng, 500, language), language) for language in ("ka", "ol")
    ]
    model = train_language_model(
        local_table(spark, train_rows, "text string, lang string")
    )
    predictions = collect_by_doc_id(
        model.predict(
            make_documents(
                spark, {1: generate_text(rng, 20), 2: generate_text(rng, 20, "zh")}
            )
        )
    )
    assert (
        predictions[1].score > 0.99
        and predictions[2].score < 0.01
        and predictions[2].lang_pred != "und"
    )


def test_predicts_language_of_unseen_texts_and_und_for_texts_without_letters(
    spark, no_documents
):
    rng = random.Random(8)
    train_rows = [
        (generate_text(rng, 30, language), language) for language in [*SYLLABLES] * 5
    ]
    model = train_language_model(
        local_table(spark, train_rows, "text string, lang string")
    )
    languages = dict(enumerate([*SYLLABLES] * 10, start=100))
    texts = make_edge_case_texts() | {
        i: generate_text(rng, 3, language) for i, language in languages.items()
    }
    docs = make_dirty_documents(spark, texts)
    rows = model.predict(docs).collect()

    assert len(rows) == docs.count() and model.predict(no_documents).collect() == []
    assert {
        row.doc_id: row.lang_pred for row in rows if row.doc_id in languages
    } == languages
    non_alpha_ids = {
        i for i, text in texts.items() if not any(map(str.isalpha, text or ""))
    }
    assert {
        row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)
    } == non_alpha_ids


def test_language_ties_break_by_name_and_untrained_model_predicts_und(
    spark, no_documents
):
    tied_df = local_table(
        spark, [("same", "b"), ("same", "a")], "text string, lang string"
    )
    docs = make_documents(spark, {1: "same"})
    tied_score = pytest.approx(0.5)
    assert tuple(train_language_model(tied_df).predict(docs).first()) == (
        1,
        "a",
        tied_score,
    )
    assert tuple(train_language_model(no_documents).predict(docs).first()) == (
        1,
        "und",
        0,
    )
    with settings(spark, {BROADCAST_BYTES_KEY: "300000"}), pytest.raises(
        ValueError, match="only 1"
    ):
        train_language_model(tied_df)


def generate_examples(rng, count):
    """Yield synthetic prose (label 1) and two kinds of low-quality text (label 0)."""
    for _ in range(count):
        yield generate_text(rng, 40), 1
        yield rng.choice(
            [
                generate_text(rng, 40).replace(" ", "$$$ "),
                f"{generate_text(rng, 1)} " * 40,
            ]
        ), 0


def make_labelled_df(spark, rows):
    return local_table(spark, rows, "text string, label int")


def test_quality_model_generalizes_and_is_independent_of_example_order(
    spark, no_documents
):
    rng = random.Random(9)
    train_rows = [
        *generate_examples(rng, 30),
        (None, 0),
        ("unlabelled", None),
        ("mislabelled", 7),
    ]
    model = train_quality_model(make_labelled_df(spark, train_rows), FAST_SETTINGS)
    retrained_model = train_quality_model(
        make_labelled_df(spark, train_rows[::-1] * 2), FAST_SETTINGS
    )
    assert np.array_equal(model.embeddings, retrained_model.embeddings)

    held_out = dict(enumerate(generate_examples(rng, 30), start=100))
    docs = make_dirty_documents(
        spark, make_edge_case_texts() | {i: text for i, (text, _) in held_out.items()}
    )
    rows = model.score(docs).collect()
    assert len(rows) == docs.count() and model.score(no_documents).collect() == []
    assert all(0 <= row.score <= 1 for row in rows)
    assert all(
        round(row.score) == held_out[row.doc_id][1]
        for row in rows
        if row.doc_id in held_out
    )


def test_training_sample_respects_row_and_byte_limits(spark):
    examples_df = make_labelled_df(
        spark, [*generate_examples(random.Random(10), 50), ("x" * 9000, 1)]
    )
    assert len(quality._draw_sample(examples_df, QualitySettings(max_examples=7))) == 7
    texts = quality._draw_sample(examples_df, QualitySettings(max_example_bytes=5000))[
        "text"
    ].to_pylist()
    assert 4000 < len("".join(texts)) <= 5000


def test_examples_are_sampled_from_documents_with_valid_labels(spark):
    docs = make_dirty_documents(
        spark, {0: "unlabelled", 1: "disputed", 2: None, 3: "good", 4: "odd label"}
    )
    label_rows = [(1, 1), (1, 0), (2, 0), (3, 1), (3, None), (4, 7), (None, 1)]
    labels = local_table(spark, label_rows, "doc_id int, label int")
    assert collect_sorted(labelled_examples(docs, labels)) == [
        ("disputed", 0),
        ("good", 1),
        (None, 0),
    ]
    assert labelled_examples(docs, labels, QualitySettings(max_examples=2)).count() == 2


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_quality_model(make_labelled_df(spark, []))
    assert collect_sorted(model.score(make_documents(spark, {1: None, 2: "a"}))) == [
        (1, 0.5),
        (2, 0.5),
    ]
