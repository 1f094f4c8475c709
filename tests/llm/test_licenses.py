import random
import re

from starcast.llm.license_templates import NOTICE_TEMPLATES, TEMPLATES, Template
from starcast.llm.licenses import scan_licenses
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    make_dirty_documents,
)
from tests.support import recorded_plans


def words_of(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_finds_license_names_at_any_position_without_python_udfs(spark):
    rng = random.Random(15)
    fragments = "CC|by|cc-BY|nc|MIT|license|licenseé|Apache|GNU General|public|ＭIT|mİt|mıt|2".split(
        "|"
    )
    random_texts = (
        rng.choice(" _\n-").join(rng.choices(fragments, k=25)) for _ in range(150)
    )
    texts = make_edge_case_texts() | dict(
        enumerate([*random_texts, *(t.text for t in TEMPLATES)], start=100)
    )
    with recorded_plans() as plans:
        actual = collect_by_doc_id(scan_licenses(make_dirty_documents(spark, texts)))

    assert plans and not any("Python" in plan or "Arrow" in plan for plan in plans)
    assert actual.keys() == texts.keys()
    patterns = [words_of(template.text) for template in TEMPLATES]
    for i, words in zip(texts, map(words_of, texts.values())):
        expected = [
            (
                start,
                start + len(pattern),
                template_id,
                TEMPLATES[template_id].label,
                1.0,
            )
            for start in range(len(words))
            for template_id, pattern in enumerate(patterns)
            if words[start : start + len(pattern)] == pattern
        ]
        assert actual[i].n_words == len(words)
        assert list(map(tuple, actual[i].matches)) == sorted(expected)


def test_matches_edited_notice_once_and_ignores_truncated_or_shuffled_notices(spark):
    # The modified notices are synthetic test data.
    notice = NOTICE_TEMPLATES[0].text
    edited = notice.replace("any person", "any natural or legal person").replace(
        " associated", ""
    )
    shuffled = " ".join(random.Random(16).sample(notice.split(), len(notice.split())))
    texts = {1: f"Terms: {edited}. Again: {notice}", 2: notice[:70], 3: shuffled}
    actual = collect_by_doc_id(scan_licenses(make_documents(spark, texts)))
    first, second = actual[1].matches
    assert (first.label, first.start_word, first.end_word) == (
        "mit",
        1,
        1 + len(words_of(edited)),
    )
    assert 0.7 < first.score < second.score == 1
    assert actual[2].matches == actual[3].matches == []


def test_custom_templates_support_single_words_and_overlapping_matches(spark):
    templates = [
        Template("one", "Unlicense"),
        Template("two", "la la"),
        Template("none", "--"),
    ]
    (row,) = scan_licenses(
        make_documents(spark, {1: "la la la unlicense"}), templates
    ).collect()
    assert [(m.label, m.start_word) for m in row.matches] == [
        ("two", 0),
        ("two", 1),
        ("one", 3),
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert scan_licenses(no_documents).collect() == []
