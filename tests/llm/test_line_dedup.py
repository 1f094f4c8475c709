import random

from starcast.llm.line_dedup import dedup_lines, strip_repeated_lines
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    make_dirty_documents,
)
from tests.support import recorded_plans


def make_boilerplate_texts() -> dict[int, str]:
    rng = random.Random(4)
    lines = ["menu", "Menu", "menu ", "", " ", "é", "a\r"]
    return {
        i: "\n".join(rng.choices(lines, k=rng.randint(1, 14))) for i in range(100, 160)
    }


def assert_dedup_matches_brute_force(docs, texts, window_size):
    lines = {
        i: () if text is None else tuple(text.split("\n")) for i, text in texts.items()
    }
    expected_spans = brute_force.find_duplicate_spans(
        lines, window_size, lambda window: "".join(window).strip()
    )
    actual = collect_by_doc_id(dedup_lines(docs, window_size))
    assert actual.keys() == texts.keys()
    for i, row in actual.items():
        expected_lines = brute_force.remove_spans(lines[i], expected_spans[i])
        assert row.text == (None if texts[i] is None else "\n".join(expected_lines))
        assert (row.n_lines, row.n_lines - row.n_removed) == (
            len(lines[i]),
            len(expected_lines),
        )
        assert list(map(tuple, row.spans)) == expected_spans[i]


def test_removes_duplicate_windows_without_python_udfs(spark):
    texts = make_edge_case_texts() | make_boilerplate_texts()
    with recorded_plans() as plans:
        assert_dedup_matches_brute_force(make_dirty_documents(spark, texts), texts, 3)
    assert plans and not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_deduplicates_window_shared_by_all_documents(spark, as_if_huge):
    texts = {i: f"head\nline\n{text}" for i, text in make_boilerplate_texts().items()}
    assert_dedup_matches_brute_force(make_documents(spark, texts), texts, 2)


def test_stripping_preserves_other_columns_and_drops_emptied_documents(spark):
    texts = {
        1: "a\nb\nc",
        2: "a\nb\nc\n",
        3: "x\na\nb\nc\ny",
        4: "a\nb",
        5: None,
        6: "",
    }
    docs = make_dirty_documents(spark, texts)
    stripped_df = strip_repeated_lines(docs)
    assert stripped_df.columns == docs.columns
    actual = {
        i: (row.text, row.lines) for i, row in collect_by_doc_id(stripped_df).items()
    }
    expected = {1: "a\nb\nc", 3: "x\ny", 4: "a\nb", 5: None, 6: ""}
    assert actual == {i: (text, "extra") for i, text in expected.items()}


def test_empty_input_returns_no_rows(no_documents):
    assert dedup_lines(no_documents).collect() == []
