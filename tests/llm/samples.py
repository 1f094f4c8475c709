"""Small synthetic corpora for the tests."""

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from starcast.llm.corpus import SCHEMAS
from starcast.operators.frames import local_table

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ("ka", "ki", "ru", "to", "mi", "sa", "ne", "yo"),
    "ol": ("ol", "är", "ein", "sch", "über", "ung", "tz", "pf"),
    "zh": ("жи", "ло", "ва", "ст", "ко", "ну", "ре", "да"),
}

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row r lines start end starts ends spans digest first n count is_copy entry_doc_id score"
    " lang_pred label component_id n_shingles family bytes kept words matches token_ids n_tokens"
).split()


def generate_text(
    rng: random.Random, n_words: int, language: str = "ka", per_line: int = 9
) -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    separators = (
        " " if (position + 1) % per_line else "\n" for position in range(n_words)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        position, (n_old, n_new) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + n_old] = [generate_text(rng, 1)] * n_new
    return " ".join(words)


def make_edge_case_texts() -> dict[int, str | None]:
    """Build null, empty, short, repetitive and very long texts, with duplicates and extreme ids."""
    rng = random.Random(1)
    typical = generate_text(rng, 120)
    very_long = generate_text(rng, 40_000, "ol")
    texts = [
        *[
            None,
            None,
            "",
            "",
            " \t\n\x0b\r ",
            "\n\n\n\n",
            "one",
            "One",
            "one two",
            "12 34 !?",
        ],
        *[
            typical,
            typical,
            typical.upper(),
            apply_random_edits(rng, typical, 1),
            generate_text(rng, 80, "zh"),
        ],
        *[
            "a" * 3000,
            "ab " * 900,
            "same line\n" * 8,
            "nul\0 É é 😀 漢字 no\xa0break " * 9,
        ],
        *[very_long, very_long[5000:6000]],
    ]
    return dict(zip([2**63 - 1, -(2**63), *range(-3, len(texts))], texts))


def make_documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return local_table(spark, texts.items(), "doc_id bigint, text string")


def make_dirty_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build documents with conflicting column names, every fifth row duplicated and one null id."""
    rows = [*texts.items(), *list(texts.items())[::5], (None, "a row without an id")]
    docs = local_table(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dictionary keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
