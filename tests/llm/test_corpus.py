from starcast.llm.corpus import (
    digest,
    select_valid_texts,
    flag_duplicates,
    deduplicate_by_id,
)
from starcast.operators.frames import local_table
from tests.support import collect_sorted


def test_deduplicate_by_id_keeps_max_text_and_drops_null_ids(spark):
    rows = [
        (1, "a", 9),
        (1, "b", 1),
        (1, "b", 2),
        (1, None, 9),
        (2, None, 1),
        (None, "c", 1),
    ]
    docs = local_table(spark, rows, "doc_id int, text string, row int")
    assert collect_sorted(deduplicate_by_id(docs)) == [(1, "b", 2), (2, None, 1)]


def test_null_and_invalid_utf8_texts_become_valid_strings(spark):
    # The first text is synthetic and intentionally invalid UTF-8.
    docs = spark.sql("VALUES (1, string(X'61FF62')), (2, null) AS docs(doc_id, text)")
    assert collect_sorted(select_valid_texts(docs)) == [(1, "a�b"), (2, "")]


def test_flags_all_but_first_occurrence_on_skewed_data(spark, as_if_huge):
    df = spark.range(300).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id % 100)) AS value"
    )
    flagged = flag_duplicates(
        df.select("id", "value", digest("value")), ["id"]
    ).toPandas()
    flagged = flagged.sort_values("id")
    assert len(flagged) == 300 and flagged["is_copy"].equals(
        flagged["value"].duplicated()
    )
