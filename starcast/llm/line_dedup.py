"""Corpus-wide deduplication of consecutive lines, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from starcast.llm.corpus import (
    digest,
    flag_duplicates,
    deduplicate_by_id,
    pack_row_struct,
)
from starcast.operators.joins import lookup_distinct
from starcast.sources.scratch import releasing_spills, spill
from starcast.sources.sized import materialize


def dedup_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line that belongs to a duplicate sequence of ``window`` consecutive lines.

    Lines are split on line feeds and compared exactly. Windows overlap and are evaluated on the
    original text. A window is a duplicate if an identical one occurs in a document with a smaller
    id, or earlier in the same document. Whitespace-only windows are ignored, and text with fewer
    than ``window`` lines is unchanged. Null text has no lines and stays null. Null and duplicate
    ids are handled by ``deduplicate_by_id``.

    Returns ``doc_id``, the remaining ``text``, the original ``n_lines``, ``n_removed`` and
    ``spans``, the removed line ranges with zero-based ``start`` and exclusive ``end``.
    """
    return _dedup(docs, window).drop("row")


def strip_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Apply ``dedup_lines`` to ``text`` and keep all other columns.

    Drops documents that become empty or whitespace-only as a result.
    """
    retained_docs = _dedup(docs, window).where(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    return retained_docs.select(
        col("row").withField("text", col("text")).alias("r")
    ).select("r.*")


@releasing_spills()
def _dedup(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one line")
    packed_docs = pack_row_struct(deduplicate_by_id(docs))
    duplicates = flag_duplicates(
        spill(_hash_line_windows(packed_docs, window)), ["doc_id", "start"]
    ).where("is_copy")
    with_spans = lookup_distinct(
        packed_docs, materialize(_merge_windows(duplicates, window)), ["doc_id"]
    )
    empty_array = array().cast("array<int>")
    with_lines = with_spans.select(
        "doc_id",
        "row",
        _split_lines(),
        coalesce("starts", empty_array).alias("start"),
        coalesce("ends", empty_array).alias("end"),
    )
    retained_segments = zip_with(
        array_prepend("end", 0),
        array_append("start", array_size("lines")),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    spans = arrays_zip("start", "end")
    n_removed = aggregate(spans, lit(0), lambda acc, span: acc + span.end - span.start)
    return with_lines.select(
        "doc_id",
        array_join(flatten(retained_segments), "\n").alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("bigint").alias("n_lines"),
        n_removed.cast("bigint").alias("n_removed"),
        spans.alias("spans"),
        "row",
    )


def _split_lines() -> Column:
    return split("row.text", "\n").alias("lines")


def _hash_line_windows(packed_docs: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``digest`` for every non-blank window."""

    def hash_window(_: Column, start: Column) -> Column:
        content = array_join(F.slice("lines", start + 1, window), "\n")
        is_complete = start + window <= array_size("lines")
        return when(is_complete & content.rlike(r"\S"), digest(content))

    digests = posexplode(transform("lines", hash_window)).alias("start", "digest")
    return (
        packed_docs.select("doc_id", _split_lines())
        .select("doc_id", digests)
        .where("digest IS NOT NULL")
    )


def _merge_windows(duplicates: DataFrame, window: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into ``starts`` and ``ends`` arrays."""

    def has_gap(start: Column, neighbour_idx: Column) -> Column:
        return coalesce(F.abs(get("later", neighbour_idx) - start) > window, lit(True))

    span_starts = F.filter("later", lambda start, i: has_gap(start, i - 1))
    last_window_starts = F.filter("later", lambda start, i: has_gap(start, i + 1))
    span_ends = transform(last_window_starts, lambda start: start + window)
    starts_by_doc = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list("start")).alias("later")
    )
    return starts_by_doc.select(
        "doc_id", span_starts.alias("starts"), span_ends.alias("ends")
    )
