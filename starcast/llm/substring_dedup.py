"""Exact substring deduplication of a corpus using sharded suffix arrays.

A large corpus doesn't fit in one suffix array, and sharding by document would miss duplicates
across shards, so the corpus is sharded by content. Texts are split into passages such that
identical windows fall in passages with the same *anchor*, which serves as the partition key.
Passages with a unique anchor can't contain a duplicate and are never shuffled. Anchors only control
partitioning and never determine what is removed. Exact duplicates of a text or of a frequent
passage are handled up front to avoid skewing a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    sort_array,
)

from starcast.llm.corpus import digest, doc_id, flag_duplicates, deduplicate_by_id
from starcast.llm.kernels.batches import Batches, slice_batches_by_key, slice_batches
from starcast.llm.kernels.passages import split_passages
from starcast.llm.kernels.ragged import (
    Ragged,
    from_lists,
    ranges,
    run_bounds,
    run_starts,
    utf8_bytes,
)
from starcast.llm.kernels.suffix_array import find_duplicate_windows
from starcast.operators.frames import union_all
from starcast.operators.joins import lookup, lookup_distinct
from starcast.sources.scratch import releasing_spills, spill
from starcast.sources.sized import materialize

# Anchors with more passages than this are hot keys and are split before building suffix arrays.
# The threshold must exceed the number of possible passage lengths.
CROWD = 2000

# Bytes of text per batch for pre-shuffle deduplication, and per suffix array.
_BATCH_BYTES = 2**23
_SHARD_BYTES = 2**17

_SPAN_COLUMNS = ("doc_id", "start", "start + n_bytes AS end")


@releasing_spills()
def dedup_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that has an earlier occurrence.

    Texts are compared as UTF-8 bytes, with null treated as empty. Occurrences are ordered by
    document id, then start offset. They may overlap but never cross documents, and all are matched
    against the original input. Texts shorter than ``min_bytes`` are left intact, even if they are
    duplicates. Null and duplicate ids are handled by ``deduplicate_by_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges, as
    ``start`` and exclusive ``end``) and ``kept``, which is binary because a removal may split a
    multi-byte character.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    content = coalesce(col("text").cast("binary"), lit(b"")).alias("bytes")
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(doc_id(), content)
    full_texts = texts.withColumn("start", lit(0).cast("bigint"))
    digests = full_texts.select(
        "doc_id", "start", length("bytes").alias("n_bytes"), digest("bytes")
    )
    eligible = spill(digests.where(col("n_bytes") >= min_bytes))
    duplicates = materialize(
        flag_duplicates(eligible, ["doc_id"]).where("is_copy").drop("digest")
    )
    originals = lookup_distinct(
        full_texts, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    candidate_starts = materialize(_find_recurring_passages(originals, min_bytes))
    candidates = lookup_distinct(full_texts, candidate_starts, ["doc_id"], "inner")
    shards, duplicate_spans = _reduce_anchor_skew(
        spill(_split_into_passages(candidates, min_bytes, level=1)), min_bytes
    )
    spans = [
        duplicates.frame.selectExpr(*_SPAN_COLUMNS),
        *duplicate_spans,
        _find_repeats(shards, min_bytes),
    ]
    return _remove_spans(texts, union_all(spans))


def _anchor_bytes(min_bytes: int, level: int) -> int:
    """Return the anchor length: a third of a window at level 1, the full window from level 3."""
    return max(1, min_bytes * min(level, 3) // 3)


def _find_recurring_passages(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's start offsets of passages with a non-unique anchor, as ``wanted``.

    An anchor that appears twice in a batch is already known to recur. Only its first passage in
    the batch needs to be compared across batches; ``copy_no`` acts as a salt to spread the rest.
    """

    def extract_anchors(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        split = split_passages(
            utf8_bytes(rows["bytes"]), min_bytes, _anchor_bytes(min_bytes, level=1)
        )
        return (
            split.anchors,
            split.recurs,
            rows["doc_id"].to_numpy()[split.owners],
            split.starts,
        )

    def list_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes", _BATCH_BYTES):
            parts = map(extract_anchors, slice_batches([batch], "bytes"))
            anchors, recurs, doc_ids, starts = map(np.concatenate, zip(*parts))
            order = anchors.argsort()
            n_copies = np.diff(run_bounds(anchors[order]))
            yield pa.record_batch(
                {
                    "anchor": anchors[order],
                    "copy_no": ranges(0, n_copies).values,
                    "recurs": recurs[order] | np.repeat(n_copies > 1, n_copies),
                    "doc_id": doc_ids[order],
                    "start": starts[order].astype(np.int32),
                }
            )

    schema = "anchor bigint, copy_no bigint, recurs boolean, doc_id bigint, start int"
    recurs_across_batches = count("*").over(Window.partitionBy("anchor", "copy_no")) > 1
    # Sort for determinism, so a retried task builds the same batches and emits the same rows.
    anchors = texts.sortWithinPartitions("doc_id").mapInArrow(list_anchors, schema)
    recurring = anchors.withColumn("met", recurs_across_batches).where("recurs OR met")
    return recurring.groupBy("doc_id").agg(collect_list("start").alias("wanted"))


def _split_into_passages(texts: DataFrame, min_bytes: int, level: int) -> DataFrame:
    """Split texts or existing passages into passages, filtered by the ``wanted`` column if present.

    A passage identical to an earlier one in its batch is a full duplicate and gets null ``bytes``.
    """

    def split_slice(rows: pa.RecordBatch) -> pa.RecordBatch:
        data = utf8_bytes(rows["bytes"])
        split = split_passages(data, min_bytes, _anchor_bytes(min_bytes, level))
        offsets = data.bounds[split.owners] + split.starts
        selected = slice(None)
        if "wanted" in rows.schema.names:
            requested = from_lists(rows["wanted"])
            selected = np.searchsorted(
                offsets, data.bounds[requested.owners()] + requested.values
            )
        row_idx = split.owners[selected]
        byte_idx = ranges(offsets[selected], split.lengths[selected])
        return pa.record_batch(
            {
                "anchor": split.anchors[selected],
                "doc_id": rows["doc_id"].take(row_idx),
                "start": rows["start"].to_numpy()[row_idx] + split.starts[selected],
                "n_bytes": byte_idx.lengths,
                "bytes": Ragged(
                    data.values[byte_idx.values], byte_idx.bounds
                ).to_binary(),
            }
        )

    def split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes", _BATCH_BYTES):
            parts = pa.concat_batches(map(split_slice, slice_batches([batch], "bytes")))
            passages = parts.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            codes = passages["bytes"].dictionary_encode().indices.to_numpy()
            is_first = run_starts(np.maximum.accumulate(codes))
            content = pc.if_else(is_first, passages["bytes"], None)
            yield passages.drop_columns("bytes").append_column("bytes", content)

    schema = "anchor bigint, doc_id bigint, start bigint, n_bytes bigint, bytes binary"
    return texts.mapInArrow(split_batches, schema)


def _reduce_anchor_skew(
    passages: DataFrame, min_bytes: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split hot anchors until none remain. Return the passages and any duplicate spans found.

    Within a hot anchor, a passage identical to an earlier one is a full duplicate. The distinct
    passages are split again with longer anchors. Eventually an anchor covers a full window, so its
    passages can differ only in length.
    """
    non_hot, duplicate_spans, level = [], [], 1
    while True:
        duplicate_spans.append(
            passages.where("bytes IS NULL").selectExpr(*_SPAN_COLUMNS)
        )
        passages = passages.where("bytes IS NOT NULL")
        anchor_counts = passages.groupBy("anchor").count()
        hot_anchors = materialize(
            anchor_counts.where(col("count") > CROWD).select("anchor")
        )
        if not hot_anchors.n_rows:
            return union_all([*non_hot, passages]).drop("n_bytes"), duplicate_spans
        non_hot.append(lookup(passages, hot_anchors, ["anchor"], "left_anti"))
        hot = lookup(passages, hot_anchors, ["anchor"], "left_semi").select(
            "*", digest("bytes")
        )
        flagged = flag_duplicates(spill(hot), ["doc_id", "start"])
        duplicate_spans.append(flagged.where("is_copy").selectExpr(*_SPAN_COLUMNS))
        level += 1
        distinct = flagged.where("NOT is_copy").select("doc_id", "start", "bytes")
        passages = spill(_split_into_passages(distinct, min_bytes, level))


def _find_repeats(passages: DataFrame, min_bytes: int) -> DataFrame:
    def search_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard in slice_batches_by_key(batches, "anchor", "bytes", _SHARD_BYTES):
            positions = shard["doc_id"].to_numpy(), shard["start"].to_numpy()
            spans = find_duplicate_windows(
                utf8_bytes(shard["bytes"]), *positions, min_bytes
            )
            yield pa.record_batch(list(spans), ["doc_id", "start", "end"])

    shards = passages.repartition("anchor").sortWithinPartitions("anchor")
    return shards.mapInArrow(search_shards, "doc_id bigint, start bigint, end bigint")


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each document's spans and remove them from its text."""

    def remove_bytes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches, "bytes"):
            data = utf8_bytes(rows["bytes"])
            starts, ends = _merge_spans(
                from_lists(rows["start"]), from_lists(rows["end"])
            )
            lengths = (ends.values - starts.values).astype(np.int64)
            keep_mask = np.ones(len(data.values), bool)
            keep_mask[
                ranges(data.bounds[starts.owners()] + starts.values, lengths).values
            ] = False
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": data.lengths,
                    "n_removed": starts.reduce(np.add, lengths),
                    "start": starts.to_lists(),
                    "end": ends.to_lists(),
                    "kept": data.keep(keep_mask).to_binary(),
                }
            )

    bounds = [
        sort_array(collect_list(col(c).cast("int"))).alias(c) for c in ("start", "end")
    ]
    joined = lookup_distinct(
        texts, materialize(spans.groupBy("doc_id").agg(*bounds)), ["doc_id"]
    )
    deduplicated = joined.mapInArrow(
        remove_bytes,
        "doc_id bigint, n_bytes bigint, n_removed bigint, start array<int>, end array<int>,"
        " kept binary",
    )
    merged_spans = arrays_zip("start", "end").alias("spans")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", merged_spans, "kept")


def _merge_spans(starts: Ragged, ends: Ragged) -> tuple[Ragged, Ragged]:
    """Merge overlapping or adjacent spans. Each row's starts and ends must be sorted ascending."""
    row_idx = starts.owners()
    is_new_span = np.ones(len(row_idx), bool)
    is_new_span[1:] = (row_idx[1:] != row_idx[:-1]) | (
        starts.values[1:] > ends.values[:-1]
    )
    return starts.keep(is_new_span), ends.keep(np.roll(is_new_span, -1))
