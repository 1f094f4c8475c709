"""Benchmark contamination detection using approximate text matching."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, struct, xxhash64

from starcast.llm.corpus import select_valid_texts, sanitize_text
from starcast.llm.kernels.batches import Batches, slice_batches
from starcast.llm.kernels.edit_search import (
    PieceIndex,
    find_items,
    index_pieces,
    hash_normalized_words,
)
from starcast.llm.kernels.ragged import from_lists
from starcast.operators.frames import union_all
from starcast.operators.joins import lookup_distinct
from starcast.sources.scratch import releasing_spills, spill
from starcast.sources.sized import materialize, measure_size

# Approximate measured size of each broadcast shard of items. Each shard requires one corpus scan.
SHARD_BYTES = 32 * 2**20

# Larger than the default because the word regexes are recompiled for every slice.
_SLICE_BYTES = 2**20

_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, item_words bigint, distance bigint,"
    " start_word bigint, end_word bigint"
)


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2, min_words: int = 5
) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) in documents by word-level edit distance.

    Matching ignores case, punctuation and whitespace. An item of ``n`` words may have up to
    ``floor(error_rate * n)`` insertions, deletions or substitutions, and every such match is found.
    Null items and items under ``min_words`` words never match, as they are not evidence of
    contamination. Identical item rows are deduplicated, and a null ``item_id`` is preserved. Null
    and duplicate document ids are handled by ``deduplicate_by_id``. The search never shuffles the
    documents.

    Returns one row per matching document and item: ``doc_id``, ``item_id``, ``item_words``, and the
    ``distance``, ``start_word`` and exclusive ``end_word`` (zero-based) of the earliest best match.
    """
    return _find_matches(select_valid_texts(docs), items, error_rate, min_words)


@releasing_spills()
def flag_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2, min_words: int = 5
) -> DataFrame:
    """Aggregate ``find_benchmark_items`` matches per document, including clean documents.

    Returns ``doc_id``, ``contaminated``, ``n_items``, ``min_distance`` and ``closest_item`` (ties
    broken by smallest id). The last two are null for clean documents.
    """
    texts = select_valid_texts(docs)
    matches = _find_matches(texts, items, error_rate, min_words)
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.min("distance").alias("min_distance"),
        F.min(struct("distance", "item_id")).item_id.alias("closest_item"),
    )
    return lookup_distinct(
        texts.select("doc_id"), materialize(match_stats), ["doc_id"]
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "min_distance",
        "closest_item",
    )


def _find_matches(
    texts: DataFrame, items: DataFrame, error_rate: float, min_words: int
) -> DataFrame:
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_words at least 1"
        )
    rate = Fraction(error_rate).limit_denominator()
    distinct_items = measure_size(
        items.select(col("item_id").cast("bigint"), sanitize_text()).distinct()
    )
    n_shards = max(1, math.ceil(distinct_items.n_bytes / SHARD_BYTES))
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    shards = (
        distinct_items.frame.where(shard_id == i).toArrow() for i in range(n_shards)
    )
    return union_all(_search_shard(texts, shard, rate, min_words) for shard in shards)


def _search_shard(
    texts: DataFrame, shard: pa.Table, rate: Fraction, min_words: int
) -> DataFrame:
    item_batches = slice_batches(shard.to_batches(), n_bytes=_SLICE_BYTES)
    word_hashes = [
        hash_normalized_words(batch["text"]).to_lists() for batch in item_batches
    ]
    words = from_lists(
        pa.chunked_array(word_hashes, pa.list_(pa.uint64())).combine_chunks()
    )
    max_edits = words.lengths * rate.numerator // rate.denominator
    piece_index = index_pieces(
        words, np.where(words.lengths >= min_words, max_edits, -1)
    )
    index_bc = texts.sparkSession.sparkContext.broadcast(
        (shard["item_id"].combine_chunks(), *piece_index)
    )

    def search_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        item_ids = index_bc.value[0]
        index = PieceIndex(*index_bc.value[1:])
        item_lengths = index.items.lengths
        for batch in slice_batches(batches, n_bytes=_SLICE_BYTES):
            if matches := list(find_items(index, hash_normalized_words(batch["text"]))):
                row_indices, item_indices, distances, starts, ends = np.array(matches).T
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_indices),
                        "item_id": item_ids.take(item_indices),
                        "item_words": item_lengths[item_indices],
                        "distance": distances,
                        "start_word": starts,
                        "end_word": ends,
                    }
                )

    shard_matches = spill(texts.mapInArrow(search_batches, _MATCH_SCHEMA))
    index_bc.unpersist()
    return shard_matches
