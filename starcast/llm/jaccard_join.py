"""Exact Jaccard similarity self-join on word shingles, using set-relation skipping.

1. Deduplicate documents with identical shingle sets, keeping a count of the copies.
2. Prune sets that have too many shingles unique to one document to match any other set.
3. Assign the remaining sets to bounded-size groups (the ``family`` column), in which sets that are
   likely to be similar are delta-encoded against a pivot set.
4. Build an inverted index on the set prefixes, with shingles in ascending frequency order. Scan
   the posting lists block by block with a positional filter to find candidate group pairs.
5. Within each group and candidate pair, compute member overlaps incrementally from pivot overlaps.

Group assignment affects performance only, never the result. Each task counts its links and reduces
them to a spanning forest, so the pairs in a large near-duplicate cluster are never materialized as
rows. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starcast.llm.components import connected_components
from starcast.llm.corpus import select_valid_texts
from starcast.llm.kernels.batches import (
    Batches,
    slice_batches_by_key,
    slice_batches,
    rebatch_by_key,
)
from starcast.llm.kernels.hashing import mix, shingle_sets
from starcast.llm.kernels.ragged import Ragged, from_lists, ranges, run_bounds
from starcast.llm.kernels.set_relations import (
    SetGroup,
    min_overlap,
    summarize_links,
    build_set_group,
    prefix_entries,
    scan_posting_lists,
)
from starcast.operators.joins import lookup, lookup_distinct, skew_aware_lookup
from starcast.sources.scratch import releasing_spills, spill
from starcast.sources.sized import SizedTable, materialize

# Limits on what a task processes at once. Larger groups and posting lists are split, and all of
# their parts are compared.
FAMILY_SETS = 512
FAMILY_SHINGLES = 2**19
LIST_ENTRIES = 1024

# Each set is assigned to its most frequent LSH band. A band is a hash of several MinHash values.
_N_BANDS = 6
_BAND_WIDTH = 3

# Step 2 extends the minimum prefix length by this fraction of the set size.
_PREFIX_MARGIN = Fraction(1, 10)

_SET_KEY = ["n_shingles", "sum_a", "sum_b"]
_FAMILY_SCHEMA = ", ".join(f"{name}: array<bigint>" for name in SetGroup._fields)


def jaccard_join(
    docs: DataFrame, threshold: float = 0.8, n_words: int = 5
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``n_words``
    words forms a single shingle. A text that is null or has no words has an empty set and no links.
    Null and duplicate ids are handled by ``deduplicate_by_id``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component, including its own) and ``n_links`` (its number of direct links).
    """
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and n_words at least 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator()
    texts = select_valid_texts(docs)
    sketches = spill(_compute_sketches(texts, n_words))
    sets = materialize(
        _distinct_sets(sketches, _find_isolated_docs(texts, n_words, exact_threshold))
    )
    with releasing_spills():
        groups = spill(_collect_set_groups(texts, _assign_set_groups(sets), n_words))
        links = spill(
            _link_similar_sets(
                groups,
                _find_candidate_group_pairs(
                    _index(groups, exact_threshold), exact_threshold
                ),
                exact_threshold,
            )
        )
        set_components = _assign_components(sets, links)
    return lookup(sketches.drop("bands"), set_components, _SET_KEY).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _compute_sketches(texts: DataFrame, n_words: int) -> DataFrame:
    """Compute the size, two identifying checksums and LSH bands of each document's shingle set."""
    multipliers = mix(np.arange(1, _N_BANDS * _BAND_WIDTH + 1, dtype=np.uint64)) | 1

    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], n_words)
            tokens = sets.values.view(np.uint64)
            minhashes = np.stack(
                [sets.reduce(np.minimum, tokens * m) for m in multipliers], axis=1
            )
            bands = mix(minhashes).reshape(-1, _BAND_WIDTH).sum(axis=1).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.lengths,
                    "sum_a": sets.reduce(np.add, sets.values),
                    "sum_b": sets.reduce(np.add, mix(tokens).view(np.int64)),
                    "bands": Ragged(
                        bands, np.arange(len(batch) + 1) * _N_BANDS
                    ).to_lists(),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, bands array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_isolated_docs(
    texts: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return the ``doc_id`` of documents that provably have no match, typically most of a corpus.

    If hash-ordered prefixes are extended by ``e`` tokens, two similar sets share at least ``e``
    prefix tokens. This bounds how many tokens can be unique to a matching document's prefix.
    """

    def extract_prefixes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], n_words)
            overlap = min_overlap(sets.lengths, threshold)
            margin = min_overlap(sets.lengths, _PREFIX_MARGIN)
            indices = ranges(
                sets.bounds[:-1], sets.lengths - np.maximum(overlap - margin, 0)
            )
            max_unique = indices.lengths - min_overlap(overlap, _PREFIX_MARGIN)
            tokens = Ragged(sets.values[indices.values], indices.bounds).to_lists()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_spare": max_unique, "tokens": tokens}
            )

    prefixes = texts.mapInArrow(
        extract_prefixes, "doc_id bigint, n_spare bigint, tokens array<bigint>"
    )
    doc_cols = ("doc_id", "n_spare")
    by_token = prefixes.select(*doc_cols, explode("tokens").alias("token")).groupBy(
        "token"
    )
    token_counts = by_token.agg(
        count("*").alias("n"), *(F.min(name).alias(name) for name in doc_cols)
    )
    unique_counts = token_counts.where("n = 1").groupBy(*doc_cols).count()
    return unique_counts.where("count > n_spare").select("doc_id")


def _distinct_sets(sketches: DataFrame, isolated_docs: DataFrame) -> DataFrame:
    """Deduplicate the sets that may have links, using the minimum ``doc_id`` as the ``set_id``."""
    candidates = lookup_distinct(
        sketches, materialize(isolated_docs), ["doc_id"], "left_anti"
    )
    return (
        candidates.where("n_shingles > 0")
        .groupBy(*_SET_KEY, "bands")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("n_copies"))
    )


def _assign_set_groups(sets: SizedTable) -> SizedTable:
    """Assign each set a group (``family``) by its most frequent band, salting oversized groups."""
    set_bands = sets.frame.select(
        "set_id", "n_copies", "n_shingles", explode("bands").alias("band")
    )
    band_counts = materialize(set_bands.groupBy("band").count().where("count > 1"))
    top_bands = materialize(
        lookup(set_bands, band_counts, ["band"])
        .groupBy("set_id", "n_copies", "n_shingles")
        .agg(F.max(struct("count", "band")).band.alias("band"))
    )
    load_factor = greatest(
        count("*") / FAMILY_SETS, F.sum("n_shingles") / FAMILY_SHINGLES
    )
    oversized_bands = (
        top_bands.frame.groupBy("band")
        .agg(ceil(load_factor).alias("n_parts"))
        .where("n_parts > 1")
    )
    group_id = xxhash64("band", _hash_partition_id("set_id")).alias("family")
    members = lookup(top_bands.frame, materialize(oversized_bands), ["band"])
    assignments = members.select(col("set_id").alias("doc_id"), "n_copies", group_id)
    return SizedTable(assignments, top_bands.n_rows, top_bands.n_bytes)


def _hash_partition_id(*columns: str) -> Column:
    """Hash the columns into one of ``n_parts`` partitions, treating a null ``n_parts`` as 1."""
    return pmod(xxhash64(*columns), coalesce("n_parts", lit(1)))


def _collect_set_groups(
    texts: DataFrame, assignments: SizedTable, n_words: int
) -> DataFrame:
    """Collect the ``sets`` of each group into one row. Shuffles texts, as the sets are larger."""

    def build_groups(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_key(batches, "family", "text"):
            sets = list(shingle_sets(batch["text"], n_words).rows())
            set_ids, n_copies = batch["doc_id"].to_numpy(), batch["n_copies"].to_numpy()
            bounds = run_bounds(batch["family"].to_numpy())
            group_slices = starmap(slice, pairwise(bounds))
            groups = [
                build_set_group(set_ids[rows], n_copies[rows], sets[rows])
                for rows in group_slices
            ]
            fields = [pa.array(field, pa.list_(pa.int64())) for field in zip(*groups)]
            structs = pa.StructArray.from_arrays(fields, SetGroup._fields)
            yield pa.record_batch(
                {"family": batch["family"].take(bounds[:-1]), "sets": structs}
            )

    partitioned = lookup_distinct(texts, assignments, ["doc_id"], "inner").repartition(
        "family"
    )
    schema = f"family bigint, sets struct<{_FAMILY_SCHEMA}>"
    return partitioned.sortWithinPartitions("family").mapInArrow(build_groups, schema)


def _unpack_set_groups(structs: pa.StructArray) -> Iterator[SetGroup]:
    return map(SetGroup, *(from_lists(field).rows() for field in structs.flatten()))


def _index(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the inverted index of set prefixes: ``token``, ``size``, ``position``, ``family``.

    Tokens are ordered by the exact number of groups that contain them.
    """
    group_tokens = array_union("sets.pivot", "sets.change_tokens")
    vocabulary = groups.select("family", explode(group_tokens).alias("token"))
    token_counts = materialize(vocabulary.groupBy("token").count().where("count > 1"))
    sorted_tokens = sort_array(collect_list(struct("count", "token"))).token.alias(
        "shared"
    )
    with_counts = skew_aware_lookup(
        vocabulary, token_counts, ["token"], "inner", counted_by="count"
    )
    shared_tokens = with_counts.groupBy("family").agg(sorted_tokens)
    n_shared = array_size("shared").cast("bigint")
    min_size = array_min("sets.sizes")
    meets_min_overlap = (
        n_shared * threshold.denominator >= min_size * threshold.numerator
    )

    def build_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            inputs = zip(
                _unpack_set_groups(batch["sets"]), from_lists(batch["shared"]).rows()
            )
            entries = [
                prefix_entries(group, tokens, threshold) for group, tokens in inputs
            ]
            group_ids = np.repeat(
                batch["family"].to_numpy(), [len(part) for part in entries]
            )
            columns = [*np.concatenate(entries).T, group_ids]
            yield pa.record_batch(columns, ["token", "size", "position", "family"])

    schema = "token bigint, size bigint, position bigint, family bigint"
    return spill(
        groups.join(shared_tokens, "family")
        .where(meets_min_overlap)
        .mapInArrow(build_postings, schema)
    )


def _find_candidate_group_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Scan the posting lists for distinct candidate pairs of groups, as ``left`` and ``right``.

    Long posting lists are split into parts, and each pair of parts is scanned as a separate list.
    """
    n_parts = ceil(count("*") / LIST_ENTRIES).alias("n_parts")
    long_lists = materialize(entries.groupBy("token").agg(n_parts).where("n_parts > 1"))
    salted = lookup(entries, long_lists, ["token"]).withColumn(
        "part", _hash_partition_id("family", "size")
    )
    replicated = salted.withColumn(
        "other", expr("explode(sequence(0, nvl(n_parts, 1) - 1))")
    )
    list_id = xxhash64("token", least("part", "other"), greatest("part", "other"))
    postings = replicated.select(list_id.alias("list"), "size", "position", "family")

    def generate_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "list"):
            *columns, group_ids = (column.to_numpy() for column in batch.columns)
            for probes, candidates in scan_posting_lists(*columns, threshold):
                pair_ids = np.sort([group_ids[probes], group_ids[candidates]], axis=0)
                pairs = pa.table(
                    list(pair_ids[:, pair_ids[0] != pair_ids[1]]), ["left", "right"]
                )
                yield from pairs.group_by(pairs.column_names, False).aggregate(
                    []
                ).to_batches()

    sorted_postings = postings.repartition("list").sortWithinPartitions(
        "list", "size", "position"
    )
    return sorted_postings.mapInArrow(
        generate_candidates, "left bigint, right bigint"
    ).distinct()


def _link_similar_sets(
    groups: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Link similar sets within each group and across each candidate pair of groups.

    Returns ``set_id``, a ``root`` reachable from it, and a partial ``n_links`` count. Sum
    ``n_links`` over a set's rows to get its total.
    """

    def select_side(name: str) -> DataFrame:
        return groups.select(
            col("family").alias(name), col("sets").alias(f"{name}_sets")
        )

    def verify_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(
                _unpack_set_groups(batch["left_sets"]),
                _unpack_set_groups(batch["right_sets"]),
            ):
                summary = summarize_links(
                    left, right if len(right.sizes) else None, threshold
                )
                yield pa.record_batch(list(summary.T), ["set_id", "n_links", "root"])

    within_group = select_side("left").where(array_size("left_sets.sizes") > 1)
    cross_group = pairs.join(select_side("left"), "left").join(
        select_side("right"), "right"
    )
    candidates = cross_group.unionByName(within_group, allowMissingColumns=True).select(
        "left_sets", "right_sets"
    )
    summaries = candidates.mapInArrow(
        verify_candidates, "set_id bigint, n_links bigint, root bigint"
    )
    return summaries.groupBy("set_id", "root").agg(F.sum("n_links").alias("n_links"))


def _assign_components(sets: SizedTable, links: DataFrame) -> SizedTable:
    """Compute the ``component_id`` and ``n_links`` shared by the documents of each distinct set."""
    roots = connected_components(links.select("set_id", "root"))
    link_counts = materialize(
        links.groupBy("set_id").agg(F.sum("n_links").alias("n_others"))
    )
    lookup_tables = roots.select(col("node").alias("set_id"), "root"), link_counts
    enriched = sets.frame
    for table in lookup_tables:
        enriched = lookup_distinct(enriched, table, ["set_id"])
    return materialize(
        enriched.selectExpr(
            *_SET_KEY,
            "nvl(root, set_id) AS component_id",
            "nvl(n_others, 0) + n_copies - 1 AS n_links",
        )
    )
