"""License name and notice detection by diagonal voting, using only built-in Spark functions.

When a document and a template share a word k-gram, the difference between its two positions is a
diagonal: the word offset at which the template would start. All k-grams of an exact copy vote for
the same diagonal. Inserting or deleting a few words spreads the votes over nearby diagonals.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from starcast.llm.corpus import select_valid_texts
from starcast.llm.license_templates import TEMPLATES, Template
from starcast.operators.frames import local_table
from starcast.operators.joins import lookup, lookup_distinct
from starcast.sources.sized import SizedTable, materialize, measure_size

# A word is a run of ASCII alphanumeric or non-ASCII characters. Delimiters are listed individually
# because Java's regex engine uses a lookup table for single characters but tests ranges in turn.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)

# Number of words per k-gram. A shorter template forms a single gram.
_GRAM_WORDS = 3

# Templates with at least this many words are notices and allow fuzzy matches. Others must be exact.
_NOTICE_WORDS = 8

# Maximum gap between consecutive diagonals in the same notice match.
_MAX_SHIFT = 3

_MATCH_KEYS = ["doc_id", "template_no"]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the template ``matches`` for every document.

    Each match has a zero-based ``start_word`` and exclusive ``end_word``, ``template_no``,
    ``label`` and ``score``; matches are sorted by those fields. Matching ignores ASCII case and
    punctuation. License names must match as consecutive words and score 1. Notices are scored by
    the fraction of word bigrams shared with the span and must reach ``min_score``. Null text has no
    words. Null and duplicate ids are handled by ``deduplicate_by_id``. Only matching k-grams are
    shuffled.
    """
    texts = select_valid_texts(docs)
    spans = _merge_diagonals(
        _count_diagonal_matches(
            texts, _build_template_ngrams(docs.sparkSession, templates)
        ),
        min_score,
    )
    span = struct("start_word", "end_word", "template_no")
    candidates = materialize(
        spans.groupBy("doc_id").agg(collect_list(span).alias("spans"))
    )
    return _verify_candidates(
        lookup_distinct(texts, candidates, ["doc_id"]), templates, min_score
    )


def _extract_words(text: Column | str = "text") -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _extract_uppercase_words() -> Column:
    """Extract uppercased words. Faster than ``_extract_words`` and misses none of its matches."""
    return regexp_extract_all(upper("text"), lit(_WORD_PATTERN), 0)


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> SizedTable:
    """Build a template k-gram table with ``k``, ``gram``, ``offset`` and template ``length``."""
    indexed_texts = enumerate(template.text for template in templates)
    table = local_table(spark, indexed_texts, "template_no int, text string")
    tokenized = table.withColumn("wording", _extract_uppercase_words()).where(
        array_size("wording") > 0
    )
    with_lengths = tokenized.selectExpr(
        "template_no",
        "wording",
        "array_size(wording) AS length",
        f"least(array_size(wording), {_GRAM_WORDS}) AS k",
    )
    with_offsets = with_lengths.withColumn(
        "offset", expr("explode(sequence(0, length - k))")
    )
    ngram_hash = expr("xxhash64(slice(wording, offset + 1, k))")
    return measure_size(with_offsets.withColumn("gram", ngram_hash).drop("wording"))


def _count_diagonal_matches(texts: DataFrame, template_ngrams: SizedTable) -> DataFrame:
    """Join document k-grams to template k-grams and count the matches per diagonal."""
    sizes = [
        row.k for row in template_ngrams.frame.select("k").distinct().collect()
    ] or [_GRAM_WORDS]
    fields = [f"word_{i}" for i in range(max(sizes))]
    shifted = (
        F.slice("words", i + 1, array_size("words")).alias(field)
        for i, field in enumerate(fields)
    )
    ngrams = texts.select("doc_id", _extract_uppercase_words().alias("words")).select(
        "doc_id", posexplode(arrays_zip(*shifted)).alias("position", "run")
    )
    hashes = array(
        *(xxhash64(*(f"run.{field}" for field in fields[:k])) for k in sizes)
    )
    hashed_ngrams = ngrams.select("doc_id", "position", explode(hashes).alias("gram"))
    matches = lookup(hashed_ngrams, template_ngrams, ["gram"], "inner")
    return matches.groupBy(
        *_MATCH_KEYS, "length", "k", expr("position - offset").alias("diagonal")
    ).agg(
        count("*").alias("votes"),
        F.min("position").alias("start_word"),
        F.max(col("position") + col("k")).alias("end_word"),
    )


def _merge_diagonals(diagonals: DataFrame, min_score: float) -> DataFrame:
    """Merge nearby diagonals into candidate spans and keep those with enough votes to verify.

    An edit that breaks two bigrams breaks three k-grams, and no edit breaks more than twice as many
    k-grams as bigrams.
    """
    is_name = col("length") < _NOTICE_WORDS
    n_grams = col("length") - col("k") + 1
    window_spec = Window.partitionBy(*_MATCH_KEYS).orderBy("diagonal")
    shift = col("diagonal") - lag("diagonal").over(window_spec)
    is_run_start = coalesce(is_name | (shift > _MAX_SHIFT), lit(True))
    flagged = diagonals.withColumn("opens", is_run_start)
    runs = flagged.withColumn("run", count_if("opens").over(window_spec))
    merged = runs.groupBy(*_MATCH_KEYS, "length", "k", "run").agg(
        F.sum("votes").alias("votes"),
        F.min("start_word").alias("start_word"),
        F.max("end_word").alias("end_word"),
    )
    max_missing_votes = when(is_name, 0).otherwise(2 * (1 - min_score) * col("length"))
    return merged.where(col("votes") >= n_grams - max_missing_votes)


def _distinct_bigrams(words: Column) -> Column:
    """Return the distinct pairs of adjacent words."""
    next_words = F.slice(words, 2, array_size(words))
    bigrams = zip_with(
        words, next_words, lambda left, right: concat(left, lit(" "), right)
    )
    return array_distinct(array_compact(bigrams))


def _verify_candidates(
    texts: DataFrame, templates: Sequence[Template], min_score: float
) -> DataFrame:
    """Score each candidate span against its template, comparing words rather than hashes."""
    labels = lit([template.label for template in templates]).cast("array<string>")
    tokenized_templates = array(
        *(_extract_words(lit(template.text)) for template in templates)
    )

    def score_span(span: Column) -> Column:
        template_words = get(
            tokenized_templates.cast("array<array<string>>"), span.template_no
        )
        end = least(span.end_word, array_size("words"))
        span_words = F.slice("words", span.start_word + 1, end - span.start_word)
        bigrams = _distinct_bigrams(span_words), _distinct_bigrams(template_words)
        overlap = array_size(array_intersect(*bigrams)) / greatest(
            *map(array_size, bigrams)
        )
        is_notice = array_size(template_words) >= _NOTICE_WORDS
        score = when(span_words == template_words, 1.0).when(is_notice, overlap)
        return span.withField("label", get(labels, span.template_no)).withField(
            "score", score
        )

    tokenized_docs = texts.select(
        "doc_id",
        regexp_count("text", lit(_WORD_PATTERN)).cast("bigint").alias("n_words"),
        when(isnotnull("spans"), _extract_words()).alias("words"),
        coalesce(sort_array("spans"), array()).alias("spans"),
    )
    matches = F.filter(
        transform("spans", score_span), lambda match: match.score >= min_score
    )
    return tokenized_docs.select("doc_id", "n_words", matches.alias("matches"))
