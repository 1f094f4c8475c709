"""Exact corpus token statistics, derived from a histogram of document lengths.

A corpus of ``T`` tokens has fewer than ``sqrt(2 * T) + 1`` distinct lengths, so the histogram is
small, and the texts are tokenized only once regardless of how many statistics are computed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit

from starcast.llm.bpe import Tokenizer
from starcast.operators.joins import lookup
from starcast.sources.scratch import checkpoint
from starcast.sources.sized import materialize

# Suffix sums are computed within buckets (bands) of this many lengths, then across buckets.
BAND_LENGTHS = 4096


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count rows by token length, including duplicates. Null and empty texts have length 0.

    Returns one row per distinct ``n_tokens``, with:

    - ``n_docs`` and ``share``: the document count at that length and the fraction at or below it;
    - ``longer_docs`` and ``longer_tokens``: the number of longer documents and their total tokens;
    - ``truncated_tokens``: the corpus size if every document is truncated to that length;
    - ``total_docs`` and ``total_tokens``: corpus totals, the same in every row.
    """
    counts = checkpoint(
        tokenizer.count(docs).groupBy("n_tokens").agg(count("*").alias("n_docs"))
    )
    lengths = counts.selectExpr(
        "*", "n_tokens * n_docs AS tokens", f"n_tokens DIV {BAND_LENGTHS} AS band"
    )
    bands = lengths.groupBy("band").agg(
        *(F.sum(c).alias(c) for c in ("n_docs", "tokens"))
    )
    band_offsets = bands.selectExpr(
        "band",
        "sum(n_docs) OVER (ORDER BY band DESC) - n_docs AS later_docs",
        "sum(tokens) OVER (ORDER BY band DESC) - tokens AS later_tokens",
        "sum(n_docs) OVER () AS total_docs",
        "sum(tokens) OVER () AS total_tokens",
    )
    window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    suffix_sums = {
        "longer_docs": col("later_docs") + F.sum("n_docs").over(window) - col("n_docs"),
        "longer_tokens": col("later_tokens")
        + F.sum("tokens").over(window)
        - col("tokens"),
    }
    cumulative = lookup(lengths, materialize(band_offsets), ["band"]).withColumns(
        suffix_sums
    )
    return cumulative.selectExpr(
        "n_tokens",
        "n_docs",
        "(total_docs - longer_docs) / total_docs AS share",
        "longer_docs",
        "longer_tokens",
        "total_tokens - longer_tokens + n_tokens * longer_docs AS truncated_tokens",
        "total_docs",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` whose cumulative document share reaches each ``quantile``.

    Returns no rows for an empty histogram.
    """
    exploded = histogram.withColumn(
        "quantile", explode(lit(list(shares)).cast("array<double>"))
    )
    candidates = exploded.where("share >= quantile")
    return candidates.groupBy("quantile").agg(F.min("n_tokens").alias("n_tokens"))


def truncation_costs(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``truncated_docs``, ``kept_tokens`` and ``lost_tokens`` per ``context_limit``.

    Uses the suffix sums at the first length above each limit. Returns no rows for an empty
    histogram.
    """
    limit = explode(lit(list(limits)).cast("array<bigint>"))
    by_limit = histogram.withColumn("context_limit", limit).groupBy(
        "context_limit", "total_tokens"
    )
    over_limit = by_limit.agg(
        expr(
            "max(if(n_tokens > context_limit, longer_docs + n_docs, 0)) AS truncated_docs"
        ),
        expr(
            "max(if(n_tokens > context_limit, longer_tokens + n_docs * n_tokens, 0)) AS tokens"
        ),
    )
    lost_tokens_sql = "(tokens - context_limit * truncated_docs)"
    return over_limit.selectExpr(
        "context_limit",
        "truncated_docs",
        f"total_tokens - {lost_tokens_sql} AS kept_tokens",
        f"{lost_tokens_sql} AS lost_tokens",
    )
