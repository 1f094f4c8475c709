"""Corpus table schemas and shared helpers for ids, text sanitization and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from starcast.operators.joins import lookup, lookup_distinct
from starcast.sources.sized import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def digest(content: Column | str) -> Column:
    """Return a 128-bit hash of a string or binary value for equality comparisons."""
    return unhex(substring(sha2(content, 256), 1, 32)).alias("digest")


def pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(doc_id(), struct("*").alias("row"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row whose text sorts last.

    Duplicate detection scans only the id column, and only rows with duplicate ids are shuffled.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    duplicate_ids = materialize(
        docs_with_id.groupBy(doc_id()).count().where("count > 1").select("doc_id")
    )
    if not duplicate_ids.n_rows:
        return docs_with_id
    packed = pack_row_struct(docs_with_id)
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    deduplicated = (
        lookup(packed, duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    return (
        lookup(packed, duplicate_ids, ["doc_id"], "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and sanitized ``text``, deduplicated by id."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        doc_id(), sanitize_text()
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs``, which must have one row per id, with ``excluded_docs`` on ``doc_id``."""
    ids = materialize(excluded_docs.select("doc_id").distinct())
    return lookup_distinct(pack_row_struct(docs), ids, ["doc_id"], "left_anti").select(
        "row.*"
    )


def flag_duplicates(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``is_copy``, true if a row with the same ``digest`` sorts earlier by ``order_by``.

    Each digest's first occurrence is found by partial aggregation and joined back, so frequent
    digests don't cause partition skew. The input is scanned more than once.
    """
    sort_key = struct(*order_by)
    digest_stats = df.groupBy("digest").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    first_occurrences = materialize(digest_stats.where("n > 1").drop("n"))
    is_duplicate = coalesce(sort_key > col("first"), lit(False))
    return lookup(df, first_occurrences, ["digest"]).select(
        *df.columns, is_duplicate.alias("is_copy")
    )
