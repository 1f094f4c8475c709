"""Report jobs that each run one operator over the ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
)

from starcast.llm.bpe import load_tokenizer
from starcast.llm.corpus import read_corpus_table
from starcast.llm.decontamination import flag_contaminated
from starcast.llm.jaccard_join import jaccard_join
from starcast.llm.language import train_language_model
from starcast.llm.license_templates import BASE_TEMPLATES
from starcast.llm.licenses import scan_licenses
from starcast.llm.line_dedup import dedup_lines
from starcast.llm.quality import labelled_examples, train_quality_model
from starcast.llm.substring_dedup import dedup_substrings
from starcast.llm.token_counts import length_histogram

QUALITY_CUTOFF = 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Check if a row is in ``fold``, using the CRC-32 of its id string. Null ids are in no fold."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join(_read_documents(spark, data_dir), threshold=0.9, n_words=3)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and return each document's text and removal counts."""
    deduplicated = dedup_lines(_read_documents(spark, data_dir))
    n_spans = array_size("spans").cast("bigint").alias("n_spans")
    return deduplicated.select("doc_id", "n_lines", "n_removed", n_spans, "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words changed."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark_items)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate substrings of 100+ bytes per document and checksum the remaining bytes."""
    return dedup_substrings(_read_documents(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        array_size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on ``labels.quality`` with a 20% holdout and score every document."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(n_folds=5, fold=0)
    train_split = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    labels = train_split.select("doc_id", col("quality").alias("label"))
    model = train_quality_model(labelled_examples(docs, labels))
    predicted = (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier with a 25% holdout and predict every document's language."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(n_folds=4, fold=2)
    predictions = train_language_model(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and checksums of both results."""
    tokenizer = load_tokenizer(tokenizer_path)
    decoded = tokenizer.decode(tokenizer.encode(_read_documents(spark, data_dir)))
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        array_size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses, with match positions for the four most common licenses."""

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches", lambda match: match.template_no < len(BASE_TEMPLATES)
    )
    scanned = scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        array_size("base").cast("bigint").alias("n_base"),
        array_min("base.start_word").cast("bigint").alias("first_word"),
        array_max("base.start_word").cast("bigint").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return a histogram of document lengths in tokens, with retention at each length limit."""
    return length_histogram(
        _read_documents(spark, data_dir), load_tokenizer(tokenizer_path)
    )
