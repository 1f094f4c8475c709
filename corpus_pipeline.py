"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the previous stage's full output. All but the last preserve their input columns, including extra
ones. Every stage drops rows with a null ``doc_id`` and deduplicates by ``doc_id``. Empty input
produces empty output. Each stage runs its Python work eagerly under ``small_batches`` to keep
executor memory overhead low.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, sha2

from starcast.llm.bpe import load_tokenizer
from starcast.llm.corpus import (
    select_valid_texts,
    deduplicate_by_id,
    read_corpus_table,
    exclude_documents,
)
from starcast.llm.decontamination import find_benchmark_items
from starcast.llm.jaccard_join import jaccard_join
from starcast.llm.language import train_language_model
from starcast.llm.line_dedup import strip_repeated_lines
from starcast.session import build_session, small_batches
from starcast.sources.outputs import publish
from starcast.sources.scratch import releasing_spills, new_scratch_path, spill

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have a low language identification score.

    The model is trained on rows with a ``lang`` label and scores every row on its text alone. If
    no rows are labelled, only documents without letters are dropped.
    """
    docs = deduplicate_by_id(docs)
    with small_batches(spark):
        model = train_language_model(docs)
        if not model.languages:
            return docs.where(col("text").rlike(r"\p{L}"))
        return exclude_documents(
            docs, model.predict(docs).where(col("score") < MIN_LANGUAGE_SCORE)
        )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents emptied as a result.

    ``n_chars`` is recomputed from the remaining text. Null texts stay null.
    """
    return strip_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


@releasing_spills()
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Clustering uses a Jaccard similarity threshold of 0.8 on five-word shingles. Documents without
    words never match, so they are all kept.
    """
    with small_batches(spark):
        clusters = jaccard_join(docs, threshold=0.8, n_words=5)
        return exclude_documents(
            deduplicate_by_id(docs), clusters.where("doc_id != component_id")
        )


@releasing_spills()
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match."""
    items = read_corpus_table(spark, sf_dir, "benchmark")
    with small_batches(spark):
        return exclude_documents(
            deduplicate_by_id(docs), find_benchmark_items(docs, items)
        )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a checksum of the decoded text.

    Null and empty texts have no tokens.
    """
    tokenizer = load_tokenizer()
    with small_batches(spark):
        # Decoding in the same task would require a second long-lived Python worker per core.
        encoded = spill(tokenizer.encode(select_valid_texts(docs)))
        with_checksums = tokenizer.decode(encoded).select(
            "doc_id",
            "token_ids",
            array_size("token_ids").cast("bigint").alias("n_tokens"),
            sha2("text", 256).alias("decoded_sha256"),
        )
        return spill(with_checksums)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory.

    Only the final result is retained.
    """
    *filters, (_, encode) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    with releasing_spills():
        for _, stage in filters:
            docs = spill(stage(spark, docs, sf_dir))
        encode(spark, docs, sf_dir).write.parquet(path)
    return spark.read.parquet(path)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="folder to publish the table 'tokens' in")
    args = parser.parse_args()
    spark = build_session()
    publish(spark, args.out_dir, tokens=run(spark, args.data_dir))


if __name__ == "__main__":
    main()
