"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starcast.llm.corpus import doc_id, sanitize_text
from starcast.llm.kernels.batches import Batches, slice_batches
from starcast.llm.kernels.ngrams import count_character_ngrams, softmax
from starcast.sources.sized import get_broadcast_threshold

UNDETERMINED = "und"

# Prior odds that a text is in a language the model was not trained on.
UNKNOWN_ODDS = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with log priors per class and log probabilities per class and bucket.

    The last class represents unknown languages and is uniform over the n-gram buckets. Without it,
    even text in an unseen script would be assigned a known language with full confidence.
    """

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    orders: Sequence[int]
    bucket_bits: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its posterior ``score`` for every row.

        Predicts ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Otherwise predicts the most likely language, breaking ties alphabetically.
        The score is near 0 for text that is unlike the training data.
        """
        if not self.languages:
            unknown = lit(UNDETERMINED).alias("lang_pred")
            return docs.select(doc_id(), unknown, lit(0.0).alias("score"))
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        labels = np.array([*self.languages, UNDETERMINED], object)
        log_priors = self.log_priors
        orders = self.orders
        bucket_bits = self.bucket_bits

        def predict_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                features = count_character_ngrams(batch["text"], orders, bucket_bits)
                posteriors = softmax(
                    features.dot(broadcast_log_probs.value) + log_priors
                )[:, :-1]
                has_letters = batch["lettered"].to_numpy(zero_copy_only=False)
                preds = labels[np.where(has_letters, posteriors.argmax(axis=1), -1)]
                scores = posteriors.max(axis=1) * has_letters
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "lang_pred": preds, "score": scores}
                )

        texts = docs.select(doc_id(), sanitize_text())
        flagged = texts.withColumn("lettered", col("text").rlike(r"\p{L}"))
        return flagged.mapInArrow(
            predict_batches, "doc_id bigint, lang_pred string, score double"
        )


def train_language_model(
    docs: DataFrame,
    orders: Sequence[int] = (1, 2, 3, 4),
    bucket_bits: int = 16,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on all rows with a non-null ``lang``. Rows are not deduplicated.

    Each task aggregates its n-gram counts into a matrix of languages by ``2**bucket_bits`` buckets,
    so only partial counts are shuffled. Raises ``ValueError`` if the matrix would exceed the
    broadcast threshold.
    """
    labelled = docs.select(sanitize_text(), col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    doc_counts = _count_documents_by_language(labelled, bucket_bits)
    languages = sorted(doc_counts)
    counts = _count_ngrams(labelled, languages, orders, bucket_bits)
    priors = [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    log_priors = np.log([*priors, UNKNOWN_ODDS])
    log_probs = _log_probabilities(counts, smoothing)
    return LanguageModel(languages, log_priors, log_probs, orders, bucket_bits)


def _log_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return smoothed log probabilities, with one row per class.

    Buckets never seen in training get the same minimum probability in every language.
    """
    smoothed = counts + smoothing
    n_buckets = counts.shape[1]
    probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    probs[:, ~counts.any(axis=0)] = probs.min(initial=1)
    return np.log([*probs, np.full(n_buckets, 1 / n_buckets)]).astype(np.float32)


def _count_documents_by_language(
    labelled: DataFrame, bucket_bits: int
) -> dict[str, int]:
    max_languages = get_broadcast_threshold(labelled.sparkSession) // (
        np.float32().nbytes << bucket_bits
    )
    doc_counts = labelled.groupBy("lang").count().take(max_languages + 1)
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"only {max_languages} languages fit a broadcast; lower bucket_bits"
        )
    return dict(doc_counts)


def _count_ngrams(
    labelled: DataFrame,
    languages: Sequence[str],
    orders: Sequence[int],
    bucket_bits: int,
) -> np.ndarray:
    n_cells = len(languages) << bucket_bits

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, np.int64)
        for batch in slice_batches(batches):
            buckets, counts = count_character_ngrams(batch["text"], orders, bucket_bits)
            lang_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            cells = np.repeat(lang_ids << bucket_bits, buckets.lengths) + buckets.values
            np.add.at(totals, cells, counts)
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "n": totals[nonzero_cells]})

    partial_counts = labelled.mapInArrow(count_partition, "cell bigint, n bigint")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(n_cells)
    matrix[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    return matrix.reshape(len(languages), 2**bucket_bits)
