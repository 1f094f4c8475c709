"""A softmax text quality classifier over averaged word and subword embeddings."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from starcast.llm.corpus import doc_id, sanitize_text
from starcast.llm.kernels.batches import Batches, slice_batches
from starcast.llm.kernels.ngrams import softmax, count_subword_features
from starcast.operators.joins import lookup
from starcast.sources.scratch import checkpoint
from starcast.sources.sized import materialize

_LABELS = (0, 1)


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    The model is trained on a random sample of untruncated labelled texts, limited to
    ``max_examples`` rows and ``max_example_bytes`` in total. Scoring always covers every row.
    """

    dim: int = 16
    bucket_bits: int = 18
    orders: Sequence[int] = (3, 4)
    epochs: int = 8
    min_steps: int = 20_000
    learning_rate: float = 1.0
    max_examples: int = 10_000
    max_example_bytes: int = 16 * 2**20
    seed: int = 0


class _Example(NamedTuple):
    buckets: np.ndarray
    shares: np.ndarray
    label: int


@dataclass(frozen=True)
class QualityModel:
    """A model with feature vectors ``embeddings[bucket]`` and softmax weights ``output[label]``."""

    embeddings: np.ndarray
    output: np.ndarray
    settings: QualitySettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for every row.

        Null and empty texts are scored on the end-of-text marker alone. Averaging and the output
        layer are both linear, so only the product of the two weight matrices is broadcast.
        """
        broadcast_logits = docs.sparkSession.sparkContext.broadcast(
            self.output @ self.embeddings.T
        )
        orders = self.settings.orders
        bucket_bits = self.settings.bucket_bits

        def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                features = count_subword_features(batch["text"], orders, bucket_bits)
                probs = softmax(
                    features.dot(broadcast_logits.value) / features.totals()[:, None]
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": probs[:, 1]})

        return docs.select(doc_id(), sanitize_text()).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )


def labelled_examples(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_examples`` randomly sampled labelled documents.

    ``labels`` has ``doc_id`` and ``label``; conflicting labels for a document resolve to 0. The ids
    are sampled before the join, so the documents are read once and never shuffled.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("label").isin(*_LABELS))
    deduplicated = valid_labels.groupBy(doc_id()).agg(F.min("label").alias("label"))
    sampled = deduplicated.orderBy(xxhash64("doc_id", lit(settings.seed))).limit(
        settings.max_examples
    )
    examples = lookup(
        docs.select(doc_id(), "text"), materialize(sampled), ["doc_id"], "inner"
    )
    return checkpoint(examples.select("text", "label"))


def train_quality_model(
    examples: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model to rows of ``text`` and ``label`` by stochastic gradient descent.

    Duplicate examples and rows with a label other than 0 or 1 are dropped. With no examples, the
    model scores every text 0.5. The result doesn't depend on row order.
    """
    sample = []
    for batch in slice_batches(_draw_sample(examples, settings).to_batches()):
        features = count_subword_features(
            batch["text"], settings.orders, settings.bucket_bits
        )
        weights = features.counts / np.repeat(
            features.totals(), features.buckets.lengths
        )
        offsets = features.buckets.bounds[1:-1]
        buckets = np.split(features.buckets.values.astype(np.int32), offsets)
        labels = batch["label"].to_pylist()
        sample += map(
            _Example, buckets, np.split(weights.astype(np.float32), offsets), labels
        )
    return QualityModel(*_run_sgd(sample, settings), settings)


def _draw_sample(examples: DataFrame, settings: QualitySettings) -> pa.Table:
    """Sample the examples with the lowest hashes, checking sizes before collecting any text."""
    hashed_examples = (
        examples.select(sanitize_text(), "label")
        .where(col("label").isin(*_LABELS))
        .withColumn("label", col("label").cast("int"))
        .withColumn("ticket", xxhash64("text", "label", lit(settings.seed)))
        .withColumn("n_bytes", octet_length("text"))
        .where(col("n_bytes") <= settings.max_example_bytes)
    )
    sizes = hashed_examples.select("ticket", "n_bytes").distinct()
    candidates = sizes.orderBy("ticket").limit(settings.max_examples).toArrow()
    within_budget = (
        np.cumsum(candidates["n_bytes"].to_numpy()) <= settings.max_example_bytes
    )
    max_hash = (
        candidates["ticket"]
        .to_numpy()[within_budget]
        .max(initial=np.iinfo(np.int64).min)
    )
    sampled = hashed_examples.where(col("ticket") <= int(max_hash)).dropDuplicates(
        ["ticket"]
    )
    return sampled.toArrow().sort_by("ticket")


def _run_sgd(
    sample: Sequence[_Example], settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    shape = (2**settings.bucket_bits, settings.dim)
    embeddings = (2 * rng.random(shape, np.float32) - 1) / settings.dim
    output = np.zeros((len(_LABELS), settings.dim), np.float32)
    if not sample:
        return embeddings, output
    n_epochs = max(settings.epochs, settings.min_steps // len(sample))
    indices = np.concatenate([rng.permutation(len(sample)) for _ in range(n_epochs)])
    learning_rates = np.linspace(
        settings.learning_rate, 0, len(indices), endpoint=False
    )
    for idx, learning_rate in zip(indices.tolist(), learning_rates.tolist()):
        buckets, weights, label = sample[idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        step = -learning_rate * softmax(output @ hidden)
        step[label] += learning_rate
        embeddings[buckets] = vectors + weights[:, None] @ (step @ output)[None]
        output += np.outer(step, hidden)
    return embeddings, output
