"""Byte-level BPE encoding and decoding with a tokenization automaton."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starcast.llm.corpus import doc_id, sanitize_text
from starcast.llm.kernels.batches import Batches, slice_array, slice_batches
from starcast.llm.kernels.ragged import Ragged, from_lists, list_bounds, utf8_bytes
from starcast.llm.kernels.token_automaton import (
    N_BYTES,
    Automaton,
    compile_merges,
    find_paths,
    decode_labels,
)
from starcast.llm.kernels.word_splitting import character_classes, word_starts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each distinct word is encoded once per batch of this size.
_ENCODE_BATCH_BYTES = 2**22


class _EncodingTables(NamedTuple):
    """Lookup tables for encoding, using types that executors can unpickle without this package."""

    automaton: tuple[np.ndarray, ...]
    label_ids: np.ndarray
    special_ids: dict[str, int]
    classes: np.ndarray


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer compiled by ``load_tokenizer``. Its size depends only on the vocabulary."""

    tables: _EncodingTables
    spellings: pa.Array

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for every row. Null and empty texts have no tokens.

        No tokens are added, and no truncation or padding is applied. Special tokens that appear in
        the text are encoded as their special token ids.
        """

        def encode_texts(tables: _EncodingTables, texts: pa.Array) -> pa.Array:
            words, encodings = _encode_words(tables, texts)
            ids = from_lists(encodings.take(words.values))
            return Ragged(ids.values, ids.bounds[words.bounds]).to_lists()

        return self._map_texts(docs, encode_texts, "token_ids", "array<int>")

    def count(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``n_tokens``, the number of ids that ``encode`` would produce."""

        def count_tokens(tables: _EncodingTables, texts: pa.Array) -> pa.Array:
            words, encodings = _encode_words(tables, texts)
            return pa.array(
                words.reduce(np.add, from_lists(encodings).lengths[words.values])
            )

        return self._map_texts(docs, count_tokens, "n_tokens", "bigint")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``token_ids`` and ``text``, decoded by concatenating token bytes.

        Special tokens are included in the text. Null ids, unknown ids and null lists decode to
        empty strings. Invalid UTF-8 bytes become replacement characters.
        """
        vocab_bc = encoded.sparkSession.sparkContext.broadcast(self.spellings)

        def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "token_ids"):
                ids = batch["token_ids"].flatten().fill_null(-1).to_numpy()
                valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocab_bc.value)))
                data, bounds = utf8_bytes(vocab_bc.value.take(valid_ids).fill_null(b""))
                text = Ragged(data, bounds[list_bounds(batch["token_ids"])]).to_binary()
                yield batch.append_column("text", text)

        tokens = encoded.select(doc_id(), col("token_ids").cast("array<int>"))
        decoded = tokens.mapInArrow(
            decode_batches, "doc_id bigint, token_ids array<int>, text binary"
        )
        return decoded.select("doc_id", "token_ids", sanitize_text())

    def _map_texts(
        self,
        docs: DataFrame,
        transform: Callable[[_EncodingTables, pa.Array], pa.Array],
        output_col: str,
        output_type: str,
    ) -> DataFrame:
        tables_bc = docs.sparkSession.sparkContext.broadcast(tuple(self.tables))

        def transform_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, n_bytes=_ENCODE_BATCH_BYTES):
                result = transform(_EncodingTables(*tables_bc.value), batch["text"])
                yield pa.record_batch({"doc_id": batch["doc_id"], output_col: result})

        texts = docs.select(doc_id(), sanitize_text())
        return texts.mapInArrow(
            transform_batches, f"doc_id bigint, {output_col} {output_type}"
        )


def _encode_words(tables: _EncodingTables, texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's words as dictionary indices, and the token ids for each index."""
    data, bounds = utf8_bytes(texts)
    start_masks = [
        word_starts(chunk, tables.classes, tables.special_ids)
        for chunk in slice_array(texts)
    ]
    starts = np.flatnonzero(np.concatenate([*start_masks, [True]]))
    words = Ragged(data, starts).to_binary().dictionary_encode()
    encodings = [
        pa.array(
            [[token] for token in tables.special_ids.values()], pa.list_(pa.int32())
        )
    ]
    for chunk in slice_array(words.dictionary):
        labels = find_paths(Automaton(*tables.automaton), utf8_bytes(chunk))
        encodings.append(
            Ragged(tables.label_ids[labels.values], labels.bounds).to_lists()
        )
    special_indices = pc.index_in(
        words.dictionary, pa.array(list(tables.special_ids), pa.binary())
    )
    regular_indices = np.arange(len(words.dictionary), dtype=np.int32) + len(
        tables.special_ids
    )
    indices = (
        pc.coalesce(special_indices, pa.array(regular_indices))
        .take(words.indices)
        .to_numpy()
    )
    return Ragged(indices, np.searchsorted(starts, bounds)), pa.concat_arrays(encodings)


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and compile a byte-level BPE file in the ``tokenizers`` library format.

    The file is read only on the driver and defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    Raises ``ValueError`` for unsupported tokenizer types.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), "rb"
    ) as file:
        config = json.load(file)
    _check_supported(config)
    labels, merges = _index_merges(config["model"]["merges"])
    label_ids = [config["model"]["vocab"][token] for token in labels]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    bytes_by_id = dict(zip(label_ids, decode_labels(merges)))
    bytes_by_id.update(
        (token_id, text.encode()) for text, token_id in special_ids.items()
    )
    vocab = pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary())
    automaton = tuple(compile_merges(merges))
    tables = _EncodingTables(
        automaton, np.array(label_ids, np.int32), special_ids, character_classes()
    )
    return Tokenizer(tables, vocab)


def _check_supported(config: dict[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without normalization, is supported"
        )


def _index_merges(pairs: list[Any]) -> tuple[dict[str, int], list[tuple[int, int]]]:
    """Return the token-to-label mapping and the merges as label pairs."""
    labels = {char: byte for byte, char in enumerate(_byte_alphabet())}
    merges = []
    for pair in pairs:
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        if left not in labels or right not in labels or left + right in labels:
            raise ValueError(
                f"merge {pair!r} doesn't make a new token from earlier ones"
            )
        merges.append((labels[left], labels[right]))
        labels[left + right] = len(labels)
    return labels, merges


def _byte_alphabet() -> list[str]:
    """Return each byte's character in tokenizer files: Latin-1 if visible, else U+0100 onward."""
    placeholders = map(chr, range(N_BYTES, 2 * N_BYTES))
    latin1 = map(chr, range(N_BYTES))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in latin1
    ]
