import json
import os
import random

import numpy as np
import pytest

from starcast.llm import token_counts
from starcast.llm.bpe import load_tokenizer
from starcast.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_costs,
)
from starcast.operators.frames import local_table
from tests.llm.samples import make_edge_case_texts, generate_text, make_dirty_documents
from tests.support import collect_sorted

# Fragments that exercise edge cases in the pre-tokenization rules.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u200b\ufeff",
    *[
        "  ",
        "'",
        "'s",
        "'S",
        "'ll",
        "'re",
        "'ve",
        "'d",
        "'t",
        "'m",
        "l",
        "s",
        "e",
        "the",
        "ing",
    ],
    *["1", "2024", "½", "٣", "é", "e\u0301", "漢", "😀", "!", "...", "====", "\0"],
    *["\u088f", "\ua7cb", "\U00010940", "\U0010ffff"],
    *["<|endoftext|>", "<|endof", "text|>"],
]


def test_encode_matches_reference_and_round_trips(spark, tokenizer, library_tokenizer):
    rng = random.Random(12)
    fragment_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    token_texts = [
        library_tokenizer.decode(rng.choices(range(50_256), k=40)) for _ in range(1000)
    ]
    texts = make_edge_case_texts() | dict(
        enumerate([*fragment_texts, *token_texts, "=" * 777, " " * 300], start=100)
    )
    docs = make_dirty_documents(spark, texts)
    rows = tokenizer.decode(tokenizer.encode(docs)).toArrow().to_pylist()
    assert len(rows) == docs.count()
    for row in filter(lambda row: row["doc_id"] is not None, rows):
        text = texts[row["doc_id"]] or ""
        assert (
            row["token_ids"]
            == library_tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert row["text"] == text


def test_decode_matches_reference_for_arbitrary_ids(
    spark, tokenizer, library_tokenizer
):
    rng = random.Random(13)
    id_lists = [
        rng.choices([*range(94, 256), 50_256, 60_000, 262], k=8) for _ in range(500)
    ]
    rows = [*enumerate(id_lists), (500, None), (501, [None, -1, 64])]
    decoded_df = tokenizer.decode(
        local_table(spark, rows, "doc_id int, token_ids array<int>")
    )
    expected = library_tokenizer.decode_batch(id_lists, skip_special_tokens=False) + [
        "",
        "a",
    ]
    assert collect_sorted(decoded_df.select("doc_id", "text")) == list(
        enumerate(expected)
    )


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    model = {"type": "BPE", "merges": ["ab c", "a b"]}
    config = {
        "model": model,
        "pre_tokenizer": {"type": "ByteLevel"},
        "added_tokens": [],
    }
    (tmp_path / "unordered.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="earlier ones"):
        load_tokenizer(str(tmp_path / "unordered.json"))


def test_length_histogram_statistics_match_numpy(
    spark, tokenizer, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(token_counts, "BAND_LENGTHS", 16)
    rng = random.Random(14)
    docs = make_dirty_documents(
        spark,
        make_edge_case_texts()
        | {i: generate_text(rng, i % 30) for i in range(100, 200)},
    )
    lengths = np.array(
        [len(library_tokenizer.encode(row.text or "")) for row in docs.collect()]
    )
    histogram = length_histogram(docs, tokenizer)

    def build_expected_row(n):
        longer = lengths[lengths > n]
        n_retained_tokens = np.minimum(lengths, n).sum()
        stats = (lengths == n).sum(), (lengths <= n).mean(), len(longer), longer.sum()
        return n, *stats, n_retained_tokens, len(lengths), lengths.sum()

    assert collect_sorted(histogram) == list(
        map(build_expected_row, np.unique(lengths))
    )
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    limits = [0, 1, 17, 2048, 10**9]
    quantiles = np.quantile(lengths, probs, method="inverted_cdf")
    assert collect_sorted(length_quantiles(histogram, probs)) == list(
        zip(probs, quantiles)
    )
    assert collect_sorted(truncation_costs(histogram, limits)) == [
        (
            n,
            (lengths > n).sum(),
            np.minimum(lengths, n).sum(),
            np.maximum(lengths - n, 0).sum(),
        )
        for n in limits
    ]


def test_empty_input_returns_no_rows(tokenizer, no_documents):
    assert tokenizer.decode(tokenizer.encode(no_documents)).collect() == []
    assert length_histogram(no_documents, tokenizer).collect() == []
