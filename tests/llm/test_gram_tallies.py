"""Tests for per-class n-gram counts, using synthetic texts of random characters."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from demandcast.llm.toxicity import (
    _HASH_BITS,
    _count_passage_ngrams,
    _compute_passage_offsets,
    _count_ngrams_by_class,
)


def test_counts_ngrams_without_truncation_in_bounded_memory():
    rng = random.Random(4)
    lengths = [0, 40, 500_000, 2**14 + 1, 1, 2**15 - 1, 2**14, 3000, 20_000]
    texts = pa.array(
        ["".join(rng.choices("abcdefgé !", k=length)) for length in lengths]
    )
    labels = np.arange(len(texts), dtype=np.int32) % 2
    row_indices, ngram_hashes, counts = _count_passage_ngrams(
        texts, _compute_passage_offsets(texts)
    )
    expected = np.zeros((2, 2**_HASH_BITS), np.float32)
    np.add.at(
        expected,
        (labels[row_indices], ngram_hashes),
        1 + np.log(counts, dtype=np.float32),
    )

    tracemalloc.start()
    try:
        batches = list(
            _count_ngrams_by_class([pa.record_batch({"label": labels, "text": texts})])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    actual = [
        np.frombuffer(batch["counts"][0].as_py(), np.float32).reshape(2, -1)
        for batch in batches
    ]
    np.testing.assert_array_equal(np.hstack(actual), expected)
    assert peak_bytes < 3 * expected.nbytes
