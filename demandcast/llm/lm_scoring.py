"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is trained on selected documents and a background model on all of them. Both use the same order,
smoothing and vocabulary: the words that occur in multiple target documents. All other words map to one unknown token,
so rare words favour neither model. The vocabulary and n-gram counts are uncapped and stay distributed throughout.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from demandcast.llm.arrays import (
    distinct,
    from_binary,
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
    splitmix64,
    to_binary,
)
from demandcast.llm.corpus_counts import BlockedDocuments
from demandcast.llm.tasks import Columns, select_id_and_text
from demandcast.llm.text import Words, extend, hash_strings

# Extra key bits beyond the bit length of the corpus size (63 in total at most), so under one key in a million collides.
_SPARE_KEY_BITS = 24
_START, _END, _UNKNOWN, _ANY = splitmix64(np.arange(1, 5, dtype=np.uint64))
_PUNCTUATION_TO_SPACE = bytes.maketrans(b".,:;", b"    ")
_SCORES_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double, score double"


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    prior: float = 1000.0,
    min_documents: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each input row, returning ``doc_id``, ``in_target``, ``n_tokens``, both mean losses in nats, and ``score``.

    The score is the per-token mean of target loss minus background loss; lower means more similar to the target.
    Text is split on ASCII whitespace and ``.,:;``, preserving case and symbols, and an end token is appended.
    The vocabulary is the words found in at least ``min_documents`` target documents. Each context is smoothed with
    ``prior`` pseudo-counts from the next lower order. Scoring is leave-one-out: a document's own counts are
    subtracted from both models, so target documents have no advantage. Counts from its duplicates are not subtracted.

    NULL texts and texts without words have no tokens and NULL losses. Long texts are not truncated. Duplicate rows
    count as separate documents, and a row with a NULL id is never in the target. If the target is empty, all words
    are unknown. Other columns are ignored; empty input returns an empty result.
    """
    if order < 1 or prior <= 0 or min_documents < 2:
        raise ValueError(
            "the order and the prior must be positive, and a word must need two documents or more"
        )
    # Union the target ids in as marker rows with NULL text, which avoids a join on the documents.
    target_markers = (
        target_ids.select(id_column)
        .toDF("doc_id")
        .dropna()
        .distinct()
        .selectExpr("bigint(doc_id)", "string(NULL)")
    )
    blocks = BlockedDocuments.of(
        select_id_and_text(docs, id_column, text_column).union(target_markers)
    )
    key_bits = min(63, blocks.n_bytes.bit_length() + _SPARE_KEY_BITS)
    parse_block = partial(_DocumentBlock.of, key_bits=key_bits)

    def count_ngrams(
        rows: pa.Table, doc_freqs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _NgramIndex.of(
            parse_block(rows), doc_freqs >= min_documents, order
        ).counts()

    def score_block(
        rows: pa.Table, doc_freqs: np.ndarray, totals: np.ndarray
    ) -> Columns:
        return _NgramIndex.of(
            parse_block(rows), doc_freqs >= min_documents, order
        ).scores(totals.reshape(-1, 2), prior)

    doc_freqs = blocks.totals(lambda rows: parse_block(rows).target_holders(), key_bits)
    return blocks.apply(
        score_block,
        _SCORES_SCHEMA,
        doc_freqs,
        blocks.totals(count_ngrams, key_bits, doc_freqs),
    )


@dataclass(frozen=True)
class _DocumentBlock:
    """The tokenized documents of one block. ``word_no`` holds each word's index into the sorted ``word_keys``."""

    doc_id: pa.ChunkedArray
    in_target: np.ndarray
    word_keys: np.ndarray
    word_no: np.ndarray
    offsets: np.ndarray
    key_bits: int

    @classmethod
    def of(cls, rows: pa.Table, key_bits: int) -> _DocumentBlock:
        docs = rows.filter(rows["text"].is_valid())
        in_target = pc.is_in(
            docs["doc_id"], rows["doc_id"].filter(rows["text"].is_null())
        ).to_numpy()
        data, offsets = from_binary(docs["text"])
        cleaned = np.frombuffer(
            data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
        )
        words = Words.of(to_binary(cleaned, offsets).view(pa.string()))
        keys, key_idx = np.unique(
            hash_strings(words.spellings) >> (64 - key_bits), return_inverse=True
        )
        return cls(
            docs["doc_id"],
            in_target,
            keys,
            key_idx[words.codes],
            words.offsets,
            key_bits,
        )

    def target_holders(self) -> tuple[np.ndarray, np.ndarray]:
        doc_idx = owners(self.offsets)
        target_words = (
            distinct((self.word_no << 32 | doc_idx)[self.in_target[doc_idx]]) >> 32
        )
        return (
            self.word_keys,
            np.bincount(target_words, minlength=len(self.word_keys))[:, None],
        )


@dataclass(frozen=True)
class _NgramIndex:
    """The n-grams of one block, with start and end tokens added to each document.

    ``gram_no[n, i]`` is the index into ``keys`` of the n-gram ending at token i. All predicted tokens share a single
    0-gram. N-grams that would start before their document get the sentinel index ``len(keys)``.
    """

    block: _DocumentBlock
    offsets: np.ndarray
    is_special: np.ndarray
    keys: np.ndarray
    gram_no: np.ndarray

    @classmethod
    def of(
        cls, block: _DocumentBlock, in_vocabulary: np.ndarray, order: int
    ) -> _NgramIndex:
        n_words = np.diff(block.offsets)
        lengths = n_words + 2 * (n_words > 0)
        offsets = lengths_to_offsets(lengths)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        tokens = np.where(positions == 0, _START, _END)
        tokens[concat_ranges(offsets[:-1] + 1, n_words)] = np.where(
            in_vocabulary, block.word_keys, _UNKNOWN
        )[block.word_no]

        ngrams = [np.full(len(tokens), _ANY)]
        for _ in range(order):
            ngrams.append(extend(np.roll(ngrams[-1], 1), tokens))
        is_valid = positions >= np.array([1, *range(order)])[:, None]
        encoded = pa.array(
            np.array(ngrams)[is_valid] >> (64 - block.key_bits)
        ).dictionary_encode()
        keys, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        ngram_idx = np.full(is_valid.shape, len(keys), np.int32)
        ngram_idx[is_valid] = rank[encoded.indices.to_numpy()]
        return cls(
            block, offsets, (tokens == _END) | (tokens == _UNKNOWN), keys, ngram_idx
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram keys with their target and background counts."""
        corpora = (
            self.gram_no[:, self.block.in_target[owners(self.offsets)]],
            self.gram_no,
        )
        return self.keys, np.column_stack(
            [
                np.bincount(corpus.ravel(), None, len(self.keys) + 1)[:-1]
                for corpus in corpora
            ]
        )

    def scores(self, totals: np.ndarray, prior: float) -> Columns:
        doc_idx = owners(self.offsets)
        in_doc_counts = np.empty_like(self.gram_no)
        for counts, ngram_idx in zip(in_doc_counts, self.gram_no):
            doc_ngram_codes = (
                pa.array(doc_idx << 32 | ngram_idx)
                .dictionary_encode()
                .indices.to_numpy()
            )
            counts[:] = np.bincount(doc_ngram_codes)[doc_ngram_codes] * (
                ngram_idx < len(self.keys)
            )

        n_tokens = np.maximum(np.diff(self.offsets) - 1, 0)
        target = self._losses(
            totals[:, 0], in_doc_counts * self.block.in_target[doc_idx], prior
        )
        background = self._losses(totals[:, 1], in_doc_counts, prior)
        means = [
            pa.array(
                row_sums(losses, self.offsets, np.float64) / np.maximum(n_tokens, 1),
                mask=n_tokens == 0,
            )
            for losses in (target, background, target - background)
        ]
        return self.block.doc_id, self.block.in_target, n_tokens, *means

    def _losses(
        self, totals: np.ndarray, in_doc_counts: np.ndarray, prior: float
    ) -> np.ndarray:
        """Return per-token losses under one model, 0 for start tokens. End and unknown tokens get add-one smoothing."""
        counts = np.append(totals, 0)[self.gram_no] - in_doc_counts
        probs = (counts[1] + self.is_special) / (counts[0] + 2)
        for order in range(2, len(counts)):
            probs = (counts[order] + prior * probs) / (
                np.roll(counts[order - 1], 1) + prior
            )
        return -np.log(np.where(self.gram_no[0] < len(self.keys), probs, 1))
