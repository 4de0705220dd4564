"""Inverted index segments of a few thousand documents, and term-at-a-time search with accumulator pruning."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandcast.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    to_list_array,
)
from demandcast.llm.tasks import Columns
from demandcast.llm.text import Words

SEGMENT_SCHEMA = "doc_ids array<long>, lengths array<long>, terms string, n_holders binary, holders binary, counts binary"
_PACKED_COLUMNS = ("n_holders", "holders", "counts")
_PACKED_DTYPE = np.dtype("<i4")


class Postings(NamedTuple):
    """A term's posting list in one segment: sorted document indices, score contributions and their upper bound."""

    docs: np.ndarray
    gains: np.ndarray
    bound: int


@dataclass(frozen=True)
class Segment:
    """An inverted index over one batch of documents.

    ``n_holders`` is each term's document frequency. The term has that many entries in ``holders`` (document indices
    within the segment) and in ``counts`` (term frequencies).
    """

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    n_holders: np.ndarray
    holders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, doc_ids: pa.Array, texts: pa.Array) -> Segment:
        words = Words.alphanumeric(texts)
        pairs, counts = np.unique(
            words.codes.astype(np.int64) << 32 | owners(words.offsets),
            return_counts=True,
        )
        codes, doc_freqs = np.unique(pairs >> 32, return_counts=True)
        return cls(
            doc_ids,
            words.counts,
            words.spellings.take(codes),
            doc_freqs,
            pairs & (2**32 - 1),
            counts,
        )

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Segment]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            packed = [
                np.frombuffer(row[name][0].as_py(), _PACKED_DTYPE)
                for name in _PACKED_COLUMNS
            ]
            terms = pc.split_pattern(row["terms"], " ").flatten()[: len(packed[0])]
            yield cls(
                row["doc_ids"].flatten(),
                row["lengths"].flatten().to_numpy(),
                terms,
                *packed,
            )

    def as_row(self) -> Columns:
        doc_ids, lengths, terms = (
            to_list_array(arr, [0, len(arr)])
            for arr in (self.doc_ids, self.lengths, self.terms)
        )
        packed = (
            pa.array([getattr(self, name).astype(_PACKED_DTYPE).tobytes()])
            for name in _PACKED_COLUMNS
        )
        return doc_ids, lengths, pc.binary_join(terms, " "), *packed

    def find(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``terms`` of the terms this segment contains, and their segment-local term ids."""
        term_ids = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        return np.flatnonzero(term_ids >= 0), term_ids[term_ids >= 0]

    def entries(
        self, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document indices, term frequencies and per-term offsets of the given terms' postings."""
        idx = concat_ranges(
            lengths_to_offsets(self.n_holders)[term_ids], self.n_holders[term_ids]
        )
        return (
            self.holders[idx].astype(np.intp),
            self.counts[idx].astype(np.int64),
            lengths_to_offsets(self.n_holders[term_ids]),
        )


def score_top_k_candidates(
    terms: Sequence[Postings], n_docs: int, k: int, rivals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the documents that could rank in the top ``k`` against the scores in ``rivals``, with exact scores.

    ``terms`` are ordered rarest first. A document that matches none of the terms processed so far can score at most
    the sum of the remaining upper bounds. Once that sum falls below the k-th partial score, no new accumulators are
    created, and the remaining long posting lists are only probed for documents that can still reach that score
    (Moffat and Zobel, 1996; Turtle and Flood, 1995). Documents that could tie are kept, since ties are broken by id.
    """
    scores = np.zeros(n_docs, np.int64)
    n_processed = 0
    remaining_bound = sum(term.bound for term in terms)
    processed_bound = 0
    threshold = _kth_highest(rivals, k)
    while remaining_bound >= threshold:
        docs, term_scores, bound = terms[n_processed]
        scores[docs] += term_scores
        n_processed = n_processed + 1
        remaining_bound = remaining_bound - bound
        processed_bound = processed_bound + bound
        if threshold <= remaining_bound < processed_bound:
            threshold = _kth_highest(
                np.concatenate([rivals, scores[scores >= threshold]]), k
            )

    candidates = np.flatnonzero(scores + remaining_bound >= threshold)
    scores = scores[candidates]
    for docs, term_scores, bound in terms[n_processed:]:
        if not len(candidates):
            break
        idx = docs.searchsorted(candidates)
        remaining_bound = remaining_bound - bound
        scores += term_scores.take(idx, mode="clip") * (
            docs.take(idx, mode="clip") == candidates
        )
        is_competitive = scores + remaining_bound >= threshold
        candidates = candidates[is_competitive]
        scores = scores[is_competitive]
    return candidates, scores


def _kth_highest(scores: np.ndarray, k: int) -> int:
    """Return the k-th highest score, or 1 if there are fewer than ``k`` so that any positive score qualifies."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 1
