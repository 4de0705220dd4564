"""Exact BM25 search of a corpus for a table of queries.

The index is partitioned by document: each row is a segment with the postings of a few megabytes of text, so a term
that occurs in every document does not become a hot key. Queries are broadcast in blocks of bounded size. One scan
computes corpus-wide document frequencies, and a second finds each task's top-k documents. Only those are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from demandcast.functions.sql import aggregate, select, with_columns
from demandcast.llm.arrays import lengths_to_offsets, owners, whole
from demandcast.llm.postings import (
    SEGMENT_SCHEMA,
    Postings,
    Segment,
    score_top_k_candidates,
)
from demandcast.llm.tasks import (
    Columns,
    select_id_and_text,
    map_slices,
    make_table_builder,
)
from demandcast.llm.text import Words
from demandcast.scale.scratch import Workspace, materialize

QUERY_BYTES_SETTING = "spark.demandcast.llm.queryBytes"
_DEFAULT_QUERY_BYTES = 2**22
# A query's memory overhead in a task, excluding the term bytes: this much per term and twice as much per result.
_ENTRY_BYTES = 8
_MERGE_GROUPS = 64


@dataclass(frozen=True)
class Bm25:
    """Integer BM25, so that scores and ties are reproducible. ``k1`` is rounded to tenths and ``b`` to hundredths."""

    k1: float = 2.0
    b: float = 0.5

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        return np.floor(
            1000 * np.log((2.0 * n_docs + 2) / (2.0 * doc_freqs + 1))
        ).astype(np.int64)

    def dampings(
        self, doc_lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length-normalised ``k1``, scaled by 1000. Uses Python ints to avoid overflow."""
        k1_tenths = round(10 * self.k1)
        b_percent = round(100 * self.b)
        return np.array(
            [
                k1_tenths * (100 - b_percent + b_percent * n * n_docs // n_terms)
                for n in doc_lengths.tolist()
            ]
        )

    def saturations(
        self, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


BM25 = Bm25()


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index: the stored ``segments``, the number of documents with terms, and their total term count."""

    segments: DataFrame
    n_docs: int
    n_terms: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        segment_bytes: int = 2**23,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> SearchIndex:
        """Index every row without a shuffle. Terms are runs of ASCII letters, digits and non-ASCII characters.

        A to Z are lower-cased. A NULL or empty text has no terms and does not count as a document. Long texts are never
        truncated. Duplicate rows are indexed as separate documents. A row with a NULL id counts in the statistics but
        is never returned. Other columns are ignored, and an empty index returns no results.
        """
        texts = select_id_and_text(docs, id_column, text_column)
        segments = map_slices(
            texts,
            "text",
            lambda batch: Segment.of(*batch.columns).as_row(),
            SEGMENT_SCHEMA,
            segment_bytes,
        )
        return cls.of(materialize(segments, "index"))

    @classmethod
    def of(cls, segments: DataFrame) -> SearchIndex:
        """Load an index from a table of saved segments. Union the segments of several indexes to merge them."""
        doc_lengths = select(segments, n="explode(lengths)")
        return cls(
            segments,
            *doc_lengths.selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)").first(),
        )

    def search(
        self,
        items: DataFrame,
        k: int = 50,
        bm25: Bm25 = BM25,
        id_column: str = "item_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top ``k`` documents scoring above 0.

        Ranks start at 1, and ties are broken by ascending id. Query terms are deduplicated. Rows with the same id,
        including NULL, are merged into one query. An item without terms, or an empty table, produces no rows.
        """
        if k < 1:
            raise ValueError("at least one document must be wanted")
        spark = items.sparkSession
        with Workspace("search") as workspace:
            terms = map_slices(
                select_id_and_text(items, id_column, text_column),
                "text",
                _terms,
                "item_id long, term string",
            )
            queries = workspace.store(
                aggregate(terms, ["item_id"], terms="collect_set(term)")
            )
            size_expr = f"octet_length(concat_ws('', terms)) + {_ENTRY_BYTES}L * (size(terms) + {2 * k})"
            (n_bytes,) = queries.selectExpr(f"coalesce(sum({size_expr}), 1)").first()
            n_blocks = math.ceil(
                n_bytes
                / int(spark.conf.get(QUERY_BYTES_SETTING, str(_DEFAULT_QUERY_BYTES)))
            )
            blocks = (
                queries.filter(f"pmod(xxhash64(item_id), {n_blocks}) = {block}")
                for block in range(n_blocks)
            )
            results = (
                _merged(self._best_of_each_task(_QueryBlock.of(block), k, bm25), k)
                for block in blocks
            )
            return reduce(DataFrame.union, map(workspace.keep, results))

    def _count_holders(self, terms: pa.Array) -> np.ndarray:
        """Return the corpus-wide document frequency of each term."""
        spark = self.segments.sparkSession
        schema = "term long, n long"
        build_table = make_table_builder(spark, schema)
        broadcast_terms = spark.sparkContext.broadcast(terms)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(broadcast_terms.value), np.int64)
            for segment in Segment.read(batches):
                matched_codes, term_indices = segment.find(broadcast_terms.value)
                counts[matched_codes] += segment.n_holders[term_indices]
            yield from build_table(
                [np.flatnonzero(counts), counts[counts > 0]]
            ).to_batches()

        dictionaries = with_columns(self.segments, holders="X''", counts="X''")
        sums = (
            dictionaries.mapInArrow(count_partition, schema)
            .groupBy("term")
            .sum("n")
            .toArrow()
        )
        doc_freqs = np.zeros(len(terms))
        doc_freqs[sums[0].to_numpy()] = sums[1].to_numpy()
        return doc_freqs

    def _best_of_each_task(self, queries: _QueryBlock, k: int, bm25: Bm25) -> DataFrame:
        spark = self.segments.sparkSession
        schema = "item_id long, doc_id long, score long"
        idf_weights = bm25.weights(self._count_holders(queries.terms), self.n_docs)
        build_table = make_table_builder(spark, schema)
        ranker = spark.sparkContext.broadcast(
            _Ranker(queries, idf_weights, k, bm25, self.n_docs, self.n_terms)
        )

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from build_table(
                ranker.value.best_in(Segment.read(batches))
            ).to_batches()

        return self.segments.mapInArrow(rank_partition, schema)


@dataclass(frozen=True)
class _QueryBlock:
    """A dictionary-encoded block of queries: each item's ``codes`` index into the block's distinct ``terms``."""

    item_ids: pa.Array
    terms: pa.Array
    codes: list[np.ndarray]

    @classmethod
    def of(cls, block: DataFrame) -> _QueryBlock:
        item_ids, term_lists = map(whole, block.toArrow().columns)
        encoded = term_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(term_lists).to_numpy())
        return cls(
            item_ids,
            encoded.dictionary,
            [encoded.indices[start:end].to_numpy() for start, end in pairwise(offsets)],
        )


@dataclass(frozen=True)
class _Ranker:
    queries: _QueryBlock
    weights: np.ndarray
    k: int
    bm25: Bm25
    n_docs: int
    n_terms: int

    def best_in(self, segments: Iterator[Segment]) -> Columns:
        """Return each item's top-k documents. Scores from earlier segments set the pruning threshold for later ones."""
        codes_by_idf = [
            codes[np.argsort(-self.weights[codes])].tolist()
            for codes in self.queries.codes
        ]
        empty = np.empty((2, 0), np.int64)
        top_k = [empty] * len(codes_by_idf)
        for segment in segments:
            postings, doc_ids = (
                self._postings(segment),
                segment.doc_ids.fill_null(0).to_numpy(),
            )
            for item_index, codes in enumerate(codes_by_idf):
                query_postings = [postings[code] for code in codes if code in postings]
                doc_indices, scores = score_top_k_candidates(
                    query_postings, len(doc_ids), self.k, rivals=top_k[item_index][1]
                )
                candidates = np.hstack(
                    [top_k[item_index], [doc_ids[doc_indices], scores]]
                )
                top_k[item_index] = candidates[
                    :, np.lexsort((candidates[0], -candidates[1]))[: self.k]
                ]
        item_indices = owners(lengths_to_offsets([hits.shape[1] for hits in top_k]))
        return self.queries.item_ids.take(item_indices), *np.hstack([empty, *top_k])

    def _postings(self, segment: Segment) -> dict[int, Postings]:
        """Score the postings of the block's terms once, for reuse by all its items."""
        matched_codes, term_indices = segment.find(self.queries.terms)
        if not len(matched_codes):
            return {}
        doc_indices, term_freqs, offsets = segment.entries(term_indices)
        length_norms = self.bm25.dampings(segment.lengths, self.n_docs, self.n_terms)
        scores = self.weights[matched_codes][owners(offsets)] * self.bm25.saturations(
            term_freqs, length_norms[doc_indices]
        )
        scores *= segment.doc_ids.is_valid().to_numpy(zero_copy_only=False)[doc_indices]
        max_scores = np.maximum.reduceat(scores, offsets[:-1]).tolist()
        spans = zip(matched_codes.tolist(), pairwise(offsets.tolist()), max_scores)
        return {
            code: Postings(doc_indices[start:end], scores[start:end], max_score)
            for code, (start, end), max_score in spans
        }


def _terms(items: pa.RecordBatch) -> Columns:
    words = Words.alphanumeric(items["text"])
    return items["doc_id"].take(owners(words.offsets)), words.spellings.take(
        words.codes
    )


def _merged(hits: DataFrame, k: int) -> DataFrame:
    """Merge the per-task results into a global top k, in two stages so that no task gets all of one item's hits."""
    for partition_keys in (
        f"item_id, pmod(xxhash64(doc_id), {_MERGE_GROUPS})",
        "item_id",
    ):
        rank_expr = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY score DESC, doc_id)"
        hits = select(
            hits, "item_id", rank=rank_expr, doc_id="doc_id", score="score"
        ).filter(f"rank <= {k}")
    return hits
