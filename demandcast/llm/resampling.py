"""Importance resampling: sample the documents whose word distribution resembles a target's (Xie et al., 2023).

Hashed n-grams are counted in both the corpus and the target, producing a small array of log ratios. A document's
weight is the mean log ratio of its n-grams. Adding Gumbel noise and taking the top scores gives a weighted sample
without replacement. The cutoff is found by bisection, using exact counts over the materialized scores, so only the
sampled rows are sorted and no text is shuffled. All scores are natural logarithms scaled by 1,000 and stored as
integers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from demandcast.functions.sql import select, with_columns
from demandcast.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from demandcast.llm.tasks import (
    Columns,
    select_id_and_text,
    map_slices,
    iter_slices,
    make_table_builder,
    sanitize_text,
)
from demandcast.llm.text import Words, as_bytes
from demandcast.scale.parallel import run_in_parallel
from demandcast.scale.running import with_running_totals
from demandcast.scale.scratch import Workspace

_SCALE = 1000
_MAX_BUCKETS = 2**22
_SLICE_BYTES = 2**21
# Each Spark job computes counts at every midpoint reachable within this many bisection steps.
_BISECTION_STEPS_PER_JOB = 4


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hashing for n-grams of 1 to ``longest`` alphanumeric words, space-joined and bucketed by CRC-32."""

    longest: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.n_buckets <= _MAX_BUCKETS:
            raise ValueError(
                f"n-grams need a word, and from 1 to {_MAX_BUCKETS} buckets"
            )

    def of(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket ids and per-text offsets for each n-gram length. Each distinct n-gram is hashed once."""
        yield self._buckets(words.spellings)[words.codes], words.offsets
        for length in range(2, self.longest + 1):
            counts = np.maximum(words.counts - length + 1, 0)
            starts = concat_ranges(words.offsets[:-1], counts)
            parts = (
                words.spellings.take(words.codes[starts + shift])
                for shift in range(length)
            )
            ngrams = pc.binary_join_element_wise(*parts, " ").dictionary_encode()
            yield self._buckets(ngrams.dictionary)[
                ngrams.indices.to_numpy()
            ], lengths_to_offsets(counts)

    def count(self, texts: DataFrame) -> np.ndarray:
        """Count the n-grams of the ``text`` column in each bucket."""
        schema = "bucket long, n long"
        build_table = make_table_builder(texts.sparkSession, schema)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for chunk in (
                batch["text"][span]
                for batch in batches
                for span in iter_slices(batch["text"], _SLICE_BYTES)
            ):
                for buckets, _ in self.of(Words.alphanumeric(chunk)):
                    counts += np.bincount(buckets, minlength=self.n_buckets)
            yield from build_table(
                [np.flatnonzero(counts), counts[counts > 0]]
            ).to_batches()

        bucket_counts = (
            texts.select("text")
            .mapInArrow(count_partition, schema)
            .groupBy("bucket")
            .sum("n")
            .toArrow()
        )
        totals = np.zeros(self.n_buckets, np.int64)
        totals[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
        return totals

    def _buckets(self, ngrams: pa.Array) -> np.ndarray:
        return (
            np.fromiter(map(zlib.crc32, as_bytes(ngrams)), np.int64, len(ngrams))
            % self.n_buckets
        )


UNIGRAMS = HashedNgrams()


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    features: HashedNgrams = UNIGRAMS,
    min_words: int = 20,
    seed: int = 2024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    Samples ``percent`` percent (rounded down) of the rows with at least ``min_words`` words, by descending score with
    ties broken by ascending id. Ranks start at 1 and follow that order. ``target`` only needs the text column.

    NULL or empty text has no features and a weight of 0, and long texts are never truncated. Duplicate rows are
    counted separately and get consecutive ranks. Rows with a NULL id contribute to the log ratios, but have no score
    and are never sampled. An empty target favours rare words. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the share to draw is a percentage")
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text_column)
    target_texts = target.select(sanitize_text(text_column).alias("text"))
    counts = run_in_parallel(
        spark, lambda: features.count(target_texts), lambda: features.count(texts)
    )
    log_ratios = spark.sparkContext.broadcast(_compute_log_ratios(*counts))

    def compute_weights(batch: pa.RecordBatch) -> Columns:
        words = Words.alphanumeric(batch["text"])
        per_length = [
            (row_sums(log_ratios.value[buckets], offsets), np.diff(offsets))
            for buckets, offsets in features.of(words)
        ]
        total, n_features = np.sum(per_length, axis=0)
        return (
            batch["doc_id"],
            words.counts,
            n_features,
            total // np.maximum(n_features, 1),
        )

    weighted = map_slices(
        texts,
        "text",
        compute_weights,
        "doc_id long, n_words long, n_features long, weight long",
        _SLICE_BYTES,
    )
    uniform = f"(bigint(conv(left(sha2(concat('{seed}:', doc_id), 256), 8), 16, 10)) + 0.5D) / {2**32}D"
    scored = select(
        weighted,
        "doc_id",
        "n_features",
        "weight",
        score=f"weight + floor(-{_SCALE} * ln(-ln({uniform})))",
        eligible=f"n_words >= {min_words} AND doc_id IS NOT NULL",
    )
    with Workspace("resampling") as workspace:
        return _rank_top_percent(workspace.keep(scored), percent).drop("eligible")


def filter_sampled(
    docs: DataFrame, resampled: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the documents whose ids were sampled by ``resample``, with all their columns."""
    sampled_ids = resampled.filter("rank IS NOT NULL").select(
        col("doc_id").alias(id_column)
    )
    return docs.join(
        sampled_ids, docs[id_column] == sampled_ids[id_column], "left_semi"
    )


def _compute_log_ratios(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Return the scaled log ratio of target to corpus probability for each bucket, with add-one smoothing."""
    target, corpus = target + 1.0, corpus + 1.0
    return np.floor(
        _SCALE * np.log(target * corpus.sum() / (corpus * target.sum()))
    ).astype(np.int64)


def _rank_top_percent(scored: DataFrame, percent: int) -> DataFrame:
    """Bisect for the cutoff score, then for the cutoff id among tied rows, and rank the rows up to that cutoff."""
    eligible = select(scored.filter("eligible"), "doc_id", behind="-score").persist()
    try:
        n_samples = percent * eligible.count() // 100
        if not n_samples:
            return with_columns(scored, rank="bigint(NULL)")
        neg_cutoff, n_above_cutoff = _find_nth_smallest(eligible, "behind", n_samples)
        cutoff_id, _ = _find_nth_smallest(
            eligible.filter(f"behind = {neg_cutoff}L"),
            "doc_id",
            n_samples - n_above_cutoff,
        )
    finally:
        eligible.unpersist()

    is_sampled = f"eligible AND (-score < {neg_cutoff}L OR -score = {neg_cutoff}L AND doc_id <= {cutoff_id}L)"
    sampled = with_columns(scored.filter(is_sampled), behind="-score")
    numbered = with_running_totals(
        sampled, ["eligible"], ["behind", "doc_id", "n_features"], place="1L"
    )
    # Duplicates of the last sampled row may fall on both sides of the cutoff.
    ranked = select(
        numbered, *scored.columns, rank=f"if(place <= {n_samples}, place, NULL)"
    )
    return ranked.unionByName(
        scored.filter(f"NOT ({is_sampled})"), allowMissingColumns=True
    )


def _find_nth_smallest(df: DataFrame, column: str, n: int) -> tuple[int, int]:
    """Return the ``n``-th smallest value (1-based) of an integer column and the number of rows below that value."""
    (low, high), n_below = df.selectExpr(f"min({column})", f"max({column})").first(), 0
    while low < high:
        probes = sorted(
            {
                low + ((high - low) * i >> _BISECTION_STEPS_PER_JOB)
                for i in range(1, 2**_BISECTION_STEPS_PER_JOB)
            }
        )
        for probe, count in zip(
            probes,
            df.selectExpr(
                *(f"count_if({column} <= {value}L)" for value in probes)
            ).first(),
        ):
            if count >= n:
                high = probe
                break
            low, n_below = probe + 1, count
    return low, n_below
