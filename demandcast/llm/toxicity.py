"""A linear classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Text is case-folded and non-alphanumeric characters are replaced with spaces before n-grams of three to eight
characters are hashed, so inflected, uppercase or punctuated variants of an insult share features. Only n-grams whose
counts differ significantly between the classes are selected. Each feature is the n-gram's log density in the text
times its log-count ratio, so regularization has less effect on n-grams that naive Bayes finds informative. The
logistic regression is fitted with MLlib.
A long text gets the maximum score of its passages, so benign text cannot dilute a toxic passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from demandcast.functions.sql import aggregate, double, select, with_columns
from demandcast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    owners,
    concat_ranges,
    to_list_array,
)
from demandcast.llm.labelled import sample_per_class
from demandcast.llm.tasks import (
    Columns,
    make_sliced_udf,
    select_id_and_text,
    filter_by_text,
    map_slices,
    prepare_workers,
    iter_slices,
    sanitize_text,
)
from demandcast.scale.scratch import Workspace
from demandcast.scale.workers import release_memory

PASSAGE_LENGTH = 1024
_SHORTEST, _LONGEST = 3, 8
_HASH_BITS = 22
_STRIPE_SIZE = 2**14
# Characters per counting batch. Counting all n-grams uses about 400 bytes of memory per character.
_COUNT_BATCH_SIZE = 2**14
# Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
# Density is measured per _PER_CHARACTERS. Text lengths are smoothed so that a single word has no extreme density.
_PER_CHARACTERS, _EXTRA_CHARACTERS = 1000, 100
_EXAMPLES_PER_TASK = 2000


@dataclass(frozen=True)
class NgramFeatures:
    """The hashes of the selected n-grams and their log-count ratios."""

    hashes: np.ndarray
    ratios: np.ndarray

    def of(
        self, texts: pa.StringArray, passage_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix, one row per passage, as sorted COO arrays (rows, columns, values)."""
        row_idx, hashes, counts = _count_passage_ngrams(
            texts, passage_offsets, self._is_chosen
        )
        col_idx = np.searchsorted(self.hashes, hashes)
        density = (
            counts
            * _PER_CHARACTERS
            / (np.diff(passage_offsets)[row_idx] + _EXTRA_CHARACTERS)
        )
        return row_idx, col_idx, np.log1p(density) * self.ratios[col_idx]

    @cached_property
    def _is_chosen(self) -> np.ndarray:
        mask = np.zeros(2**_HASH_BITS, bool)
        mask[self.hashes] = True
        return mask


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def scores(
        self, texts: pa.StringArray, passage_length: int = PASSAGE_LENGTH
    ) -> pa.DoubleArray:
        offsets = _compute_passage_offsets(texts, passage_length)
        row_idx, col_idx, values = self.features.of(texts, offsets)
        margins = (
            np.bincount(row_idx, values * self.weights[col_idx], len(offsets) - 1)
            + self.bias
        )
        max_margins = np.maximum.reduceat(
            margins, np.searchsorted(offsets, _compute_passage_offsets(texts)[:-1])
        )
        return pa.array(np.exp(-np.logaddexp(0, -max_margins)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    examples_per_class: int = 10_000,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train on at most ``examples_per_class`` untruncated texts per label, after removing exact duplicates.

    Every significant n-gram becomes a feature, so model size is bounded only by the number of hash buckets.
    If no n-gram separates the classes, for example because one class is empty, the model predicts a constant score:
    the fraction of toxic examples, smoothed with pseudocounts of one toxic and two clean examples.
    """
    with Workspace("toxicity") as workspace:
        texts_df = select_id_and_text(docs, id_column, text_column)
        labels_df = labels.select(id_column, label_column)
        sample_df = sample_per_class(
            texts_df, labels_df, examples_per_class, workspace, distinct=True
        )
        n, toxic, total = aggregate(
            sample_df, n="count(*)", toxic="sum(weight * label)", total="sum(weight)"
        ).first()
        n_partitions = 1 + n // _EXAMPLES_PER_TASK
        features = _select_features(sample_df.coalesce(4 * n_partitions), workspace)
        if not len(features.hashes):
            return ToxicityModel(
                features,
                np.empty(0),
                math.log((toxic + 1) / (total - toxic + 2) if n else 1 / 2),
            )

        schema = StructType.fromDDL("label int, weight double").add(
            "features", VectorUDT()
        )
        train_df = workspace.store(
            map_slices(sample_df, "text", partial(_vectorize, features), schema)
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=penalty / n, standardization=False, tol=1e-4
        )
        lr_model = estimator.fit(train_df.coalesce(n_partitions))
        return ToxicityModel(
            features, lr_model.coefficients.toArray(), lr_model.intercept
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column in [0, 1] and a ``predicted`` column that is 1 when ``score >= 0.5``, without a shuffle.

    Each text is split into equal passages of at most ``PASSAGE_LENGTH`` characters and gets their maximum score.
    Rows are scored independently, so duplicates get the same score. A NULL or empty text has no features and is
    scored from the bias alone. Existing columns with these names are overwritten, and empty input gives empty output.
    """
    scored_df = docs.withColumn(
        "score", make_sliced_udf(model.scores, "double")(sanitize_text(text_column))
    )
    return with_columns(scored_df, predicted="int(score >= 0.5)")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``score_toxicity`` predicts to be clean, with their columns unchanged."""
    return filter_by_text(
        docs, text_column, lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def _select_features(sample_df: DataFrame, workspace: Workspace) -> NgramFeatures:
    prepare_workers(sample_df.sparkSession)
    partials_df = sample_df.select("label", "text").mapInArrow(
        _count_ngrams_by_class, "stripe int, counts binary"
    )
    counts_df = workspace.store(
        partials_df.groupBy("stripe").applyInArrow(
            _merge_stripe_counts, "gram int, clean double, toxic double"
        )
    )
    toxic_share = (
        aggregate(counts_df, share="try_divide(sum(toxic), sum(toxic + clean))")
        .first()
        .share
    )
    if toxic_share in (None, 0, 1):
        return NgramFeatures(np.empty(0, np.int32), np.empty(0))

    priors = {"toxic": double(toxic_share), "clean": double(1 - toxic_share)}
    g_terms = (
        f"{name} * ln(greatest({name}, 1) / ({prior} * (toxic + clean)))"
        for name, prior in priors.items()
    )
    ratio_expr = " - ".join(
        f"log1p({name} / {prior})" for name, prior in priors.items()
    )
    stats_df = select(
        counts_df, "gram", evidence=f"2 * ({' + '.join(g_terms)})", ratio=ratio_expr
    )
    selected = (
        stats_df.filter(f"evidence > {_CHI_SQUARED_THRESHOLD}")
        .select("gram", "ratio")
        .toArrow()
        .sort_by("gram")
    )
    return NgramFeatures(selected["gram"].to_numpy(), selected["ratio"].to_numpy())


def _count_ngrams_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts by class, one row per hash range (stripe). Each text adds ``1 + log(tf)``."""
    totals = np.zeros((2, 2**_HASH_BITS), np.float32)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for row_idx, hashes, counts in _iter_ngram_counts(batch["text"]):
            np.add.at(
                totals.ravel(),
                labels[row_idx] << _HASH_BITS | hashes,
                1 + np.log(counts, dtype=np.float32),
            )
    for start in range(0, 2**_HASH_BITS, _STRIPE_SIZE):
        counts = totals[:, start : start + _STRIPE_SIZE].tobytes()
        yield pa.record_batch(
            {"stripe": pa.array([start], pa.int32()), "counts": [counts]}
        )
    del totals
    release_memory()


def _iter_ngram_counts(
    texts: pa.StringArray,
) -> Iterator[tuple[np.ndarray | int, np.ndarray, np.ndarray]]:
    """Yield row indices, n-gram hashes and per-text counts in batches. A long text is always last in its slice."""
    for batch_slice in iter_slices(texts, _COUNT_BATCH_SIZE):
        last_text = texts[batch_slice.stop - 1].as_py()
        is_long = len(last_text) > _COUNT_BATCH_SIZE
        if len(short_texts := texts[batch_slice.start : batch_slice.stop - is_long]):
            row_idx, hashes, counts = _count_passage_ngrams(
                short_texts, _compute_passage_offsets(short_texts)
            )
            yield row_idx + batch_slice.start, hashes, counts
        if is_long:
            yield batch_slice.stop - 1, *_count_long_text_ngrams(last_text)


def _count_long_text_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-gram hashes and counts, using chunks that overlap by the maximum n-gram length."""
    padded = f" {text} "
    counts = np.zeros(2**_HASH_BITS, np.uint32)
    for start in range(0, len(padded), _COUNT_BATCH_SIZE):
        for _, hashes in _iter_ngram_hashes(
            padded[start : start + _COUNT_BATCH_SIZE + _LONGEST]
        ):
            np.add.at(counts, hashes[:_COUNT_BATCH_SIZE], np.uint32(1))
    distinct_hashes = np.flatnonzero(counts > 0)
    return distinct_hashes, counts[distinct_hashes]


def _merge_stripe_counts(stripes: pa.Table) -> pa.Table:
    totals = (
        from_binary(stripes["counts"], np.float32)[0]
        .reshape(-1, 2, _STRIPE_SIZE)
        .sum(axis=0, dtype=np.float64)
    )
    seen = np.flatnonzero(totals.any(axis=0)).astype(np.int32)
    return pa.table(
        {
            "gram": stripes["stripe"][0].as_py() + seen,
            "clean": totals[0, seen],
            "toxic": totals[1, seen],
        }
    )


def _vectorize(features: NgramFeatures, rows: pa.RecordBatch) -> Columns:
    row_idx, col_idx, values = features.of(
        rows["text"], _compute_passage_offsets(rows["text"])
    )
    offsets = np.searchsorted(row_idx, np.arange(len(rows) + 1))
    sparse_vectors = {
        "type": np.zeros(len(rows), np.int8),
        "size": np.full(len(rows), len(features.hashes), np.int32),
        "indices": to_list_array(col_idx.astype(np.int32), offsets),
        "values": to_list_array(values, offsets),
    }
    return (
        rows["label"],
        rows["weight"],
        pa.record_batch(sparse_vectors).to_struct_array(),
    )


def _compute_passage_offsets(
    texts: pa.StringArray, max_length: int = 2**31
) -> np.ndarray:
    """Return offsets that split each space-padded text into equal passages of at most ``max_length`` characters."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + 2
    starts = lengths_to_offsets(lengths)
    n_passages = -(-lengths // max_length)
    text_idx = owners(lengths_to_offsets(n_passages))
    passage_idx = concat_ranges(np.zeros_like(n_passages), n_passages)
    return np.append(
        starts[text_idx] + lengths[text_idx] * passage_idx // n_passages[text_idx],
        starts[-1],
    )


def _count_passage_ngrams(
    texts: pa.StringArray,
    passage_offsets: np.ndarray,
    hash_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the n-grams that start in each passage, optionally limited to the hashes in ``hash_mask``."""
    text_offsets = _compute_passage_offsets(texts)
    text_ends = text_offsets[np.searchsorted(text_offsets, passage_offsets[1:])]
    packed_keys = []
    for length, hashes in _iter_ngram_hashes(
        "".join(f" {text} " for text in texts.to_pylist())
    ):
        starts = (
            np.arange(len(hashes))
            if hash_mask is None
            else np.flatnonzero(hash_mask.take(hashes))
        )
        row_idx = np.searchsorted(passage_offsets[1:], starts, "right")
        packed_keys.append(
            (row_idx << _HASH_BITS | hashes[starts])[
                starts + length <= text_ends[row_idx]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return unique_keys >> _HASH_BITS, unique_keys & (2**_HASH_BITS - 1), counts


def _iter_ngram_hashes(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the text's n-gram hashes, ordered by start position."""
    code_points = _build_case_fold_table()[
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ]
    rolling_hash = np.zeros(len(code_points) + 1, np.uint32)
    for length in range(1, _LONGEST + 1):
        rolling_hash = (rolling_hash[:-1] + code_points[length - 1 :]) * np.uint32(
            0x9E3779B1
        )
        rolling_hash ^= rolling_hash >> 15
        if length >= _SHORTEST:
            yield length, rolling_hash >> (32 - _HASH_BITS)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map code points to lowercase, or to a space if not alphanumeric. Those above U+FFFF, like emoji, are kept."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[:0x10000] = [
        ord(char.lower()[0] if char.isalnum() else " ")
        for char in map(chr, range(0x10000))
    ]
    return table
