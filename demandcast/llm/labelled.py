"""Bounded stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from demandcast.functions.sql import aggregate, double, select
from demandcast.scale.scratch import Workspace

_SAMPLING_HASH_RANGE = 2**53


def sample_per_class(
    texts: DataFrame,
    labels: DataFrame,
    per_class: int,
    workspace: Workspace,
    distinct: bool = False,
) -> DataFrame:
    """Sample up to ``per_class`` documents per label by id hash, returning ``doc_id, text, label, weight``.

    ``texts`` has ``doc_id`` and ``text``; ``labels`` has two columns, an id and a 0/1 label. ``weight`` is the number
    of labelled documents a sampled row represents. Other label values, NULL ids and ids with conflicting labels are
    dropped. A duplicate id counts once and uses its minimum text.

    With ``distinct``, documents are deduplicated on text and label, keeping the minimum id. This happens before
    sampling, so that duplicates neither displace other texts nor skew the weights.
    """
    parsed_labels = labels.toDF("doc_id", "label").selectExpr(
        "bigint(doc_id)", "try_cast(label AS DOUBLE) AS label"
    )
    labels_by_id = aggregate(
        parsed_labels.filter("label IN (0, 1)"),
        ["doc_id"],
        label="int(min(label))",
        other="max(label)",
    )
    sampling_hash = f"pmod(xxhash64(doc_id), {_SAMPLING_HASH_RANGE})"
    valid_labels = labels_by_id.filter("label = other")
    matched = (
        _deduplicate_examples(texts, valid_labels, workspace)
        if distinct
        else valid_labels.join(texts, "doc_id", "semi")
    )
    population = workspace.store(select(matched, "doc_id", "label", lot=sampling_hash))
    class_sizes = dict(population.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        size = class_sizes.get(label, 0)
        # Filter before sorting, since nearly all hashes are far too large to be sampled.
        candidates = population.filter(
            f"label = {label} AND lot < {min(_SAMPLING_HASH_RANGE, _SAMPLING_HASH_RANGE * (2 * per_class + 100) // max(size, 1))}"
        )
        sampled = candidates.orderBy("lot", "doc_id").limit(per_class)
        return select(
            sampled, "doc_id", "label", weight=double(max(1, size / per_class))
        )

    sample = texts.join(broadcast(sample_class(0).union(sample_class(1))), "doc_id")
    return workspace.store(
        aggregate(sample, ["doc_id", "label", "weight"], text="min(text)")
    )


def _deduplicate_examples(
    texts: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the minimum ``doc_id`` per text and ``label``. Shuffles only digests, unless an id has several texts."""
    hashed = select(texts, "doc_id", digest="unhex(sha2(text, 256))").join(
        labels, "doc_id"
    )
    by_id = workspace.store(
        aggregate(
            hashed, ["doc_id", "label"], digest="min(digest)", other="max(digest)"
        )
    )
    digests = by_id.filter("digest = other").drop("other")
    ambiguous = by_id.filter("digest != other")
    if not ambiguous.isEmpty():
        resolved = aggregate(
            texts.join(ambiguous, "doc_id"),
            ["doc_id", "label"],
            digest="unhex(sha2(min(text), 256))",
        )
        digests = digests.unionByName(resolved)
    return aggregate(digests, ["digest", "label"], doc_id="min(doc_id)")
