"""An exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Pairs are compared within a *tile*: a bounded group of shingle sets from one size band. Each set in a tile is hashed
into a bitmap. The Hamming distance of two bitmaps never exceeds the symmetric difference of their sets, which gives an
upper bound on the overlap (Sandes, Teodoro and Melo, 2020). Only pairs that pass have their sorted arrays intersected.

Tiling whole bands would be quadratic in the corpus size, so prefix filtering first splits each band into *candidate
groups* with no loss of recall: with shingles ordered by ascending document frequency, two similar sets must share one
of their first few shingles (``anchors``). All sets with a given prefix shingle join the group of their minimum node
id (``leader``). A group too large for one tile is split further using only bitmaps, before its arrays are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, sha2, struct

from demandcast.functions.sql import aggregate, select, with_columns
from demandcast.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    run_start_mask,
    to_binary,
    to_list_array,
)
from demandcast.llm.components import (
    find_component_roots,
    replace_with_roots,
    with_component_ids,
)
from demandcast.llm.corpus_counts import BlockedDocuments
from demandcast.llm.tasks import Columns, select_id_and_text, map_groups, map_slices
from demandcast.llm.text import Words
from demandcast.llm.tiles import (
    ceil_fraction,
    links_in_tile,
    possible_links_in_tile,
    build_packed_signatures,
)
from demandcast.scale.scratch import Workspace, materialize
from demandcast.scale.skew import balanced_join

TILE_SHINGLES_SETTING = "spark.demandcast.llm.tileShingles"
_TILE_SHINGLES = 2**20
# A set's weight is its shingle count plus a fixed overhead, which caps both the sets and the bytes per tile.
_WEIGHT = "(n_shingles + 1024)"
# A bitmap is at most 1/16 the size of its set, so bitmap-only tiles can raise the weight limit by this factor.
_BITMAP_TILE_FACTOR = 8
_BRIDGES_PER_TILE = 128
# Document frequencies use truncated hashes, sized so that collisions overcount about one shingle in a thousand.
_SPARE_RARITY_BITS = 8
_CIRCLE = ["leader", "band"]
_SIGNED = "node long, bitmap binary"
_DESCRIPTION = "doc_id long, n_shingles long, n_own long, digest string, is_stored boolean, anchors array<long>, shingles binary"


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents by Jaccard similarity, returning ``doc_id``, ``n_shingles`` and ``component_id`` per input row.

    Each text becomes a set of 64-bit hashes of its ``width``-word shingles, with A-Z lowercased. A shorter text
    yields a single shingle. Two rows are linked if their Jaccard similarity is at least ``threshold`` (inclusive),
    and ``component_id`` is the minimum id in the row's connected component.

    NULL or blank texts have no shingles and are never linked. Long texts are not truncated. Duplicate rows and ids
    are each compared on their own text and all returned. Rows with a NULL id are linked as usual, and a cluster with
    only NULL ids has a NULL ``component_id``. Other columns are ignored; empty input returns an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    with Workspace("jaccard") as workspace:
        metadata = workspace.store(
            _compute_set_metadata(
                select_id_and_text(docs, id_column, text_column), width, ratio
            )
        )
        singletons = metadata.filter("digest IS NULL")
        candidates = metadata.filter("digest IS NOT NULL")

        # Collapse exact duplicates into one node so that each distinct text is compared only once.
        stored_node = "min(node) FILTER (WHERE is_stored)"
        nodes = workspace.store(
            aggregate(candidates, ["digest"], node=stored_node, first_id="min(doc_id)")
        )
        sets = candidates.filter("is_stored")
        members = workspace.store(
            _build_candidate_groups(sets.join(nodes, "node", "semi"), ratio, workspace)
        )
        clusters = workspace.store(
            with_component_ids(
                nodes, _link_candidates(members, sets, ratio, workspace), workspace
            )
        )

        linked = balanced_join(
            candidates.select("doc_id", "n_shingles", "digest"),
            clusters,
            ["digest"],
            "doc_id",
        )
        unlinked = select(singletons, "doc_id", "n_shingles", component_id="doc_id")
        return workspace.keep(unlinked.union(linked.select(unlinked.columns)))


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each ``cluster_by_jaccard`` cluster, with all its columns.

    Documents are dropped by id, so rows with a NULL id are kept, as are all texts whose id is the minimum of any
    cluster. Rows with the same id and text are deduplicated. Blank texts are never linked and are kept.
    """
    clusters = cluster_by_jaccard(docs, width, threshold, id_column, text_column)
    by_id = aggregate(
        clusters.dropna(),
        ["doc_id"],
        follows="every(doc_id != component_id)",
        n_rows="count(*)",
    )
    flagged = materialize(by_id.filter("follows OR n_rows > 1"), "copies")
    repeated_ids = flagged.filter("NOT follows").select("doc_id").toDF(id_column)
    unique_docs = docs.join(
        flagged.select("doc_id").toDF(id_column), id_column, "anti"
    ).to(docs.schema)
    if repeated_ids.isEmpty():
        return unique_docs
    # Deduplicate only the rows whose id occurs more than once, using a digest of the text as the key.
    repeated = docs.join(repeated_ids, id_column, "semi").to(docs.schema)
    keyed = repeated.select(id_column, sha2(col(text_column), 256), struct("*")).toDF(
        "id", "digest", "document"
    )
    return unique_docs.union(
        keyed.dropDuplicates(["id", "digest"]).select("document.*")
    )


def _compute_set_metadata(docs: DataFrame, width: int, ratio: Fraction) -> DataFrame:
    """Compute each row's set size and, unless too many shingles are unique to it, its digest, prefix and sorted set."""
    blocks = BlockedDocuments.of(docs)
    key_bits = min(63, blocks.n_bytes.bit_length() + _SPARE_RARITY_BITS)

    def count_shingles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(
            _build_shingle_sets(rows["text"], width)[0] >> (64 - key_bits),
            return_counts=True,
        )
        return keys, counts[:, None]

    def compute_metadata(rows: pa.Table, totals: np.ndarray) -> Columns:
        shingles, offsets = _build_shingle_sets(rows["text"], width)
        doc_freqs = totals[
            np.unique(shingles >> (64 - key_bits), return_inverse=True)[1]
        ]
        return rows["doc_id"], *_compute_batch_metadata(
            shingles, offsets, doc_freqs, ratio
        )

    metadata = blocks.apply(
        compute_metadata, _DESCRIPTION, blocks.totals(count_shingles, key_bits)
    )
    return metadata.withColumn("node", monotonically_increasing_id())


def _build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = Words.of(pc.ascii_lower(texts)).shingles(width)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[offsets < len(shingles)]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _compute_batch_metadata(
    shingles: np.ndarray, offsets: np.ndarray, holders: np.ndarray, ratio: Fraction
) -> Columns:
    sizes = np.diff(offsets)
    prefix_lengths = sizes - ceil_fraction(sizes, ratio) + 1
    n_unique = row_sums(holders == 1, offsets)
    digests = np.full(len(sizes), None, object)
    first_row_by_digest: dict[str, int] = {}
    for row in np.flatnonzero((n_unique < prefix_lengths) & (sizes > 0)):
        digests[row] = xxhash.xxh3_128_hexdigest(
            shingles[offsets[row] : offsets[row + 1]]
        )
        first_row_by_digest.setdefault(digests[row], row)

    is_stored = np.zeros(len(sizes), bool)
    prefixes = [np.empty(0, np.uint64)]
    for row in first_row_by_digest.values():
        is_stored[row] = True
        by_frequency = offsets[row] + np.argsort(
            holders[offsets[row] : offsets[row + 1]], kind="stable"
        )
        prefixes.append(shingles[by_frequency[n_unique[row] : prefix_lengths[row]]])
    return (
        sizes,
        n_unique,
        digests,
        is_stored,
        to_list_array(
            np.concatenate(prefixes).view(np.int64),
            lengths_to_offsets((prefix_lengths - n_unique) * is_stored),
        ),
        to_binary(
            shingles[np.repeat(is_stored, sizes)], lengths_to_offsets(sizes * is_stored)
        ),
    )


def _build_candidate_groups(
    sets: DataFrame, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    """Assign sets to candidate groups. Bands are powers of two; a set also joins those of smaller possible matches."""
    min_match_size = f"(n_shingles * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    bands = f"explode(sequence(length(bin({min_match_size})), length(bin(n_shingles))))"
    banded = workspace.store(
        select(sets, "node", "n_shingles", "n_own", "anchors", band=bands)
    )
    postings = select(
        banded, "node", "n_shingles", "n_own", "band", anchor="explode(anchors)"
    )
    leaders = (
        aggregate(postings, ["band", "anchor"], leader="min(node)", n="count(*)")
        .filter("n > 1")
        .drop("n")
    )
    joined = balanced_join(
        postings, workspace.store(leaders), ["band", "anchor"], "node"
    )
    return joined.select(*_CIRCLE, "node", "n_shingles", "n_own").distinct()


def _link_candidates(
    members: DataFrame, sets: DataFrame, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    """Link similar candidates and return the component root of each linked node.

    A group too large for one tile is hash-partitioned across tiles, and a sample of its members, the *bridges*, is
    assigned a second time. This pass alone connects a large cluster of near-duplicates in linear time. A second pass
    then compares only the pairs that are still disconnected and could match.
    """
    tile_weight = int(
        members.sparkSession.conf.get(TILE_SHINGLES_SETTING, str(_TILE_SHINGLES))
    )

    def find_exact_links(assignments: DataFrame) -> DataFrame:
        return workspace.store(
            _find_links_by_tile(
                assignments,
                sets.select("node", "shingles"),
                partial(links_in_tile, ratio=ratio),
            )
        )

    partition_counts = aggregate(
        members, _CIRCLE, n_parts=f"ceil(sum({_WEIGHT}) / {tile_weight})"
    )
    oversized_groups = workspace.store(partition_counts.filter("n_parts > 1"))
    with_counts = balanced_join(members, oversized_groups, _CIRCLE, "node", "left")
    is_bridge = f"n_parts > 1 AND pmod(xxhash64(node, 'bridge'), {tile_weight}) < {_BRIDGES_PER_TILE} * {_WEIGHT}"
    replicated = with_columns(
        with_counts, deal=f"explode(if({is_bridge}, array(0, 1), array(0)))"
    )
    tile = "xxhash64(leader, band, deal, pmod(xxhash64(node, deal), n_parts))"
    links = find_exact_links(
        workspace.store(
            select(replicated, "node", "n_shingles", tile=tile, root="node")
        )
    )
    roots = find_component_roots(links, workspace)
    if oversized_groups.isEmpty():
        return roots

    oversized_members = select(
        with_counts.filter("n_parts > 1"), *_CIRCLE, "n_shingles", "n_own", root="node"
    )
    with_roots = workspace.store(
        replace_with_roots(
            oversized_members, "root", roots, "leader"
        ).withColumnRenamed("old_root", "node")
    )
    candidates = _split_by_bitmaps(
        with_roots, sets, ratio, _BITMAP_TILE_FACTOR * tile_weight, workspace
    )
    if candidates.isEmpty():
        return roots
    new_links = find_exact_links(
        workspace.store(
            _assign_remaining_tiles(candidates, ratio, tile_weight, workspace)
        )
    )
    return (
        roots
        if new_links.isEmpty()
        else find_component_roots(roots.toDF("a", "b").union(new_links), workspace)
    )


def _find_links_by_tile(
    assignments: DataFrame,
    nodes: DataFrame,
    find_links: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Join the tile assignments to ``nodes`` and apply ``find_links`` to each tile."""
    tiles = balanced_join(assignments, nodes, ["node"], "tile").drop("node")
    return map_groups(tiles, ["tile"], ["n_shingles"], find_links, "a long, b long")


def _split_by_bitmaps(
    members: DataFrame,
    sets: DataFrame,
    ratio: Fraction,
    tile_weight: int,
    workspace: Workspace,
) -> DataFrame:
    """Split candidate groups into the subgroups connected by the bitmap filter, dropping members it rules out.

    Every true link passes the filter, so none crosses subgroups. Pages built from the same few passages can inflate
    a group without being similar; this step splits them into subgroups that fit in a tile.
    """
    assignments = workspace.store(
        _assign_remaining_tiles(members, ratio, tile_weight, workspace)
    )
    if assignments.isEmpty():
        return members.filter("false")
    arrays = sets.select("node", "shingles")
    signatures = map_slices(
        arrays,
        "shingles",
        lambda rows: (rows["node"], build_packed_signatures(rows["shingles"])),
        _SIGNED,
    )
    subgroups = find_component_roots(
        _find_links_by_tile(
            assignments, signatures, partial(possible_links_in_tile, ratio=ratio)
        ),
        workspace,
    )
    grouped = balanced_join(
        members, subgroups.toDF("root", "group_root"), ["root"], "node"
    )
    return workspace.store(
        with_columns(grouped, leader="xxhash64(leader, group_root)").drop("group_root")
    )


def _assign_remaining_tiles(
    members: DataFrame, ratio: Fraction, tile_weight: int, workspace: Workspace
) -> DataFrame:
    """Assign tiles so that every pair in a candidate group shares one, except pairs that need no comparison.

    A pair can be skipped if both members are ``inside`` (already in the group's largest component) or both ``loose``
    (too many unique shingles to be the smaller side of a link, such as pages that share little but a template).
    """
    components = aggregate(members, [*_CIRCLE, "root"], weight=f"sum({_WEIGHT})")
    largest = workspace.store(
        aggregate(components, _CIRCLE, largest="max_by(root, weight)")
    )
    min_overlap = 2 * ratio / (1 + ratio)
    is_loose = f"(n_shingles - n_own) * {min_overlap.denominator} < n_shingles * {min_overlap.numerator}"
    kind = f"CASE WHEN root = largest THEN 'inside' WHEN {is_loose} THEN 'loose' ELSE 'open' END"
    members = workspace.store(
        with_columns(balanced_join(members, largest, _CIRCLE, "node"), kind=kind)
    )

    # Partitions are numbered by kind in this order. Only 'open' partitions are paired with their own kind.
    partition_counts = {
        f"n_{name}": f"ceil(sum(if(kind = '{name}', {_WEIGHT}, 0)) / {tile_weight})"
        for name in ("open", "inside", "loose")
    }
    assignments = select(
        balanced_join(
            members,
            workspace.store(aggregate(members, _CIRCLE, **partition_counts)),
            _CIRCLE,
            "node",
        ),
        "*",
        own_first="CASE kind WHEN 'open' THEN 0 WHEN 'inside' THEN n_open ELSE n_open + n_inside END",
        own_count="CASE kind WHEN 'open' THEN n_open WHEN 'inside' THEN n_inside ELSE n_loose END",
        skipped="if(kind = 'open', 0, own_count)",
        n_partners="n_open + n_inside + n_loose - skipped",
    )
    assignments = with_columns(
        with_columns(
            assignments.filter("n_partners > 0"),
            nth="explode(sequence(0, n_partners - 1))",
        ),
        part="own_first + pmod(xxhash64(node), own_count)",
        other="nth + if(nth >= own_first, skipped, 0)",
    )
    tile = "xxhash64(leader, band, least(part, other), greatest(part, other))"
    # Every tile also compares pairs within each partition, so a partition needs its own tile only if it is in no other.
    return select(
        assignments.filter("part != other OR n_partners = 1"),
        "node",
        "n_shingles",
        tile=tile,
        root="root",
    )
