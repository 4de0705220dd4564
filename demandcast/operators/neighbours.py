"""Great-circle k-nearest-neighbour search over cells, using joins down a hierarchy of geohash tiles.

A tile groups the cells that share a geohash bit prefix and stores their count and 3D bounding box. At each
level, a tile's search radius is the distance within which all its cells are guaranteed enough neighbours,
and candidate tiles beyond that radius are pruned. The next level pairs only the children of the remaining
pairs. A tile has at most 64 children, so there are no hot keys. Dense areas get small radii and remote cells
get large ones, with no cap on distance or candidate count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandcast.functions.geohash import (
    CELL_BITS,
    geohash_to_int,
    haversine,
    unit_vector,
)
from demandcast.functions.sql import aggregate, double, select
from demandcast.scale.scratch import materialize

NUM_NEIGHBOURS = 8
TIE_TOLERANCE_RADIANS = 1e-12

# Geohash prefix length in bits at each tile level, from coarsest to finest.
_TILE_BITS = (6, 12, 18, 23, 27)
# The search starts at the finest level with at most this many tiles, all treated as children of a single root.
_MAX_TOP_TILES = 256
# Added to every radius so that neither rounding nor a tie for the k-th rank can drop a neighbour.
_DISTANCE_TOLERANCE = 1e-10
# On the two finest levels, where most of the work happens, approximate search estimates a tile's distance
# by interpolating this fraction of the way from its minimum to its maximum distance.
_APPROX_RADIUS_FACTOR = 0.6


def find_nearest_cells(
    cells_df: DataFrame, k: int = NUM_NEIGHBOURS, *, exact: bool = True
) -> DataFrame:
    """Return the k-NN graph ``(geohash, place, neighbour, dist)`` of distinct cells with ``geohash``, ``lat`` and ``lon``.

    ``dist`` is the great-circle distance in radians. Distances within 1e-12 are ties, broken by the smaller
    geohash. With ``k`` or fewer cells, each lists all the others. ``exact=False`` uses tighter radii: it
    compares fewer cells and still returns ``k`` neighbours each, but a few may not be the true nearest.
    """
    coordinates_df = select(
        cells_df,
        "geohash",
        "lat",
        "lon",
        code=geohash_to_int("geohash"),
        **unit_vector("lat", "lon"),
    )
    points_df = materialize(coordinates_df, "cells")
    pairs_df, parent_bits = None, 0
    for bits in _levels(points_df):
        candidates_df = _expand_tile_pairs(
            pairs_df, _build_tiles(points_df, bits, parent_bits)
        )
        radius_factor = (
            _APPROX_RADIUS_FACTOR if not exact and bits in _TILE_BITS[-2:] else 1.0
        )
        pairs_df = _prune_by_radius(candidates_df, k, radius_factor)
        parent_bits = bits
    leaves_df = select(
        points_df, "*", parent=f"shiftright(code, {CELL_BITS - parent_bits})"
    )
    return _select_k_nearest(_expand_tile_pairs(pairs_df, leaves_df), k)


def _levels(points_df: DataFrame) -> tuple[int, ...]:
    count_exprs = [
        f"approx_count_distinct(shiftright(code, {CELL_BITS - bits}), 0.1D)"
        for bits in _TILE_BITS
    ]
    eligible_levels = [
        level
        for level, n_tiles in enumerate(points_df.selectExpr(*count_exprs).first())
        if n_tiles <= _MAX_TOP_TILES
    ]
    return _TILE_BITS[max(eligible_levels) :]


def _build_tiles(points_df: DataFrame, bits: int, parent_bits: int) -> DataFrame:
    bbox_exprs = {
        f"{axis}_{bound}": f"{bound}({axis})"
        for axis in "xyz"
        for bound in ("min", "max")
    }
    tiles_df = aggregate(
        select(points_df, "*", tile=f"shiftright(code, {CELL_BITS - bits})"),
        ["tile"],
        n="count(*)",
        **bbox_exprs,
    )
    return select(tiles_df, "*", parent=f"shiftright(tile, {bits - parent_bits})")


def _expand_tile_pairs(pairs_df: DataFrame | None, children_df: DataFrame) -> DataFrame:
    """Expand tile pairs into pairs of their children, prefixing query columns with ``q_`` and candidates with ``c_``.

    Pairs are repartitioned by the query parent before the fan-out to its children,
    so the largest intermediate result is ranked within its partition and never shuffled.
    """
    queries_df, candidates_df = (
        select(children_df, **{f"{side}_{name}": name for name in children_df.columns})
        for side in "qc"
    )
    parent_candidates_df = (
        select(candidates_df, "*", q_parent="c_parent")
        if pairs_df is None
        else pairs_df.join(candidates_df, "c_parent")
    )
    return parent_candidates_df.repartition("q_parent").join(queries_df, "q_parent")


def _prune_by_radius(
    candidates_df: DataFrame, k: int, radius_factor: float
) -> DataFrame:
    """Keep candidate tiles whose minimum distance is within the radius needed to cover ``k`` other cells."""
    min_deltas = [
        f"greatest(0D, c_{axis}_min - q_{axis}_max, q_{axis}_min - c_{axis}_max)"
        for axis in "xyz"
    ]
    max_deltas = [
        f"greatest(c_{axis}_max - q_{axis}_min, q_{axis}_max - c_{axis}_min)"
        for axis in "xyz"
    ]
    distances_df = select(
        candidates_df,
        "q_parent",
        "q_tile",
        "c_tile",
        "c_n",
        near=_euclidean_norm_expr(min_deltas),
        far=_euclidean_norm_expr(max_deltas),
    )
    distances_df = select(
        distances_df, "*", reach=f"near + {double(radius_factor)} * (far - near)"
    ).drop("far")

    window_spec = (
        "PARTITION BY q_parent, q_tile ORDER BY reach ROWS UNBOUNDED PRECEDING"
    )
    running_counts_df = select(distances_df, "*", held=f"sum(c_n) OVER ({window_spec})")
    radii_df = select(
        running_counts_df,
        "*",
        radius=f"min(if(held > {k}, reach, NULL)) OVER ({window_spec})",
    )
    within_radius_df = radii_df.filter(
        f"radius IS NULL OR near <= radius + {double(_DISTANCE_TOLERANCE)}"
    )
    return select(within_radius_df, q_parent="q_tile", c_parent="c_tile")


def _select_k_nearest(candidates_df: DataFrame, k: int) -> DataFrame:
    """Prefilter candidates by chord distance, then rank the remainder by haversine distance and keep the top ``k``."""
    chord_expr = _euclidean_norm_expr([f"(c_{axis} - q_{axis})" for axis in "xyz"])
    chords_df = select(
        candidates_df.filter("q_geohash != c_geohash"), "*", chord=chord_expr
    )
    partition_clause = "PARTITION BY q_parent, q_geohash"
    cutoffs_df = select(
        chords_df,
        "*",
        cut=f"nth_value(chord, {k}) OVER ({partition_clause} ORDER BY chord ROWS UNBOUNDED PRECEDING)",
    )
    shortlist_df = cutoffs_df.filter(
        f"cut IS NULL OR chord <= cut + {double(_DISTANCE_TOLERANCE)}"
    )

    distances_df = select(
        shortlist_df,
        "q_parent",
        "q_geohash",
        "c_geohash",
        dist=haversine("q_lat", "q_lon", "c_lat", "c_lon"),
    )
    distance_window = f"{partition_clause} ORDER BY dist, c_geohash"
    deltas_df = select(
        distances_df, "*", step=f"dist - lag(dist, 1, 0D) OVER ({distance_window})"
    )
    tie_groups_df = select(
        deltas_df,
        "*",
        tier=f"sum(int(step > {double(TIE_TOLERANCE_RADIANS)})) OVER ({distance_window})",
    )
    rank_expr = f"row_number() OVER ({partition_clause} ORDER BY tier, c_geohash)"
    return select(
        tie_groups_df,
        geohash="q_geohash",
        place=rank_expr,
        neighbour="c_geohash",
        dist="dist",
    ).filter(f"place <= {k}")


def _euclidean_norm_expr(components: list[str]) -> str:
    return (
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )
