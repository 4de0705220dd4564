"""Tests for the tile-based nearest-neighbour search, checked against brute force on edge-case layouts."""

import random

import numpy as np
import pytest

from demandcast.functions.geohash import ALPHABET
from demandcast.operators.neighbours import find_nearest_cells
from demandcast.operators.panel import build_panel
from demandcast.operators.spatial import (
    compute_cell_levels,
    neighbour_columns,
    with_geometry,
    with_neighbour_stats,
)
from demandcast.queries.spatial import cell_dimension, nearest_cells_approx
from tests.helpers import make_df, reading, score_rows, train_rows

GRID_SIZE = 2**15


def geohash_at(grid_x, grid_y):
    """Return the six-character geohash at the given column and row of the global grid."""
    bits = "".join(
        x + y for x, y in zip(f"{grid_x % GRID_SIZE:015b}", f"{grid_y:015b}")
    )
    return "".join(
        ALPHABET[int(bits[start : start + 5], 2)] for start in range(0, 30, 5)
    )


def town(grid_x, grid_y, width, height):
    return [
        geohash_at(grid_x + x, grid_y + y) for x in range(width) for y in range(height)
    ]


def make_cell_layouts():
    rng = random.Random(5)
    return {
        "seams": [
            *town(-6, 20_000, 12, 9),
            *town(GRID_SIZE // 2 - 5, GRID_SIZE // 2 - 5, 10, 10),
            *(
                geohash_at(rng.randrange(GRID_SIZE), GRID_SIZE - 1 - rng.randrange(3))
                for _ in range(150)
            ),
            *(geohash_at(step * GRID_SIZE // 16, 0) for step in range(16)),
            *town(900, 5000, 2, 2),
            geohash_at(25_000, 9000),
        ],
        "scattered": [
            geohash_at(rng.randrange(GRID_SIZE), rng.randrange(GRID_SIZE))
            for _ in range(700)
        ],
        "all densities": [
            geohash_at(
                9000 + int(rng.gauss(0, stddev)), 24_000 + int(rng.gauss(0, stddev))
            )
            for stddev in (3, 10, 40, 200, 1000)
            for _ in range(250)
        ],
        "nine cells": [
            geohash_at(rng.randrange(GRID_SIZE), rng.randrange(GRID_SIZE))
            for _ in range(9)
        ],
        "three cells": [
            geohash_at(0, 10),
            geohash_at(1, 10),
            geohash_at(GRID_SIZE // 2, GRID_SIZE - 11),
        ],
        "one cell": [geohash_at(5, 5)],
    }


def make_cells_df(spark, geohashes):
    return with_geometry(make_df(spark, "geohash string", zip(sorted(set(geohashes)))))


def brute_force_neighbours(cells_df):
    """Map each cell to up to 60 nearest ``(neighbour, dist)`` pairs, sorted by haversine distance, then geohash."""
    rows = cells_df.collect()
    lat, lon = np.array([(row.lat, row.lon) for row in rows]).T
    neighbours_by_cell = {}
    for row in rows:
        lon_term = (
            np.cos(np.radians(row.lat))
            * np.cos(np.radians(lat))
            * np.sin(np.radians(lon - row.lon) / 2) ** 2
        )
        dists = 2 * np.arcsin(
            np.sqrt(
                np.minimum(1, np.sin(np.radians(lat - row.lat) / 2) ** 2 + lon_term)
            )
        )
        order = np.argsort(dists)[1:]
        dense_ranks = np.cumsum(np.diff(dists[order], prepend=0) > 1e-12)
        ranked = sorted(
            (rank, rows[index].geohash, dists[index])
            for rank, index in zip(dense_ranks[:60], order[:60])
        )
        neighbours_by_cell[row.geohash] = [
            (neighbour, dist) for _, neighbour, dist in ranked
        ]
    return neighbours_by_cell


def neighbour_recall(edges, cells_df):
    expected = brute_force_neighbours(cells_df)
    assert sorted(edge[:2] for edge in edges) == [
        (cell, index + 1) for cell in sorted(expected) for index in range(8)
    ]
    assert len(
        {
            (edge.geohash, edge.neighbour)
            for edge in edges
            if edge.geohash != edge.neighbour
        }
    ) == len(edges)
    return np.mean(
        [edge.dist <= expected[edge.geohash][7][1] + 1e-12 for edge in edges]
    )


@pytest.mark.parametrize("layout", make_cell_layouts())
def test_neighbours_match_brute_force(spark, layout):
    cells_df = make_cells_df(spark, make_cell_layouts()[layout])
    expected = [
        (cell, rank, neighbour, pytest.approx(dist, rel=1e-9))
        for cell, neighbours in sorted(brute_force_neighbours(cells_df).items())
        for rank, (neighbour, dist) in enumerate(neighbours[:8], start=1)
    ]
    assert sorted(map(tuple, find_nearest_cells(cells_df).collect())) == expected


def test_neighbour_count_is_configurable(spark, as_if_large):
    cells_df = make_cells_df(spark, make_cell_layouts()["seams"])
    expected = {
        (cell, neighbour)
        for cell, neighbours in brute_force_neighbours(cells_df).items()
        for neighbour, _ in neighbours[:20]
    }
    assert {
        (edge.geohash, edge.neighbour)
        for edge in find_nearest_cells(cells_df, k=20).collect()
    } == expected


@pytest.mark.parametrize(
    "layout", ["seams", "scattered", "all densities", "nine cells"]
)
def test_approximate_search_has_high_recall(spark, layout):
    cells_df = make_cells_df(spark, make_cell_layouts()[layout])
    assert (
        neighbour_recall(find_nearest_cells(cells_df, exact=False).collect(), cells_df)
        >= 0.98
    )


def test_approximate_search_has_high_recall_on_clustered_cells(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert (
        neighbour_recall(
            nearest_cells_approx(spark, folder).collect(), cell_dimension(spark, folder)
        )
        >= 0.98
    )


def compute_neighbour_stats(spark, demand_levels):
    """Return neighbour statistics for a line of adjacent cells. Cells with a None level appear only in the score split."""
    cells = town(100, 100, len(demand_levels), 1)
    train_df = train_rows(
        spark,
        *(
            reading(level, cell)
            for cell, level in zip(cells, demand_levels)
            if level is not None
        ),
    )
    panel = build_panel(
        train_df, score_rows(spark, *(reading(cell=cell, day=49) for cell in cells))
    )
    stats = (
        with_neighbour_stats(compute_cell_levels(panel))
        .select("geohash", *neighbour_columns())
        .collect()
    )
    return [
        tuple(row[1:])
        for row in sorted(stats, key=lambda row: cells.index(row.geohash))
    ]


def test_neighbour_without_history_nulls_means_but_not_count(spark):
    stats = compute_neighbour_stats(spark, [None, 0.9, *[0.1] * 7])
    assert stats[0][0] == pytest.approx(0.2)
    assert stats[1:3] == [(None, None, None, 0), (None, None, None, 1)]


def test_neighbour_stats_are_null_with_too_few_cells(spark):
    assert compute_neighbour_stats(spark, [0.5] * 8) == [(None,) * 4] * 8
