"""Spatial features: cell coordinates, offsets from the data's centroid, and demand in neighbouring cells."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandcast.config import CALENDAR, Calendar
from demandcast.functions import geohash
from demandcast.functions.numeric import group_mean
from demandcast.functions.sql import aggregate, double, select, with_columns
from demandcast.operators.neighbours import NUM_NEIGHBOURS, find_nearest_cells
from demandcast.operators.tallies import to_partial_aggregates
from demandcast.scale.lookup import Lookup

OFFSET_COLUMNS = ("gh_dlat", "gh_dlon", "gh_dist_centroid")
POSITION_COLUMNS = ("gh_lat", "gh_lon", *OFFSET_COLUMNS)

# Added to distances to avoid division by zero in inverse-distance weights.
MIN_DISTANCE = 1e-6


def get_distinct_cells(panel: DataFrame) -> DataFrame:
    return panel.select("geohash").filter("geohash IS NOT NULL").distinct()


def with_geometry(cells_df: DataFrame) -> DataFrame:
    """Add the centre, half-extents and distance from (0, 0) in degrees. Supports geohashes of any length."""
    validated_df = with_columns(
        cells_df, geohash=geohash.validate_geohash("geohash", length=None)
    )
    decoded_df = select(validated_df, "*", **geohash.decode("geohash", length=None))
    return select(decoded_df, "*", lat_lon_norm="sqrt(lat * lat + lon * lon)")


def with_position(df: DataFrame) -> DataFrame:
    """Add ``gh_lat`` and ``gh_lon`` to panel rows. Decoding six characters per row is cheaper than a join."""
    centre = geohash.decode("_cell")
    validated_df = with_columns(df, _cell=geohash.validate_geohash("geohash"))
    return with_columns(validated_df, gh_lat=centre["lat"], gh_lon=centre["lon"]).drop(
        "_cell"
    )


def build_split_centroid_lookup(positions_df: DataFrame) -> Lookup:
    """Build a lookup of offsets from each split's centroid, weighting cells by their row count."""
    mean_exprs = {
        f"_mean_{axis}": f"sum(gh_{axis} * _rows) / sum(_rows)"
        for axis in ("lat", "lon")
    }
    centroids_df = aggregate(
        to_partial_aggregates(positions_df), ["split"], **mean_exprs
    )
    return Lookup(
        "split",
        centroids_df,
        _offset_exprs("(gh_lat - _mean_lat)", "(gh_lon - _mean_lon)"),
        bounded=True,
    )


def with_cell_centroid(cells_df: DataFrame) -> DataFrame:
    """Add offsets from the unweighted centroid of the distinct cells."""
    lat, lon = cells_df.selectExpr("avg(lat)", "avg(lon)").first()
    return select(
        cells_df,
        "*",
        **_offset_exprs(f"(lat - {double(lat)})", f"(lon - {double(lon)})"),
    )


def compute_cell_levels(panel: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return every cell in either split with its geometry and ``level`` (mean reference-day demand, or NULL)."""
    level_expr = group_mean(f"if({calendar.on_reference_day}, demand, NULL)")
    return with_geometry(aggregate(panel, ["geohash"], level=level_expr))


def neighbour_columns(calendar: Calendar = CALENDAR) -> list[str]:
    return [
        *(f"knn_{calendar.prefix}_{name}" for name in ("mean", "std", "wmean")),
        "knn_high_neighbours",
    ]


def with_neighbour_stats(
    cells_df: DataFrame, k: int = NUM_NEIGHBOURS, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Add statistics of the ``k`` nearest neighbours' levels to the output of ``compute_cell_levels``.

    The mean, population standard deviation and inverse-distance weighted mean are NULL unless all ``k`` neighbours
    have a level. ``knn_high_neighbours`` counts the neighbours above the mean level of all cells. With fewer than
    ``k`` other cells, all four columns are NULL.
    """
    global_mean = cells_df.selectExpr(group_mean("level")).first()[0]
    edges_df = find_nearest_cells(cells_df, k).join(
        select(cells_df, "level", neighbour="geohash"), "neighbour"
    )
    weight = f"(1 / (dist + {double(MIN_DISTANCE)}))"
    level_aggs = (
        "avg(level)",
        "stddev_pop(level)",
        f"sum(level * {weight}) / sum({weight})",
    )
    stat_exprs = [f"if(count(level) = {k}, {agg}, NULL)" for agg in level_aggs]
    stat_exprs.append(
        f"if(count(*) = {k}, int(count_if(level > {double(global_mean)})), NULL)"
    )
    stats_df = aggregate(
        edges_df, ["geohash"], **dict(zip(neighbour_columns(calendar), stat_exprs))
    )
    return cells_df.join(stats_df, "geohash", "left")


def _offset_exprs(delta_lat: str, delta_lon: str) -> dict[str, str]:
    """Return SQL expressions for the offsets and Euclidean distance in degrees. Longitude does not wrap around."""
    return dict(
        zip(
            OFFSET_COLUMNS,
            (
                delta_lat,
                delta_lon,
                f"sqrt({delta_lat} * {delta_lat} + {delta_lon} * {delta_lon})",
            ),
        )
    )
