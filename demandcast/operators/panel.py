"""The panel: train and score rows in one DataFrame, tagged by ``split`` and keyed by ``(split, row_id)``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from demandcast.config import CALENDAR, Calendar
from demandcast.functions import clock, geohash
from demandcast.functions.numeric import nan_to_null
from demandcast.functions.sql import double, quoted, text, with_columns
from demandcast.sources.schemas import CATEGORIES

# Fill values for missing categorical and numeric features.
MISSING_TEXT = "Missing"
MISSING_NUMBER = -1.0

IS_TRAIN = "split = 'train'"
IS_SCORE = "split = 'score'"
PREFIX_LENGTHS = {"gh_p3": 3, "gh_p4": 4, "gh_p5": 5}
LOCATION_COLUMNS = ("geohash", *PREFIX_LENGTHS)
CLOCK_COLUMNS = (
    "hour",
    "minute",
    "slot",
    *(name for unit in clock.PERIODS for name in clock.cyclical_encoding(unit)),
)


def union_splits(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Tag the train and score rows with their split and union them by column name."""
    return _tag_split(train_df, "train").unionByName(
        _tag_split(score_df, "score"), allowMissingColumns=True
    )


def with_time(df: DataFrame) -> DataFrame:
    """Add ``hour``, ``minute`` and the quarter-hour ``slot`` from ``time_text``."""
    parsed_df = with_columns(
        df, hour=clock.parse_hour("time_text"), minute=clock.parse_minute("time_text")
    )
    return with_columns(parsed_df, slot=clock.to_slot("hour", "minute"))


def with_cyclical_features(
    df: DataFrame, units: Iterable[str] = tuple(clock.PERIODS)
) -> DataFrame:
    """Add the sine and cosine of each time unit."""
    return with_columns(
        df,
        **{
            name: expr
            for unit in units
            for name, expr in clock.cyclical_encoding(unit).items()
        },
    )


def with_geohash_prefixes(df: DataFrame) -> DataFrame:
    """Add the geohash prefixes of the cell's parent regions. ``gh_p4`` is referred to as the area."""
    return with_columns(
        df,
        **{
            name: geohash.prefix("geohash", length)
            for name, length in PREFIX_LENGTHS.items()
        },
    )


def build_panel(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Union both splits and add the time and location keys that features group by."""
    return with_geohash_prefixes(with_time(union_splits(train_df, score_df)))


def build_split_panel(df: DataFrame, split: str) -> DataFrame:
    """Build a panel from a single split, either ``train`` or ``score``."""
    return with_geohash_prefixes(with_time(_tag_split(df, split)))


def fill_categories(df: DataFrame, columns: Iterable[str] = CATEGORIES) -> DataFrame:
    """Replace NULL with ``Missing``, leaving all other strings unchanged."""
    return with_columns(
        df,
        **{
            name: f"coalesce(string({quoted(name)}), {text(MISSING_TEXT)})"
            for name in columns
        },
    )


def numeric_feature_expr(expr: str) -> str:
    """Return a SQL expression that casts to double, with -1 for NULL, NaN or unparseable values."""
    return f"coalesce({nan_to_null(f'try_cast({expr} AS DOUBLE)')}, {double(MISSING_NUMBER)})"


def fill_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return with_columns(
        df, **{name: numeric_feature_expr(quoted(name)) for name in columns}
    )


def get_reference_day_rows(
    panel: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the train rows of the reference day."""
    return panel.filter(f"{IS_TRAIN} AND {calendar.on_reference_day}")


def mean_demand(df: DataFrame) -> float | None:
    """Return the global label mean, used as the prior for encodings and the fallback for history features."""
    return df.selectExpr("avg(demand)").first()[0]


def _tag_split(df: DataFrame, split: str) -> DataFrame:
    """Add the ``split`` column, and set the label of score rows to NULL to prevent target leakage."""
    return with_columns(
        df, split=text(split), demand="demand" if split == "train" else double(None)
    )
