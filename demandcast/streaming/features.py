"""Feature tables updated incrementally from a stream of labelled rows, for use in the next forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.config import CALENDAR, Calendar
from demandcast.functions.sql import aggregate, select
from demandcast.operators.encoding import CELL_HOUR_ENCODING, smoothed_mean_expr
from demandcast.operators.history import DEFAULT_HISTORY
from demandcast.operators.panel import with_time
from demandcast.operators.profile import early_profiles
from demandcast.streaming.tables import AggregatedTable, MergedTable


class EarlyProfiles(AggregatedTable):
    """The early-window profile per cell and day, computed with the same aggregation as the batch job."""

    keys = ("geohash", "day_no")

    def __init__(
        self, spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
    ) -> None:
        super().__init__(spark, folder)
        self.calendar = calendar

    def transform(self, labelled_df: DataFrame) -> DataFrame:
        return early_profiles(with_time(labelled_df), self.calendar)


class CellHourEncodings(AggregatedTable):
    """Target encoding: the smoothed mean demand per cell and hour.

    Only sums and counts are stored. The prior changes with every batch, so it is applied at read time,
    which avoids rewriting keys that received no new rows.
    """

    keys = CELL_HOUR_ENCODING.keys

    def transform(self, labelled_df: DataFrame) -> DataFrame:
        return aggregate(
            with_time(labelled_df), self.keys, n_rows="count(*)", total="sum(demand)"
        )

    def present(self, merged_df: DataFrame) -> DataFrame:
        prior = merged_df.selectExpr("try_divide(sum(total), sum(n_rows))").first()[0]
        encoding_expr = smoothed_mean_expr(
            "total", "n_rows", CELL_HOUR_ENCODING.smoothing, prior
        )
        return select(
            merged_df, *self.keys, "n_rows", **{CELL_HOUR_ENCODING.name: encoding_expr}
        )


class CellHistory(MergedTable):
    """The lag and rolling features for each cell's next row.

    A cell's state is its row count and its latest six rows by event time, so late rows are ordered correctly.
    Both are reduced map-side before the shuffle, so a hot cell shuffles only a few rows per task.
    """

    _LATEST_FIRST = "PARTITION BY geohash ORDER BY day_no DESC, slot DESC, row_id DESC"

    def transform(self, labelled_df: DataFrame) -> DataFrame:
        return select(
            with_time(labelled_df),
            "geohash",
            "day_no",
            "slot",
            "row_id",
            "demand",
            n_rows="1L",
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Keep each cell's latest rows, storing the cell's total row count on the most recent one."""
        counts_df = aggregate(df, ["geohash"], total="sum(n_rows)")
        recent_df = (
            self._with_age(df.drop("n_rows"))
            .filter(f"age <= {DEFAULT_HISTORY.depth}")
            .join(counts_df, "geohash")
        )
        return select(
            recent_df,
            "geohash",
            "day_no",
            "slot",
            "row_id",
            "demand",
            n_rows="if(age = 1, total, 0L)",
        )

    def present(self, merged_df: DataFrame) -> DataFrame:
        lag_aggs = {
            f"back_{lag}": f"max(if(age = {lag}, demand, NULL))"
            for lag in range(1, DEFAULT_HISTORY.depth + 1)
        }
        cell_aggs = {
            "n_rows": "sum(n_rows)",
            "last_day": "min_by(day_no, age)",
            "last_slot": "min_by(slot, age)",
        }
        cells_df = aggregate(
            self._with_age(merged_df), ["geohash"], **cell_aggs, **lag_aggs
        )
        return select(
            DEFAULT_HISTORY.summarise(cells_df, list(lag_aggs)),
            "geohash",
            *cell_aggs,
            *DEFAULT_HISTORY.columns,
        )

    def _with_age(self, df: DataFrame) -> DataFrame:
        return select(df, "*", age=f"row_number() OVER ({self._LATEST_FIRST})")
