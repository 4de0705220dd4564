"""Streaming jobs for inference, prediction blending and forecast evaluation."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from demandcast.config import CALENDAR, Calendar
from demandcast.functions.losses import squared_error
from demandcast.functions.numeric import mix
from demandcast.functions.sql import aggregate, select
from demandcast.models.settings import BoostingParams
from demandcast.operators.blending import STACK_WEIGHT
from demandcast.operators.panel import with_time
from demandcast.operators.peaks import GAP_RULE, PeakRule, correct_peaks
from demandcast.operators.tallies import STDDEV, to_partial_aggregates, tally
from demandcast.plans.early_window import EarlyWindowModel, EarlyWindowTraining
from demandcast.sources.schemas import PREDICTIONS
from demandcast.sources.versions import Version, VersionedFolder
from demandcast.streaming.once import join_prediction_streams
from demandcast.streaming.tables import MergedTable

_MAX_PAGES = 2**14


class ForecastScoring(MergedTable):
    """A forecast for each incoming score row, using the early-window model saved in the job's folder."""

    @property
    def model_folder(self) -> str:
        return f"{self.folder}/model"

    def train_once(
        self, train_df: DataFrame, params: BoostingParams, calendar: Calendar = CALENDAR
    ) -> None:
        """Fit and save the model, unless a saved model already exists."""
        if VersionedFolder(self.spark, self.model_folder).latest() is None:
            EarlyWindowTraining.of(train_df, calendar).fit(params).save(
                self.model_folder
            )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self._model.forecast(batch_df, vectorised=True)

    @cached_property
    def _model(self) -> EarlyWindowModel:
        return EarlyWindowModel.load(self.spark, self.model_folder)


class BlendedPredictions(MergedTable):
    """The blended, peak-corrected forecast per id, appended once both its stack and specialist predictions arrive.

    The rule must define a gap, because an unbounded stream has no final quantile.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, rule: PeakRule = GAP_RULE
    ) -> None:
        if rule.gap is None:
            raise ValueError("a streaming peak rule needs a gap")
        super().__init__(spark, folder)
        self.rule = rule

    def transform(self, stack_df: DataFrame, specialist_df: DataFrame) -> DataFrame:
        joined_df = join_prediction_streams(
            {"stack": stack_df, "specialist": specialist_df}
        )
        blended_df = select(
            joined_df, "*", base=mix("stack", "specialist", STACK_WEIGHT)
        )
        return select(correct_peaks(blended_df, self.rule), *PREDICTIONS)


class ForecastAccuracy(MergedTable):
    """A published forecast's bias, MSE and R-squared per hour of day, over the labels received so far.

    The forecast is written once to the job's folder, partitioned by id range (``page``), so that each batch
    reads only the partitions that match its labels.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        forecast: DataFrame,
        score: DataFrame,
        page_rows: int = 2**22,
    ) -> None:
        super().__init__(spark, folder)
        self._forecast = forecast
        self._score = score
        self._page_rows = page_rows

    def changes(self, labels_df: DataFrame, batch_id: int) -> DataFrame:
        pages = [
            page
            for (page,) in labels_df.selectExpr(self._paged.notes["page"])
            .distinct()
            .collect()
        ]
        forecast_df = self.spark.read.schema(
            "row_id long, hour int, prediction double, page int"
        ).parquet(self._paged.path)
        joined_df = labels_df.join(
            forecast_df.filter(forecast_df.page.isin(pages)), "row_id"
        )
        return self.merge(
            select(
                to_partial_aggregates(joined_df),
                "*",
                error="prediction - demand",
                squared=squared_error(),
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return tally(df, ["hour"], "error", "squared")

    def present(self, merged_df: DataFrame) -> DataFrame:
        error_aggs = {
            "bias": "sum(error) / sum(_rows)",
            "mse": "sum(squared) / sum(_rows)",
        }
        hourly_df = aggregate(
            merged_df, ["hour"], n_rows="sum(_rows)", **error_aggs, deviation=STDDEV
        )
        unexplained_ratio = (
            "try_divide(mse * n_rows, deviation * deviation * (n_rows - 1))"
        )
        return select(
            hourly_df,
            "hour",
            "n_rows",
            *error_aggs,
            r2=f"if(deviation = 0, double(mse = 0), 1 - {unexplained_ratio})",
        )

    @cached_property
    def _paged(self) -> Version:
        versioned_folder = VersionedFolder(self.spark, f"{self.folder}/forecast")
        if versioned_folder.latest() is None:
            n_rows, min_id, max_id = (
                self._score.selectExpr("count(*)", "min(row_id)", "max(row_id)")
                .fillna(0)
                .first()
            )
            n_pages = min(n_rows // self._page_rows + 1, _MAX_PAGES)
            page_expr = f"int(width_bucket(row_id, {min_id}D, {math.nextafter(max_id + 1, math.inf)}D, {n_pages}))"
            hours_df = select(with_time(self._score), "row_id", "hour", page=page_expr)
            forecast_df = hours_df.join(
                select(self._forecast, "row_id", prediction="demand"), "row_id"
            )
            with versioned_folder.publish(page=page_expr) as version:
                forecast_df.hint("rebalance", "page").write.partitionBy("page").parquet(
                    version.path, mode="append"
                )
        return versioned_folder.current()
