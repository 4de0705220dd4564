"""End-to-end job that ingests raw CSV deliveries and publishes a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandcast.config import CALENDAR, Calendar
from demandcast.functions.sql import aggregate, with_columns
from demandcast.models.settings import FULL, ModelSet
from demandcast.models.training import TrainingData, predict_forecast
from demandcast.operators.levels import with_cell_mean
from demandcast.operators.panel import IS_SCORE, IS_TRAIN
from demandcast.plans.features import baseline_features
from demandcast.plans.ingest import DeliveryStore
from demandcast.plans.results import JobResult, publish_forecast
from demandcast.reporting import Report
from demandcast.scale.running import with_running_totals
from demandcast.scale.scratch import materialize
from demandcast.sources.schemas import SCORE_PANEL, TRAIN_PANEL


def run_from_deliveries(
    lines: DataFrame,
    output_path: str,
    models: ModelSet = FULL,
    calendar: Calendar = CALENDAR,
) -> JobResult:
    """Ingest numbered lines, train on all stored train rows, and publish a forecast.

    The store is at ``<output_path>/deliveries`` and the forecast at ``<output_path>/forecast``. Rejected lines stay
    in the store's quarantine. Exact duplicates are dropped, but distinct rows that share an id are all kept, and
    predictions are averaged per score id. The job fails if there are no train rows.
    """
    store = DeliveryStore(lines.sparkSession, f"{output_path}/deliveries")
    report = Report()
    store.load(lines)
    total_exprs = {name: f"sum({name})" for name in ("n_accepted", "n_rejected")}
    report.add_summary(
        "deliveries", aggregate(store.files(), n_files="count(*)", **total_exprs)
    )

    # Features and models require unique row ids, so assign a surrogate key.
    numbered_df = with_running_totals(
        store.accepted().drop("file_name").distinct(),
        ["split"],
        [*TRAIN_PANEL],
        place="1",
    )
    panel = materialize(
        with_columns(numbered_df, delivered_id="row_id", row_id="place"), "panel"
    )
    train = panel.filter(IS_TRAIN).select(*TRAIN_PANEL)
    score = panel.filter(IS_SCORE)

    feature_table = baseline_features(
        train, score.select(*SCORE_PANEL), calendar, hide_label=True
    ).stored()
    training_data = TrainingData(feature_table.rows, feature_table.features)
    predictions_df = predict_forecast(
        [training_data.fit(models.sampled)], training_data.unlabelled
    )
    joined_df = with_cell_mean(
        score.select("row_id", "delivered_id", "geohash"), train
    ).join(predictions_df, "row_id")
    averaged_df = aggregate(
        joined_df, ["delivered_id"], cell_mean="avg(cell_mean)", demand="avg(demand)"
    )
    forecast = materialize(
        averaged_df.withColumnRenamed("delivered_id", "row_id"), "forecast"
    )
    return publish_forecast(forecast, f"{output_path}/forecast", report)
