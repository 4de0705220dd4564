"""The job result type, and helpers that publish a forecast together with its report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from demandcast.operators import candidates
from demandcast.reporting import Report
from demandcast.sources import forecast_files
from demandcast.sources.versions import VersionedFolder


@dataclass(frozen=True)
class JobResult:
    """A job's output rows, report and published path."""

    rows: DataFrame
    report: Report
    path: str


def publish_forecast(
    forecast: DataFrame,
    output_path: str,
    report: Report,
    *,
    single_file: bool = False,
    **metric_exprs: str,
) -> JobResult:
    """Publish a forecast as the new output version, and report its row count, mean demand and any extra metrics."""
    with VersionedFolder(forecast.sparkSession, output_path).publish(
        report=report.sections
    ) as version:
        metric_exprs = {"mean_demand": "avg(demand)", **metric_exprs}
        metrics = forecast_files.write_forecast(
            forecast, version.path, single_file=single_file, **metric_exprs
        )
        report.add("forecast", metrics)
    return JobResult(forecast, report, version.path)


def publish_all_candidates(
    df: DataFrame, output_path: str, report: Report, anchor: DataFrame | None = None
) -> JobResult:
    """Replace all published candidates, then read them back to summarise them and compare with ``anchor`` if given."""
    spark = df.sparkSession
    with VersionedFolder(spark, output_path).publish(report=report.sections) as version:
        forecast_files.write_candidates(df, version.path)
        written_df = forecast_files.read_candidate_folders(
            spark, version.path, [version.path]
        )
        summary = (
            candidates.summarise(written_df)
            if anchor is None
            else candidates.compare_with_anchor(written_df, anchor)
        )
        report.add_summary("candidates", summary)
    return JobResult(written_df, report, version.path)
