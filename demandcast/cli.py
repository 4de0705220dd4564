"""Command-line interface: ``python -m demandcast <job> ...``. Each job prints its report as JSON."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession

from demandcast.config import CALENDAR, Calendar
from demandcast.models.settings import MODEL_SETS
from demandcast.operators.blending import STACK_WEIGHT
from demandcast.operators.peaks import PEAK_RULE, PeakRule
from demandcast.plans import exports, final, training_jobs
from demandcast.plans.end_to_end import run_end_to_end
from demandcast.plans.from_deliveries import run_from_deliveries
from demandcast.plans.results import JobResult
from demandcast.plans.specialist import run_specialist
from demandcast.queries.catalog import discover_queries
from demandcast.session import build_session
from demandcast.sources.data_folder import DataFolder
from demandcast.sources.delivery_files import read_raw_lines, read_delivery_lines
from demandcast.sources.schemas import DEMAND_FEED, TRAIN_PANEL
from demandcast.sources.tables import publish_table
from demandcast.streaming.features import CellHistory, CellHourEncodings, EarlyProfiles
from demandcast.streaming.feed import AreaDemand, LatestReadings
from demandcast.streaming.ingest import DeliveryIngest
from demandcast.streaming.replay import MAX_FILES_PER_BATCH, read_parquet_stream

TRAINING_JOBS = {
    "baseline": training_jobs.run_baseline,
    "advanced": training_jobs.run_advanced,
    "early-window": training_jobs.run_early_window,
    "early-window-rich": training_jobs.run_early_window_rich,
    "specialist": run_specialist,
    "leafwise-model": exports.run_leafwise_export,
    "symmetric-model": exports.run_symmetric_export,
    "end-to-end": run_end_to_end,
}
STREAMED_TABLES = {
    "latest-readings": (LatestReadings, DEMAND_FEED),
    "area-demand": (AreaDemand, DEMAND_FEED),
    "early-profiles": (EarlyProfiles, TRAIN_PANEL),
    "cell-history": (CellHistory, TRAIN_PANEL),
    "encodings": (CellHourEncodings, TRAIN_PANEL),
}
_TRIGGER_INTERVAL_HELP = 'keep watching the folder, at an interval such as "1 minute"'


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("demandcast").setLevel(logging.INFO)
    print(
        json.dumps(
            args.run(build_session(args.master, dict(args.conf)), args), indent=1
        )
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="demandcast", description="Forecast demand per map cell and quarter hour."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--conf", **_key_value_arg_options("NAME=VALUE"), help="a Spark setting"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    subparser = subparsers.add_parser(
        "final", help="build the final forecast from the saved stack and specialist"
    )
    _add_input_options(subparser)
    _add_peak_options(subparser)
    subparser.set_defaults(run=_run_final)

    subparser = subparsers.add_parser(
        "save-base", help="blend the stack and the specialist into base.csv"
    )
    _add_input_options(subparser)
    subparser.add_argument("--stack-weight", type=float, default=STACK_WEIGHT)
    subparser.set_defaults(run=_run_save_base)

    subparser = subparsers.add_parser(
        "correct-peaks", help="raise any saved forecast's peaks towards a specialist"
    )
    subparser.add_argument("base")
    subparser.add_argument("specialist")
    _add_peak_options(subparser)
    subparser.set_defaults(run=_run_peak_correction)

    subparser = subparsers.add_parser(
        "sweep", help="mix a saved forecast into the anchor at several percentages"
    )
    _add_input_options(subparser)
    subparser.add_argument("output")
    subparser.add_argument(
        "--new", default="early", help="name of the saved forecast to mix in"
    )
    subparser.add_argument(
        "--percents", type=int, nargs="+", default=final.MIX_PERCENTS
    )
    subparser.set_defaults(run=_run_blend_sweep)

    subparser = subparsers.add_parser(
        "train", help="train models on train.csv and publish forecasts of test.csv"
    )
    subparser.add_argument("job", choices=TRAINING_JOBS)
    _add_input_options(subparser)
    _add_training_options(subparser)
    subparser.set_defaults(run=_run_training)

    subparser = subparsers.add_parser(
        "from-deliveries",
        help="load raw CSV deliveries, train on them and publish their forecast",
    )
    subparser.add_argument("landing")
    _add_training_options(subparser)
    subparser.set_defaults(run=_run_from_deliveries)

    subparser = subparsers.add_parser(
        "ingest", help="load the new CSV deliveries of a folder into a store"
    )
    subparser.add_argument("landing")
    subparser.add_argument("store")
    subparser.add_argument("--every", help=_TRIGGER_INTERVAL_HELP)
    subparser.set_defaults(run=_run_ingest)

    subparser = subparsers.add_parser(
        "stream",
        help="bring a table up to date from the Parquet files that land in a folder",
    )
    subparser.add_argument("table", choices=STREAMED_TABLES)
    subparser.add_argument("landing")
    subparser.add_argument("store")
    subparser.add_argument("--every", help=_TRIGGER_INTERVAL_HELP)
    subparser.set_defaults(run=_run_stream)

    subparser = subparsers.add_parser(
        "query", help="run a ready-made query over Parquet tables and publish its rows"
    )
    subparser.add_argument("name", choices=discover_queries(), metavar="name")
    subparser.add_argument("tables")
    subparser.add_argument("output")
    subparser.set_defaults(run=_run_query)
    return parser


def _key_value_arg_options(metavar: str) -> dict[str, Any]:
    def parse(argument: str) -> tuple[str, str]:
        key, separator, value = argument.partition("=")
        if not separator:
            raise ArgumentTypeError(f"expected {metavar}")
        return key, value

    return {"action": "append", "default": [], "type": parse, "metavar": metavar}


def _add_input_options(parser: ArgumentParser) -> None:
    parser.add_argument("data", help="folder of CSV inputs")
    parser.add_argument(
        "--input",
        **_key_value_arg_options("NAME=PATH"),
        help="take one input from outside the folder",
    )
    parser.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )


def _add_peak_options(parser: ArgumentParser) -> None:
    parser.add_argument("output")
    parser.add_argument("--quantile", type=float, default=PEAK_RULE.quantile)
    parser.add_argument("--coefficient", type=float, default=PEAK_RULE.coefficient)
    parser.add_argument(
        "--gap",
        type=float,
        help="correct where the specialist leads by this much, not by quantile",
    )
    parser.add_argument(
        "--saturate-from",
        type=float,
        help="set demand to 1 where the specialist reaches this",
    )
    parser.add_argument(
        "--estimate", action="store_true", help="estimate the quantile in a single scan"
    )
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="write one CSV file, through one task",
    )


def _add_training_options(parser: ArgumentParser) -> None:
    parser.add_argument("output")
    parser.add_argument("--size", choices=MODEL_SETS, default="full")
    parser.add_argument("--reference-day", type=int, default=CALENDAR.reference_day)
    parser.add_argument("--early-slots", type=int, default=CALENDAR.early_slots)
    parser.add_argument("--last-slot", type=int, default=CALENDAR.last_slot)


def _build_calendar(args: Namespace) -> Calendar:
    reference_date = CALENDAR.reference_date + timedelta(
        days=args.reference_day - CALENDAR.reference_day
    )
    return Calendar(
        args.reference_day, reference_date, args.early_slots, args.last_slot
    )


def _build_data_folder(spark: SparkSession, args: Namespace) -> DataFolder:
    return DataFolder(spark, args.data, dict(args.input), args.multiline)


def _build_peak_rule(args: Namespace) -> PeakRule:
    return PeakRule(
        args.quantile,
        args.coefficient,
        args.gap,
        args.saturate_from,
        exact=not args.estimate,
    )


def _summarize_result(result: JobResult) -> dict[str, Any]:
    return {"published": result.path, **result.report.sections}


def _run_final(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    return _summarize_result(
        final.run_final(
            _build_data_folder(spark, args),
            args.output,
            _build_peak_rule(args),
            single_file=args.single_file,
        )
    )


def _run_save_base(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    return _summarize_result(
        final.run_save_base(_build_data_folder(spark, args), args.stack_weight)
    )


def _run_peak_correction(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    paths = args.base, args.specialist, args.output
    return _summarize_result(
        final.run_peak_correction(
            spark, *paths, _build_peak_rule(args), single_file=args.single_file
        )
    )


def _run_blend_sweep(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    return _summarize_result(
        final.run_blend_sweep(
            _build_data_folder(spark, args), args.output, args.new, args.percents
        )
    )


def _run_training(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    return _summarize_result(
        TRAINING_JOBS[args.job](
            _build_data_folder(spark, args),
            args.output,
            MODEL_SETS[args.size],
            _build_calendar(args),
        )
    )


def _run_from_deliveries(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    lines_df = read_delivery_lines(spark, args.landing)
    return _summarize_result(
        run_from_deliveries(
            lines_df, args.output, MODEL_SETS[args.size], _build_calendar(args)
        )
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    job = DeliveryIngest(spark, args.store)
    job.start(
        read_raw_lines(spark, args.landing, streaming=True), every=args.every
    ).awaitTermination()
    agg_exprs = (
        "count(*) AS n_files",
        "sum(n_accepted) AS n_accepted",
        "sum(n_rejected) AS n_rejected",
    )
    return job.read().selectExpr(*agg_exprs).first().asDict()


def _run_stream(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    table_cls, schema = STREAMED_TABLES[args.table]
    stream_df = read_parquet_stream(spark, args.landing, schema, MAX_FILES_PER_BATCH)
    query = table_cls(spark, args.store).start(stream_df, every=args.every)
    query.awaitTermination()
    return {
        "recent_batch_rows": [
            progress.numInputRows for progress in query.recentProgress
        ]
    }


def _run_query(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    return {
        "published": publish_table(
            discover_queries()[args.name](spark, args.tables), args.output
        )
    }
