"""Command-line interface. See `python -m txnrisk --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from txnrisk.catalog import FeatureCatalog
from txnrisk.models.tuning import SearchBudget
from txnrisk.operators.calibration import METHODS
from txnrisk.operators.thresholds import ThresholdPolicy
from txnrisk.plans import (
    cleaning,
    evaluation,
    features,
    inference,
    model_run,
    preparation,
    rules,
    splits,
    training,
)
from txnrisk.rules.mining import MiningOptions
from txnrisk.session import build_session
from txnrisk.sources.output import OutputFolder
from txnrisk.streaming.alerts import raise_rule_alerts
from txnrisk.streaming.cleaning import upsert_clean_transactions
from txnrisk.streaming.inbox import FileStreamSource
from txnrisk.streaming.monitoring import monitor_scores
from txnrisk.streaming.scoring import score_messages
from txnrisk.streaming.velocity import track_card_velocity


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `txnrisk.plans` that take a `data_dir`, keyed by name."""
    return {
        name: function
        for module in (
            model_run,
            cleaning,
            splits,
            features,
            preparation,
            training,
            evaluation,
            inference,
            rules,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _options_from_args[Options](
    kind: type[Options], args: argparse.Namespace
) -> Options:
    """Build an options dataclass from CLI arguments, using its defaults for unset flags."""
    arg_values = {field.name: getattr(args, field.name) for field in fields(kind)}
    return kind(
        **{name: value for name, value in arg_values.items() if value is not None}
    )


def _run_model_command(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog = (
        FeatureCatalog.from_table(spark.read.parquet(args.catalog))
        if args.catalog
        else FeatureCatalog()
    )
    options = model_run.RunOptions(
        cross_validate=args.cross_validate,
        search=SearchBudget(n_trials=args.tune) if args.tune else None,
        exact_neighbours=not args.approximate_neighbours,
        explain=not args.no_shapley,
        calibration=args.calibration,
        multi_line=not args.single_line_csv,
        policy=_options_from_args(ThresholdPolicy, args),
        rules=_options_from_args(MiningOptions, args),
    )
    model_run.run_model(spark, args.train, args.holdout, args.out, catalog, options)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    model_run.score_delivery(
        spark, args.run, args.messages, args.out, multi_line=not args.single_line_csv
    )


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.name]
    available_kwargs = {
        "out_dir": args.out,
        "run_dir": args.run,
        "policy": _options_from_args(ThresholdPolicy, args),
        "rule_options": _options_from_args(MiningOptions, args),
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    OutputFolder(spark, args.out).write_table(
        "result", job(spark, args.data, **job_kwargs)
    ).show(truncate=40)


def _run_stream_command(spark: SparkSession, args: argparse.Namespace) -> None:
    source = FileStreamSource(args.inbox, args.files_per_batch, args.poll_every)
    if args.stream == "score":
        score_messages(spark, source, args.out, *model_run.load_run(spark, args.run))
    elif args.stream == "alerts":
        raise_rule_alerts(spark, source, args.out, spark.read.parquet(args.rules))
    else:
        jobs = {
            "clean": upsert_clean_transactions,
            "velocity": track_card_velocity,
            "monitor": monitor_scores,
        }
        jobs[args.stream](spark, source, args.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnrisk", description="Card-payment fraud analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--out", required=True, help="folder for the outputs")

    csv = argparse.ArgumentParser(add_help=False)
    csv.add_argument(
        "--single-line-csv",
        action="store_true",
        help="no value spans lines, so files can be split",
    )
    business = argparse.ArgumentParser(add_help=False)
    business.add_argument(
        "--recall-targets",
        type=float,
        nargs="+",
        help="recall levels to report thresholds for",
    )
    business.add_argument(
        "--operating-recall",
        type=float,
        help="share of frauds that predictions should catch",
    )
    business.add_argument(
        "--betas", type=float, nargs="+", help="weights of recall against precision"
    )
    business.add_argument(
        "--missed-fraud-cost", type=float, help="price of a missed fraud"
    )
    business.add_argument(
        "--false-alert-cost", type=float, help="price of a false alert"
    )
    business.add_argument(
        "--rule-depths",
        dest="depths",
        type=int,
        nargs="+",
        help="depths of the trees behind rules",
    )
    business.add_argument(
        "--min-leaf-rows",
        type=int,
        help="fewest training rows that a mined rule may rest on",
    )
    business.add_argument(
        "--rules-without",
        dest="without",
        nargs="*",
        help="features kept from half of these trees",
    )

    run = commands.add_parser(
        "run",
        parents=[output, csv, business],
        help="train, choose, calibrate and predict",
    )
    run.add_argument(
        "--train", required=True, help="labelled messages, as CSV or *.parquet"
    )
    run.add_argument(
        "--holdout", required=True, help="messages to predict, as CSV or *.parquet"
    )
    run.add_argument(
        "--catalog", help="Parquet table with the features' order and display names"
    )
    run.add_argument(
        "--cross-validate",
        action="store_true",
        help="choose the model over three time folds",
    )
    run.add_argument(
        "--tune",
        type=int,
        nargs="?",
        const=SearchBudget.n_trials,
        metavar="TRIALS",
        help="tune boosters",
    )
    run.add_argument(
        "--approximate-neighbours",
        action="store_true",
        help="oversample from near, not nearest, frauds",
    )
    run.add_argument(
        "--no-shapley", action="store_true", help="skip the Shapley reports"
    )
    run.add_argument(
        "--calibration",
        choices=METHODS,
        default="isotonic",
        help="sigmoid suits few validation frauds",
    )
    run.set_defaults(execute=_run_model_command)

    score = commands.add_parser(
        "score", parents=[output, csv], help="predict with the model of an earlier run"
    )
    score.add_argument("--run", required=True, help="output folder of that run")
    score.add_argument(
        "--messages", required=True, help="messages to predict, as CSV or *.parquet"
    )
    score.set_defaults(execute=_score)

    job = commands.add_parser(
        "job",
        parents=[output, business],
        help="run a single job on a folder of Parquet tables",
    )
    job.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="one of: %(choices)s"
    )
    job.add_argument("--data", required=True, help="folder with the input tables")
    job.add_argument(
        "--run", help="output folder of an earlier run, for score_with_run"
    )
    job.set_defaults(execute=_run_job_command)

    source = argparse.ArgumentParser(add_help=False, parents=[output])
    source.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    source.add_argument(
        "--files-per-batch", type=int, default=FileStreamSource.files_per_batch
    )
    source.add_argument(
        "--poll-every",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    stream = commands.add_parser("stream", help="process deliveries as they arrive")
    stream.set_defaults(execute=_run_stream_command)
    streams = stream.add_subparsers(required=True, dest="stream")
    streams.add_parser(
        "clean", parents=[source], help="keep one cleaned row per transaction"
    )
    streams.add_parser(
        "velocity", parents=[source], help="keep every payment's card velocity"
    )
    streams.add_parser(
        "monitor", parents=[source], help="keep each model's daily health"
    )
    streams.add_parser(
        "score", parents=[source], help="predict every message"
    ).add_argument("--run", required=True)
    streams.add_parser(
        "alerts", parents=[source], help="raise rule alerts"
    ).add_argument("--rules", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    args.execute(build_session(), args)
