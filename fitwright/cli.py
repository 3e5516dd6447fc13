"""List the built-in jobs, run a batch job from input tables to an output directory, or start a streaming job."""

import argparse
import inspect
from collections.abc import Sequence

from fitwright.plans import get_plan_catalog
from fitwright.session import build_session
from fitwright.sources.tables import stream_table
from fitwright.streaming import adverts, decisions
from fitwright.streaming.sinks import StreamConfig

# Maps each streaming job name to its function and source table.
STREAMING_JOBS = {
    "answer_advice_requests": (decisions.answer_advice_requests, "advice_requests"),
    "keep_premiums_current": (decisions.keep_premiums_current, "policy_requests"),
    "profile_adverts": (adverts.profile_adverts, "car_ads"),
    "score_adverts": (adverts.score_adverts, "car_ads"),
    "update_price_model": (adverts.update_price_model, "car_ads"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv`, which defaults to the process arguments, and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="fitwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="name and describe every plan and stream"
    ).set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run one plan")
    run_parser.add_argument("plan", choices=sorted(get_plan_catalog()), metavar="PLAN")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds NAME.parquet or NAME.csv"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for `result` and the reports; else rows are shown",
    )
    run_parser.set_defaults(command=_run_batch_job)

    stream_parser = subparsers.add_parser(
        "stream", help="start or resume one streaming job"
    )
    stream_parser.add_argument("job", choices=STREAMING_JOBS, metavar="JOB")
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--output", required=True, help="the folder for the job's table and progress"
    )
    stream_parser.add_argument(
        "--interval",
        help='keep running with a batch every so often, such as "1 minute"',
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take in one batch"
    )
    stream_parser.add_argument("--model", help="the saved model for score_adverts")
    stream_parser.set_defaults(command=_run_streaming_job)

    for subparser in (run_parser, stream_parser):
        subparser.add_argument(
            "--master",
            help="a Spark master such as local[8]; not needed under spark-submit",
        )
    options = parser.parse_args(argv)
    options.command(options)


def _list_jobs(_: argparse.Namespace) -> None:
    jobs = dict(sorted(get_plan_catalog().items())) | {
        name: job for name, (job, _) in STREAMING_JOBS.items()
    }
    for name, job in jobs.items():
        prefix = "(stream) " if name in STREAMING_JOBS else ""
        print(f"{name:32}{prefix}{inspect.getdoc(job).splitlines()[0]}")


def _run_batch_job(options: argparse.Namespace) -> None:
    plan = get_plan_catalog()[options.plan]
    accepts_output_dir = "output_dir" in inspect.signature(plan).parameters
    spark = build_session(options.plan, options.master)
    result_df = (
        plan(spark, options.data, options.output)
        if accepts_output_dir
        else plan(spark, options.data)
    )
    if options.output:
        result_df.write.parquet(f"{options.output}/result")
    else:
        result_df.show(truncate=False)


def _run_streaming_job(options: argparse.Namespace) -> None:
    job, table_name = STREAMING_JOBS[options.job]
    model_args = (
        [options.model] if "model_path" in inspect.signature(job).parameters else []
    )
    if None in model_args:
        raise SystemExit(f"{options.job} needs --model.")
    spark = build_session(options.job, options.master)
    stream_df = stream_table(spark, options.inbox, table_name, options.files_per_batch)
    job(
        stream_df, StreamConfig(spark, options.output, options.interval), *model_args
    ).awaitTermination()
