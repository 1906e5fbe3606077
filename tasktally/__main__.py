"""Command-line entry point for ``python -m tasktally`` and ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from tasktally.catalog import discover_jobs
from tasktally.plans.end_to_end import JobResult, run_folder, run_from_table, run_live
from tasktally.plans.ingest.adoption import import_raw_folder
from tasktally.plans.ingest.runs import DEFAULT_CONCURRENCY, DEFAULT_MAX_RETRIES
from tasktally.plans.reports.previews import PREVIEW_ROWS
from tasktally.session import build_session
from tasktally.sinks.editions import publish_table
from tasktally.sources.service import Service


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if the job stopped early or rejected its input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tasktally").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tasktally", description="Task-completion analytics."
    )
    subparsers = parser.add_subparsers(required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output-dir", required=True, help="folder for all that is stored"
    )

    fetch = subparsers.add_parser(
        "fetch", parents=[output_parser], help="fetch an id range and report"
    )
    fetch.add_argument(
        "--base-url", required=True, help="the service; may contain {site_id}"
    )
    fetch.add_argument("--start-id", type=int, required=True)
    fetch.add_argument(
        "--end-id", type=int, required=True, help="included in the range"
    )
    fetch.add_argument("--concurrency", type=int, default=DEFAULT_CONCURRENCY)
    fetch.add_argument(
        "--max-retries", type=int, default=DEFAULT_MAX_RETRIES, help="all attempts"
    )
    fetch.add_argument("--site-id", type=int, default=0)
    fetch.set_defaults(command=_handle_fetch)

    runs = subparsers.add_parser(
        "runs", parents=[output_parser], help="fetch a table of runs and report"
    )
    runs.add_argument(
        "--data-dir", required=True, help="holds fetch_runs, as resume_ranges writes"
    )
    runs.add_argument(
        "--base-url", help="the service, unless the folder holds site_addresses"
    )
    runs.set_defaults(command=_handle_runs)

    folder = subparsers.add_parser(
        "folder", parents=[output_parser], help="report on a raw JSON folder"
    )
    folder.add_argument("folder", help="holds todos/*.json and users/users.json")
    folder.set_defaults(command=_folder)

    adopt = subparsers.add_parser(
        "adopt", parents=[output_parser], help="let fetches build on a raw folder"
    )
    adopt.add_argument("folder", help="holds todos/todo_ID.json and users/users.json")
    adopt.add_argument("--site-id", type=int, default=0)
    adopt.set_defaults(command=_handle_adopt)

    job = subparsers.add_parser(
        "job", parents=[output_parser], help="run one job on the input tables"
    )
    job.add_argument(
        "name",
        choices=list(discover_jobs()),
        metavar="name",
        help="see the list command",
    )
    job.add_argument("--data-dir", required=True, help="folder with the input tables")
    job.set_defaults(command=_handle_job)

    subparsers.add_parser("list", help="describe all jobs").set_defaults(
        command=_handle_list
    )
    return parser


def _handle_fetch(options: argparse.Namespace) -> int:
    setting_names = ("start_id", "end_id", "concurrency", "max_retries", "site_id")
    settings = {name: getattr(options, name) for name in setting_names}
    service = Service(options.base_url)
    return _show_result(
        run_live(build_session(), service, options.output_dir, **settings)
    )


def _handle_runs(options: argparse.Namespace) -> int:
    service = Service(options.base_url)
    return _show_result(
        run_from_table(build_session(), service, options.data_dir, options.output_dir)
    )


def _folder(options: argparse.Namespace) -> int:
    return _show_result(run_folder(build_session(), options.folder, options.output_dir))


def _handle_adopt(options: argparse.Namespace) -> int:
    skipped_df = import_raw_folder(
        build_session(), options.folder, options.output_dir, options.site_id
    )
    print(f"files left out: {skipped_df.count()}")
    skipped_df.show(truncate=False)
    return 0


def _handle_job(options: argparse.Namespace) -> int:
    job = discover_jobs()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        build_session(),
        options.data_dir,
        *([options.output_dir] if accepts_output_dir else []),
    )
    publish_table(result_df, f"{options.output_dir}/results/{options.name}").show(
        PREVIEW_ROWS
    )
    return 0


def _handle_list(options: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")
    return 0


def _show_result(result: JobResult) -> int:
    if result.saved is not None:
        result.saved.show()
    if result.stopped_at:
        print(f"stopped at {result.stopped_at}", file=sys.stderr)
        return 1
    merged_df = result.merged.orderBy(result.merged["todo_id"].asc_nulls_last())
    for name, df in {"merged": merged_df, **result.reports.tables}.items():
        print(name)
        df.show(PREVIEW_ROWS)
    result.reports.summary.show(vertical=True, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
