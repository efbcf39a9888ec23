"""The command line: run stages from a configuration, run one job, or list the jobs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from plantseries.errors import DataError, MissingStageInput
from plantseries.plans import (
    cleaning,
    features,
    ingest,
    learning,
    lists,
    profiles,
    sensors,
    stages,
    units,
)
from plantseries.plans.config import load_config, load_settings
from plantseries.session import session_builder
from plantseries.settings import DEFAULTS
from plantseries.sources.outputs import create_output_version
from plantseries.streaming import replay


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function that takes ``(spark, data_dir)``."""
    return {
        name: func
        for module in (
            ingest,
            cleaning,
            features,
            stages,
            profiles,
            sensors,
            lists,
            units,
            learning,
            replay,
        )
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("plantseries").setLevel(logging.INFO)
    try:
        options.command(options)
    except argparse.ArgumentError as error:
        parser.error(str(error))
    except (DataError, MissingStageInput) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plantseries", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    stages_parser = subparsers.add_parser(
        "stages", help="run chosen stages, going on from their stored results"
    )
    stages_parser.set_defaults(command=_run_stages, chosen=[])
    stages_parser.add_argument(
        "config", help="TOML file with paths, schemas and settings"
    )
    stages_parser.add_argument(
        "--all",
        action="store_true",
        help="choose every stage whose sources are configured",
    )
    stages_parser.add_argument(
        "--redo", action="store_true", help="also run stages that are up to date"
    )
    stages_parser.add_argument(
        "--stop-after",
        choices=stages.STAGES,
        metavar="STAGE",
        help="end the run with this stage",
    )
    for name, stage in stages.STAGES.items():
        flag = "--" + name.replace("_", "-")
        stages_parser.add_argument(
            flag,
            dest="chosen",
            action="append_const",
            const=name,
            help=_get_docstring_summary(stage.run),
        )

    run_parser = subparsers.add_parser("run", help="run one job and store its result")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument(
        "job", choices=get_jobs(), metavar="job", help="a name from the jobs command"
    )
    run_parser.add_argument("data_dir", help="folder with the input tables")
    run_parser.add_argument(
        "output_dir", help="folder for the job's files and its result"
    )
    run_parser.add_argument("--config", help="TOML file with a [settings] table")
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on the problems that the job reports",
    )
    run_parser.add_argument(
        "--delivery-dir",
        help="folder of export files, instead of the split_lines table",
    )
    run_parser.add_argument(
        "--lab-csv", help="the lab's CSV file, instead of the lab_results table"
    )
    run_parser.add_argument(
        "--lists-dir",
        help="folder with the hand-kept lists as text, instead of their tables",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_stages(options: argparse.Namespace) -> None:
    config = load_config(options.config)
    selected_stages = (
        stages.configured_stages(config) if options.all else options.chosen
    )
    if not selected_stages:
        raise argparse.ArgumentError(None, "choose at least one stage, or --all")
    stages.run_stages(
        session_builder().getOrCreate(),
        config,
        selected_stages,
        redo=options.redo,
        stop_after=options.stop_after,
    )


def _run_job(options: argparse.Namespace) -> None:
    job = get_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    kwargs = {"output_dir": options.output_dir} if "output_dir" in job_params else {}
    if "settings" in job_params:
        kwargs["settings"] = (
            load_settings(options.config) if options.config else DEFAULTS
        )
    for name in ("strict", "delivery_dir", "lab_csv", "lists_dir"):
        if value := getattr(options, name):
            if name not in job_params:
                raise argparse.ArgumentError(
                    None, f"{options.job} does not take --{name.replace('_', '-')}"
                )
            kwargs[name] = value

    spark = session_builder().getOrCreate()
    result_df = job(spark, options.data_dir, **kwargs)
    with create_output_version(
        spark, options.output_dir, f"results/{options.job}"
    ) as output_path:
        result_df.write.parquet(output_path)
    print(output_path)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in get_jobs().items():
        print(f"{name}: {_get_docstring_summary(job)}")


def _get_docstring_summary(func: Callable) -> str:
    return (inspect.getdoc(func) or "").partition("\n")[0]
