"""Run a job from the command line: ``python -m holdfast JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from holdfast.models.settings import BOOSTERS
from holdfast.plans.catalog import jobs
from holdfast.plans.stepwise import STEPS
from holdfast.session import build_session
from holdfast.timeline import Timeline

# Job parameters that can be set on the command line. Each job exposes only those in its signature.
OPTIONS = {
    "out_dir": {
        "help": "folder for what the job stores; that of an earlier run repeats or resumes it"
    },
    "timeline": {
        "type": Timeline.from_file,
        "help": "TOML file with the calendar, the splits and the horizon",
    },
    "bundle_dir": {"help": "folder of a saved bundle to score with"},
    "inbox_dir": {"help": "data folder in which the streamed tables arrive"},
    "calibrated_dir": {"help": "output folder of monthly_scoring"},
    "stacked_dir": {"help": "output folder of ensemble_scoring"},
    "k": {"type": int, "help": "number of features to name per alert"},
    "months": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "snapshot dates to score or to run",
    },
    "days_dir": {
        "help": "output folder of bucketed_features, whose customer-days are used as they are"
    },
    "snapshot": {"type": date.fromisoformat, "help": "snapshot date to score"},
    "steps": {"choices": STEPS, "nargs": "+", "help": "steps to run"},
    "boosters": {"choices": list(BOOSTERS), "nargs": "+", "help": "boosters to train"},
    "batches": {
        "type": int,
        "help": "number of batches to read the available input in",
    },
    "folds": {"type": int, "help": "number of folds"},
    "by_customer": {
        "action": "store_true",
        "help": "keep all months of a customer in one fold",
    },
    "seed": {"type": int, "help": "seed of the shuffle"},
    "lags": {"type": int, "help": "number of lagged differences"},
    "budget": {"type": int, "help": "number of features to keep at most"},
    "medium": {"type": float, "help": "probability from which risk is medium"},
    "high": {"type": float, "help": "probability from which risk is high"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer-retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
        for option in (
            option for option in OPTIONS if option in inspect.signature(job).parameters
        ):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job, and show or save its result."""
    args = vars(_build_parser().parse_args(argv))
    job, save_path = args.pop("job"), args.pop("save")
    if "boosters" in args:
        args["boosters"] = {name: BOOSTERS[name] for name in args["boosters"]}
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    result = job(build_session(), **args)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
