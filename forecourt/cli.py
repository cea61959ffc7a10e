"""Command-line interface: ``forecourt JOB SOURCE OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from forecourt.features import FEATURES
from forecourt.plans import (
    clean,
    end_to_end,
    extract,
    impute,
    incremental,
    ingest,
    studies,
)
from forecourt.rules import RULE_SETS
from forecourt.runtime import start_session
from forecourt.sites import Sites
from forecourt.streaming.ingest import stream_csv_ingest
from forecourt.streaming.listings import (
    stream_clean_listings,
    stream_daily_quality,
    stream_impute_listings,
)
from forecourt.streaming.pairing import stream_ad_details

JOBS = {
    "run": end_to_end.pages_to_final_listings,
    "extract": extract.extract_listings,
    "extract-fuel": extract.extract_fuel_economy,
    "extract-catalog": extract.extract_catalog,
    "plan-crawl": extract.plan_crawl,
    "quarantine": extract.split_bad_records,
    "validate-exports": ingest.validate_exports,
    "clean": clean.clean_listings,
    "clean-exports": clean.clean_exports,
    "clean-file": clean.clean_crawl_file,
    "impute": impute.impute_listings,
    "impute-file": impute.impute_cleaned_file,
    "compare": studies.compare_models,
    "report-models": studies.report_models,
    "estimate-prices": studies.estimate_prices,
    "tune": studies.tune_imputers,
    "train": impute.train_imputers,
    "score": impute.score_new_listings,
    "update-ads": incremental.update_cleaned_ads,
    "update-texts": incremental.update_ad_texts,
    "stream-exports": stream_csv_ingest,
    "stream-details": stream_ad_details,
    "stream-clean": stream_clean_listings,
    "stream-quality": stream_daily_quality,
    "stream-impute": stream_impute_listings,
}

# A job exposes an option only if its function has a parameter with the same name.
_OPTIONS = {
    "rules": {"choices": RULE_SETS, "help": "the cleaning rules; original by default"},
    "stage": {
        "choices": end_to_end.STAGES,
        "help": "run only this stage, even if it has finished before",
    },
    "landing": {
        "help": "a folder of delivered files, each with file_id=<id> in its path"
    },
    "catalog": {
        "required": True,
        "help": "the folder that holds the vehicle_catalog table",
    },
    "menus": {
        "action": "store_true",
        "help": "take the makes and models from menu_pages, not vehicle_catalog",
    },
    "tuned": {
        "action": "store_true",
        "help": "use the settings that the tune job has stored in the output",
    },
    "targets": {
        "nargs": "+",
        "choices": FEATURES,
        "metavar": "FEATURE",
        "help": "what to predict; all by default",
    },
    "batches": {"type": int, "help": "the number of batches to cut the table into"},
    "files_per_batch": {
        "type": int,
        "help": "the most input files to take into one batch",
    },
}
# ``Sites`` fields exposed as options by jobs that have a ``sites`` parameter.
_SITE_OPTIONS = {
    "ads_url": {"help": "a city's search URL, with {city} for its name"},
    "fuel_url": {"help": "a model's fuel-economy URL, with {make}, {model} and {page}"},
    "fuel_pages": {
        "type": int,
        "help": "how many fuel-economy pages to read per model",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Extract, clean and impute vehicle ads."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source", help="the folder that holds the input tables, or the input file"
        )
        subparser.add_argument("output", help="the folder that the job writes into")
        parameters = inspect.signature(job).parameters
        options = {
            option: _OPTIONS[option] for option in filter(_OPTIONS.get, parameters)
        }
        for option, settings in (
            options | _SITE_OPTIONS if "sites" in parameters else options
        ).items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", default=argparse.SUPPRESS, **settings
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job in the session configured by ``spark-submit``."""
    args = vars(_build_parser().parse_args(argv))
    job_name = args.pop("job")
    if "rules" in args:
        args["rules"] = RULE_SETS[args["rules"]]
    if site_fields := {name: args.pop(name) for name in _SITE_OPTIONS if name in args}:
        args["sites"] = Sites(**site_fields)
    JOBS[job_name](start_session(f"forecourt {job_name}"), **args)
