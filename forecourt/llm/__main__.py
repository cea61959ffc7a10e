"""Command-line interface for the corpus operators: ``python -m forecourt.llm JOB SOURCE OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from forecourt.llm import queries
from forecourt.runtime import start_session

JOBS = {
    "shard": queries.feistel_shards,
    "dedup-lines": queries.line_dedup,
    "dedup-documents": queries.near_duplicates,
    "dedup-substrings": queries.suffix_dedup,
    "identify-languages": queries.language_id,
    "find-benchmark-overlap": queries.benchmark_overlap,
    "judge-quality": queries.host_quality,
    "pack": queries.packed_pieces,
    "scan-secrets": queries.linked_secrets,
    "replace-personal-data": queries.pii_surrogates,
    "cluster": queries.centroid_clusters,
    "fill-in-middle": queries.infilling_examples,
    "scan-licenses": queries.license_notices,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator with its production settings, and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m forecourt.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        subparser.add_argument(
            "source",
            help="the folder that holds documents.parquet or embeddings.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = start_session(f"forecourt {args.job}")
    if args.job == "replace-personal-data" and not spark.conf.get(
        queries.SURROGATE_KEY_SETTING, None
    ):
        parser.error(
            f"set {queries.SURROGATE_KEY_SETTING}, so that surrogates stay the same when the corpus changes"
        )
    JOBS[args.job](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
