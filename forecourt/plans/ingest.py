"""Ingestion jobs that load delivered CSV exports and quarantine invalid files and records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.outputs import write_quarantine, write_report
from forecourt.runtime import materialize, run_concurrently, scratch_folder
from forecourt.sources import exports
from forecourt.sources.exports import ExportLayout
from forecourt.sources.tables import read_repartitioned


def validate_exports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate every file in the ``csv_exports`` table, quarantine the rejects and write a per-file report."""
    validated = materialize(
        exports.validate_deliveries(read_repartitioned(spark, source, "csv_exports"))
    )
    write_quarantine(exports.bad_records(validated), output, "exports")
    return write_report(exports.validation_report(validated), output, "exports")


def land_exports(spark: SparkSession, source: str, layout: ExportLayout) -> str:
    """Write the files of one export type from the ``csv_exports`` table to a new landing folder and return its path."""
    landing = scratch_folder(spark, "landing")
    exports.land_exports(
        read_repartitioned(spark, source, "csv_exports"), layout, landing
    )
    return landing


def scan_landing(
    spark: SparkSession,
    landing: str,
    output: str,
    layout: ExportLayout,
    keep: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Parse the valid records of a landing folder or single file into typed columns, and quarantine the rest."""
    small_files, large_files = run_concurrently(
        spark,
        lambda: materialize(
            exports.validate_files(exports.read_small_files(spark, layout, landing))
        ),
        lambda: exports.validate_large_files(spark, layout, landing),
    )
    validated_dfs = [small_files] if large_files is None else [small_files, large_files]
    rejects = reduce(DataFrame.union, map(exports.bad_records, validated_dfs))
    rejects = rejects.withColumn("record_pos", rejects["record_pos"].cast("long"))
    write_quarantine(rejects, output, f"{layout.kind}_exports")
    return reduce(
        DataFrame.union,
        [exports.good_records(df, layout, keep) for df in validated_dfs],
    )
