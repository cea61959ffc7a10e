"""Restartable pipeline that extracts, cleans and imputes ads. Each stage reads the previous stage's CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from forecourt.models.trees import BoostingConfig
from forecourt.operators.cleaning import clean_listings
from forecourt.plans.clean import read_catalog
from forecourt.plans.extract import extract_listings
from forecourt.plans.impute import impute_ads
from forecourt.plans.outputs import CLEANED_ADS_CSV, FINAL_ADS_CSV, RAW_ADS_CSV
from forecourt.rules import ORIGINAL_RULES, CleaningRules
from forecourt.runtime import materialize, ensure_min_partitions
from forecourt.schemas import CLEANED_ADS, FINAL_ADS
from forecourt.sites import Sites
from forecourt.sources import files
from forecourt.sources.csv_folders import publish_csv, read_csv
from forecourt.sources.exports import AD_EXPORT, read_export
from forecourt.sources.tables import table_path

# Stages in execution order, each mapped to the last folder it writes.
STAGES = {"extract": RAW_ADS_CSV, "clean": CLEANED_ADS_CSV, "impute": FINAL_ADS_CSV}

Settings = Sites | CleaningRules | BoostingConfig


def _require_completed_folder(spark: SparkSession, output: str, stage: str) -> str:
    folder = f"{output}/{STAGES[stage]}"
    if not files.is_complete(spark, folder):
        raise FileNotFoundError(f"the {stage} stage has not finished {folder}")
    return folder


def _stage_input_paths(
    spark: SparkSession, source: str, output: str, stage: str
) -> list[str]:
    if stage == "extract":
        return [
            table_path(source, table)
            for table in ("directory_pages", "result_pages", "ad_pages")
        ]
    if stage == "clean":
        return [
            _require_completed_folder(spark, output, "extract"),
            table_path(source, "vehicle_catalog"),
        ]
    return [_require_completed_folder(spark, output, "clean")]


def _lineage_marker_path(
    spark: SparkSession, source: str, output: str, stage: str, settings: Settings
) -> str:
    """Return the path of the marker file that ties a stage's output to these settings and the current input files."""
    input_files = files.list_data_files(
        spark, *_stage_input_paths(spark, source, output, stage)
    )
    lineage = (settings, *input_files.agg(count("*"), bit_xor(xxhash64("*"))).first())
    return f"{output}/{STAGES[stage]}/{files.lineage_marker_name(lineage)}"


def run_stage(
    spark: SparkSession, source: str, output: str, stage: str, settings: Settings
) -> DataFrame:
    """Run one of the ``STAGES`` with the matching type of ``settings``. The upstream stage must be complete."""
    marker_path = _lineage_marker_path(spark, source, output, stage, settings)
    if stage == "extract":
        result = extract_listings(spark, source, output, settings)
    elif stage == "clean":
        raw_ads = ensure_min_partitions(
            read_export(spark, AD_EXPORT, f"{output}/{RAW_ADS_CSV}")
        )
        cleaned = clean_listings(
            AD_EXPORT.cast_columns(raw_ads), read_catalog(spark, source), settings
        )
        result = publish_csv(cleaned, f"{output}/{CLEANED_ADS_CSV}")
    else:
        # Materialize first: imputation scans a few columns repeatedly, which is inefficient on CSV.
        result = impute_ads(
            materialize(read_csv(spark, f"{output}/{CLEANED_ADS_CSV}", CLEANED_ADS)),
            output,
            settings,
        )
    files.create(spark, marker_path)
    return result


def pages_to_final_listings(
    spark: SparkSession,
    source: str,
    output: str,
    rules: CleaningRules = ORIGINAL_RULES,
    stage: str | None = None,
    sites: Sites = Sites(),
    boosting: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Run the pipeline from stored pages to the final ads CSV, or run a single ``stage``.

    A full run skips any stage whose CSV is complete and was produced from the same settings and input files.
    """
    stage_settings = dict(zip(STAGES, (sites, rules, boosting)))
    if stage is not None:
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        return run_stage(spark, source, output, stage, stage_settings[stage])
    for name, folder in STAGES.items():
        is_complete = files.is_complete(spark, f"{output}/{folder}")
        if not (
            is_complete
            and files.exists(
                spark,
                _lineage_marker_path(spark, source, output, name, stage_settings[name]),
            )
        ):
            run_stage(spark, source, output, name, stage_settings[name])
    return read_csv(spark, f"{output}/{FINAL_ADS_CSV}", FINAL_ADS)
