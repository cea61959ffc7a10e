"""Imputation jobs: train and impute in one run, or train once and score new ads later."""

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from forecourt.features import IMPUTER_PREDICTORS
from forecourt.models import classifiers
from forecourt.models.boosted_model import (
    Models,
    feature_importance,
    load_models,
    loss_curves,
    save_models,
)
from forecourt.models.boosting import (
    ModelSpec,
    count_patterns,
    train_on_patterns,
    train_model_specs,
)
from forecourt.models.trees import BoostingConfig
from forecourt.operators import imputation
from forecourt.operators.odometer import bounded_mean
from forecourt.operators.profiling import complete_cases, profile_ads
from forecourt.plans.clean import cleaned_ads
from forecourt.plans.outputs import (
    FINAL_ADS_CSV,
    IMPUTER_SETTINGS,
    publish_table,
    write_quarantine,
    write_report,
)
from forecourt.rules import ORIGINAL_RULES, CleaningRules
from forecourt.runtime import materialize, run_concurrently
from forecourt.sources import files
from forecourt.sources.cleaned_files import read_cleaned_file
from forecourt.sources.csv_folders import publish_csv
from forecourt.sources.tables import read_table


def impute_ads(
    ads: DataFrame, output: str, settings: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Impute missing values in the cleaned ``ads`` and write the final ads CSV, predictions and reports.

    The input is scanned four times: to count training rows, profile the ads, score the cohorts and merge predictions.
    """
    spark = ads.sparkSession
    patterns = count_patterns(complete_cases(ads), settings)
    models, profile = run_concurrently(
        spark,
        lambda: train_on_patterns(patterns, IMPUTER_PREDICTORS, settings),
        lambda: profile_ads(ads),
    )
    predictions = publish_table(
        imputation.predict_missing_values(ads, models), f"{output}/predictions"
    )
    imputed_ads = materialize(
        imputation.merge_predictions(ads.drop("title", "body", "alt_loc"), predictions)
    )
    reports = {
        "null_profile": profile.null_profile,
        "cohort_sizes": profile.cohort_sizes,
        "loss_curves": loss_curves(spark, models),
        "training_accuracy": classifiers.accuracy(
            classifiers.predict_rows(patterns, models, "weight")
        ),
        "feature_importance": feature_importance(spark, models),
    }

    def write_condition_reports() -> None:
        evaluation = imputation.evaluate_condition(imputed_ads, settings)
        write_report(evaluation.scores, output, "condition_model")
        write_report(evaluation.importance, output, "condition_importance")

    final_ads = imputation.build_final_listings(imputed_ads, profile.mean_odometer)
    publish_final_ads = partial(publish_csv, final_ads, f"{output}/{FINAL_ADS_CSV}")
    report_tasks = [
        partial(write_report, report, output, name) for name, report in reports.items()
    ]
    return run_concurrently(
        spark, publish_final_ads, write_condition_reports, *report_tasks
    )[0]


def impute_listings(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Impute missing values in the ``archived_ads`` table and write the final ads CSV."""
    return impute_ads(read_table(spark, source, "archived_ads"), output)


def impute_cleaned_file(
    spark: SparkSession,
    source: str,
    output: str,
    settings: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Impute missing values in the externally produced cleaned ads CSV at ``source`` and write the final ads CSV.

    Columns are resolved by header name, and ``index`` must uniquely identify each ad. Bad records are
    quarantined.
    """
    records = materialize(read_cleaned_file(spark, source))
    ads = records.filter("reject is null").drop("reject")
    if duplicate := ads.groupBy("row_id").count().filter("count > 1").first():
        raise ValueError(f"{source} has several ads with the index {duplicate.row_id}")
    write_quarantine(
        records.filter("reject is not null").select("reject.*"), output, "cleaned_file"
    )
    return impute_ads(ads, output, settings)


class Imputers(NamedTuple):
    """The trained models and mean odometer reading used to impute an ad's missing values."""

    models: Models
    mean_odometer: float | None


def _versions(spark: SparkSession, output: str) -> list[str]:
    return [
        f"{output}/imputers/{name}"
        for name in files.children(spark, f"{output}/imputers")
    ]


def find_latest_imputers(spark: SparkSession, output: str) -> str | None:
    """Return the folder of the latest fully saved imputer version, or None if there is none."""
    complete_versions = (
        folder
        for folder in _versions(spark, output)
        if files.is_complete(spark, f"{folder}/odometer")
    )
    return max(complete_versions, default=None)


def _train_tuned_imputers(
    ads: DataFrame, output: str, settings: BoostingConfig
) -> Models:
    """Train each imputer with its tuned depth and learning rate, falling back to ``settings`` if none are saved."""
    tuning_rows = ads.sparkSession.read.parquet(
        f"{output}/{IMPUTER_SETTINGS}"
    ).collect()
    best_configs = {
        row.target: replace(settings, depth=row.depth, learning_rate=row.learning_rate)
        for row in tuning_rows
    }
    specs = [
        ModelSpec(target, predictors, best_configs.get(target, settings))
        for target, predictors in IMPUTER_PREDICTORS.items()
    ]
    return dict(
        zip(
            IMPUTER_PREDICTORS,
            train_model_specs(count_patterns(complete_cases(ads), settings), specs),
        )
    )


def train_imputers(
    spark: SparkSession,
    source: str,
    output: str,
    settings: BoostingConfig = BoostingConfig(),
    tuned: bool = False,
) -> str:
    """Train imputers on the ``archived_ads`` table, save them as a new version and return its folder."""
    ads = read_table(spark, source, "archived_ads")
    version_numbers = [
        int(folder.rpartition("/v")[2]) for folder in _versions(spark, output)
    ]
    folder = f"{output}/imputers/v{max(version_numbers, default=0) + 1:06d}"
    models = (
        _train_tuned_imputers(ads, output, settings)
        if tuned
        else imputation.train_imputers(ads, settings)
    )
    save_models(spark, models, folder)
    bounded_mean(ads).write.parquet(f"{folder}/odometer")
    return folder


def load_imputers(spark: SparkSession, folder: str) -> Imputers:
    """Load a saved imputer version from ``folder``."""
    odometer = (
        spark.read.schema("mean_odometer double").parquet(f"{folder}/odometer").first()
    )
    return Imputers(load_models(spark, folder), odometer.mean_odometer)


def score_new_listings(
    spark: SparkSession, source: str, output: str, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Clean the ``raw_ads`` table and predict its missing values with the latest saved imputers, without retraining."""
    folder = find_latest_imputers(spark, output)
    if folder is None:
        raise FileNotFoundError(f"no imputers were saved in {output}; train them first")
    predictions = imputation.predict_missing_values(
        cleaned_ads(spark, source, rules), load_models(spark, folder)
    )
    return publish_table(
        predictions.select("row_id", "target", "predicted"), f"{output}/new_predictions"
    )
