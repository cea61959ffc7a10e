"""Queries that profile the archived ads and prepare them for training."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.features import FEATURES
from forecourt.models.classifiers import encode_cases
from forecourt.operators import encoding, odometer, profiling
from forecourt.plans.clean import cleaned_ads
from forecourt.sources.tables import read_table


def _read_archived_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archived_ads")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column."""
    return profiling.null_profile(_read_archived_ads(spark, data_dir))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set: ads with all eleven features present."""
    return profiling.complete_cases(_read_archived_ads(spark, data_dir))


def imputation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each target, return the ads that are missing it but have all its predictors."""
    return profiling.imputation_cohorts(_read_archived_ads(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ads eligible for each imputer, out of those missing its target."""
    return profiling.cohort_sizes(_read_archived_ads(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's distinct classes in the training set and in the full table."""
    return profiling.class_counts(_read_archived_ads(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features are missing together, and which of those patterns can be imputed."""
    return profiling.missing_patterns(_read_archived_ads(spark, data_dir))


def value_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, deterministic integer code to every value of each feature."""
    return encoding.build_value_dictionary(_read_archived_ads(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each ad's features, preserving nulls."""
    features_df = _read_archived_ads(spark, data_dir).select("row_id", *FEATURES)
    return encoding.encode_labels(
        features_df, encoding.build_value_dictionary(features_df)
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the encoded training rows to zero mean and unit variance."""
    encoded_cases = encode_cases(_read_archived_ads(spark, data_dir))
    return encoding.standardize(encoded_cases.rows, encoded_cases.scales)


def bounded_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and count of the odometer readings within the plausible range."""
    return odometer.bounded_mean(_read_archived_ads(spark, data_dir))


def impute_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's odometer reading, replacing missing or out-of-range values with the in-range mean."""
    ads_df = _read_archived_ads(spark, data_dir)
    imputed_df = odometer.impute_odometer(ads_df, odometer.mean_odometer(ads_df))
    return imputed_df.select("row_id", "odometer", "imputed", "mean_odometer")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the imputers' training set and the newly cleaned ads."""
    return profiling.feature_drift(
        complete_cases(spark, data_dir), cleaned_ads(spark, data_dir)
    )
