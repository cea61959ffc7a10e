"""Queries that train classifiers on the archived ads and use them to impute missing values."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.features import IMPUTER_PREDICTORS, features_except
from forecourt.models import boosted_model, classifiers, neighbors
from forecourt.models.boosting import train_boosted
from forecourt.models.trees import BoostingConfig
from forecourt.operators import imputation
from forecourt.operators.profiling import complete_cases
from forecourt.plans import end_to_end, impute, studies
from forecourt.plans.outputs import publish_table, write_report
from forecourt.runtime import scratch_folder
from forecourt.sources.tables import read_table


def _read_archived_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archived_ads")


def impute_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the imputation job: predict four attributes, impute odometer readings and write the final file."""
    return impute.impute_listings(spark, data_dir, scratch_folder(spark, "output"))


def pages_to_final_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages, from stored pages to final ads."""
    return end_to_end.pages_to_final_listings(
        spark, data_dir, scratch_folder(spark, "output")
    )


def impute_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train imputers on the archive and save them, then load them to impute missing values in newly cleaned ads."""
    output_dir = scratch_folder(spark, "output")
    impute.train_imputers(spark, data_dir, output_dir)
    return impute.score_new_listings(spark, data_dir, output_dir)


def predict_missing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class scores and the predicted class for ads missing only type, drive, cylinders or size."""
    ads_df = _read_archived_ads(spark, data_dir)
    imputers = {
        target: model
        for target, model in imputation.train_imputers(ads_df).items()
        if model.classes
    }
    return imputation.predict_missing_values(ads_df, imputers)


def impute_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's body type, imputed where it is the only missing feature."""
    return imputation.impute_column(_read_archived_ads(spark, data_dir), "type")


def impute_drive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's drive, imputed where it is the only missing feature."""
    return imputation.impute_column(_read_archived_ads(spark, data_dir), "drive")


def impute_cylinders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's cylinder count, imputed where it is the only missing feature."""
    return imputation.impute_column(_read_archived_ads(spark, data_dir), "cylinders")


def impute_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's size class, imputed where it is the only missing feature."""
    return imputation.impute_column(_read_archived_ads(spark, data_dir), "size")


def impute_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply chained imputation to ads missing several of the four targets, predicting each from the others in turn."""
    ads_df = _read_archived_ads(spark, data_dir)
    return imputation.impute_chained(ads_df, imputation.train_imputers(ads_df))


def evaluate_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a condition model on the larger training set produced by imputation."""
    ads_df = _read_archived_ads(spark, data_dir)
    return imputation.evaluate_condition(
        imputation.fill_missing_values(ads_df, imputation.train_imputers(ads_df))
    ).scores


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four imputers' predictions for held-out ads, with the true values and a baseline."""
    output_dir = scratch_folder(spark, "output")
    backtest_df = publish_table(
        imputation.backtest(_read_archived_ads(spark, data_dir)),
        f"{output_dir}/backtest",
    )
    write_report(
        imputation.backtest_accuracy(backtest_df), output_dir, "backtest_accuracy"
    )
    return backtest_df


def imputation_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imputers' held-out precision and recall per class, to reveal the rare classes they miss."""
    return imputation.backtest_by_class(
        imputation.backtest(_read_archived_ads(spark, data_dir))
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imputer's training accuracy and its majority-class baseline."""
    ads_df = _read_archived_ads(spark, data_dir)
    return classifiers.accuracy(
        classifiers.predict_weighted_cases(
            complete_cases(ads_df), imputation.train_imputers(ads_df)
        )
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each imputer's predictors by the number of tree splits that use them."""
    return boosted_model.feature_importance(
        spark, imputation.train_imputers(_read_archived_ads(spark, data_dir))
    )


def select_boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drive model's cross-validated log loss per boosting round; empty with fewer training rows than folds."""
    train_df = complete_cases(_read_archived_ads(spark, data_dir))
    config = BoostingConfig()
    has_enough_rows = len(train_df.take(config.folds)) == config.folds
    models = (
        train_boosted(train_df, {"drive": IMPUTER_PREDICTORS["drive"]}, config)
        if has_enough_rows
        else {}
    )
    return boosted_model.loss_curves(spark, models).drop("target")


def _with_accuracy_report(predictions_df: DataFrame) -> DataFrame:
    output_dir = scratch_folder(predictions_df.sparkSession, "output")
    published_df = publish_table(predictions_df, f"{output_dir}/predictions")
    write_report(classifiers.accuracy(published_df), output_dir, "training_accuracy")
    return published_df.select("row_id", "label", "predicted")


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted body type of each training row, using boosted trees."""
    return _with_accuracy_report(
        classifiers.boosted_classifier(_read_archived_ads(spark, data_dir), "type")
    )


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted body type of each training row, using k-nearest neighbors (k=3)."""
    return _with_accuracy_report(
        classifiers.knn_classifier(_read_archived_ads(spark, data_dir), "type")
    )


def linear_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted drive of each training row, using a linear SVM."""
    return _with_accuracy_report(
        classifiers.linear_svm_classifier(_read_archived_ads(spark, data_dir), "drive")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training accuracy of boosted trees, k-nearest neighbors and a linear classifier on each feature."""
    return studies.compare_models(spark, data_dir, scratch_folder(spark, "output"))


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scores and ranked predictors for the eleven compared models and the post-imputation condition model."""
    return studies.report_models(spark, data_dir, scratch_folder(spark, "output"))


def tune_imputers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imputer's cross-validated loss over a grid of three depths and two learning rates, marking the best."""
    return studies.tune_imputers(spark, data_dir, scratch_folder(spark, "output"))


def estimate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's asking price and the estimated typical asking price for such a vehicle."""
    return studies.estimate_prices(spark, data_dir, scratch_folder(spark, "output"))


def compare_models_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the held-out accuracy of the three classifiers on each of the four imputed attributes."""
    return classifiers.compare_models_held_out(_read_archived_ads(spark, data_dir))


def approx_nearest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each training ad's three approximate nearest neighbors, excluding itself, on all features except type."""
    encoded_cases = classifiers.encode_cases(_read_archived_ads(spark, data_dir))
    return neighbors.nearest_other_rows(
        encoded_cases.rows, encoded_cases.scales, features_except("type")
    )
