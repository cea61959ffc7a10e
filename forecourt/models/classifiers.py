"""Train and evaluate boosted tree, k-NN and linear SVM classifiers on the complete cases."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from forecourt.features import FEATURES, IMPUTER_PREDICTORS, Predictors, features_except
from forecourt.models.boosted_model import BoostedModel, Models, feature_importance
from forecourt.models.boosting import train_boosted
from forecourt.models.linear_svm import LinearModel, train_linear_svm
from forecourt.models.neighbors import knn_outcomes, knn_predictions
from forecourt.models.trees import BoostingConfig
from forecourt.operators.encoding import (
    Scale,
    decode_labels,
    encode_labels,
    compute_scales,
    build_value_dictionary,
)
from forecourt.operators.profiling import complete_cases
from forecourt.runtime import materialize, run_concurrently, ship_package

# Comparison models are allowed more boosting rounds than the imputers.
COMPARISON_CONFIG = BoostingConfig(max_rounds=1000)
HOLDOUT_INTERVAL = 5


class EncodedCases(NamedTuple):
    """Label-encoded complete cases, the dictionary built from all ads, and the standardization scales."""

    rows: DataFrame
    dictionary: DataFrame
    scales: Mapping[str, Scale]

    def decoded(self, predictions: DataFrame, target: str) -> DataFrame:
        """Decode the ``label`` and ``predicted`` columns back to the target's original values."""
        column_types = {"label": "string", "predicted": "string"}
        target_entries = self.dictionary.filter(col("column_name") == target)
        lookup = target_entries.withColumn(
            "column_name", explode(lit(list(column_types)))
        )
        return decode_labels(predictions, lookup, list(column_types), column_types)


def encode_cases(ads: DataFrame, train_filter: Column | None = None) -> EncodedCases:
    """Encode the complete cases for the distance-based and linear classifiers.

    Scales are computed from the cases matching ``train_filter``, or from all cases by default.
    """
    dictionary = build_value_dictionary(ads)
    encoded_df = materialize(encode_labels(complete_cases(ads), dictionary))
    return EncodedCases(
        encoded_df,
        dictionary,
        compute_scales(
            encoded_df if train_filter is None else encoded_df.filter(train_filter)
        ),
    )


def is_held_out() -> Column:
    """Return whether a complete case is in the holdout set. All other cases are used for training."""
    return col("row_id") % HOLDOUT_INTERVAL == 0


def predict_rows(
    df: DataFrame,
    models: Mapping[str, BoostedModel | LinearModel],
    passthrough_col: str,
) -> DataFrame:
    """Return ``label`` and ``predicted`` as strings per row and ``target``, keeping the bigint ``passthrough_col``."""
    ship_package(df.sparkSession)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for target, model in models.items():
                predicted = (
                    model.predict(batch) if len(model.classes) else pa.nulls(len(batch))
                )
                yield pa.record_batch(
                    {
                        passthrough_col: batch[passthrough_col],
                        "target": pa.repeat(target, len(batch)),
                        "label": batch[target].cast("string"),
                        "predicted": predicted.cast("string"),
                    }
                )

    schema = f"{passthrough_col} bigint, target string, label string, predicted string"
    return df.select(passthrough_col, *FEATURES).mapInArrow(predict_partition, schema)


def predict_weighted_cases(
    cases: DataFrame, models: Mapping[str, BoostedModel | LinearModel]
) -> DataFrame:
    """Run ``predict_rows`` on deduplicated cases, with each case's row count as ``weight``."""
    return predict_rows(
        cases.groupBy(*FEATURES).agg(count("*").alias("weight")), models, "weight"
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the row count, class count, majority-class share and accuracy for each ``target``.

    Rows are weighted by the ``weight`` column if it is present.
    """
    weight = col("weight") if "weight" in predictions.columns else lit(1)
    correct_weight = when(col("label") == col("predicted"), weight).otherwise(0)
    return (
        predictions.groupBy("target", "label")
        .agg(F.sum(weight).alias("rows"), F.sum(correct_weight).alias("hits"))
        .groupBy("target")
        .agg(
            F.sum("rows").alias("train_rows"),
            count("*").alias("classes"),
            (F.max("rows") / F.sum("rows")).alias("majority_share"),
            (F.sum("hits") / F.sum("rows")).alias("accuracy"),
        )
    )


def _predictors_for_targets(*targets: str) -> Predictors:
    return {target: features_except(target) for target in targets}


def boosted_classifier(
    ads: DataFrame, target: str, settings: BoostingConfig = COMPARISON_CONFIG
) -> DataFrame:
    """Train boosted trees on the other features and return ``label`` and ``predicted`` for each complete case."""
    cases = complete_cases(ads)
    return predict_rows(
        cases, train_boosted(cases, _predictors_for_targets(target), settings), "row_id"
    )


def knn_classifier(ads: DataFrame, target: str) -> DataFrame:
    """Return ``label`` and ``predicted`` for each complete case, using a vote of its three nearest neighbors."""
    cases = encode_cases(ads)
    return cases.decoded(
        knn_predictions(cases.rows, cases.scales, _predictors_for_targets(target)),
        target,
    )


def linear_svm_classifier(ads: DataFrame, target: str) -> DataFrame:
    """Train a linear SVM and return ``label`` and ``predicted`` for each complete case."""
    cases = encode_cases(ads)
    models = train_linear_svm(cases.rows, cases.scales, _predictors_for_targets(target))
    return cases.decoded(predict_rows(cases.rows, models, "row_id"), target)


class Evaluation(NamedTuple):
    """Model ``scores``, plus feature ``importance`` and the number of ``rounds`` for the boosted models."""

    scores: DataFrame
    importance: DataFrame
    rounds: Mapping[str, int]

    @classmethod
    def of(cls, scores: DataFrame, boosted_models: Models) -> "Evaluation":
        rounds = {target: len(model.trees) for target, model in boosted_models.items()}
        return cls(
            scores, feature_importance(scores.sparkSession, boosted_models), rounds
        )


def _compare(
    ads: DataFrame,
    predictors: Predictors,
    settings: BoostingConfig,
    held_out: Column,
    scored: Column,
) -> Evaluation:
    """Train each classifier on the complete cases not ``held_out`` and compute its accuracy on the ``scored`` ones."""
    cases = complete_cases(ads)
    encoded = encode_cases(ads, ~held_out)
    flagged_df = encoded.rows.withColumn("held_out", held_out)
    eval_df = encoded.rows.filter(scored)
    boosted_models, knn_results, svm_models = run_concurrently(
        ads.sparkSession,
        lambda: train_boosted(cases.filter(~held_out), predictors, settings),
        lambda: materialize(
            knn_outcomes(flagged_df, eval_df, encoded.scales, predictors)
        ),
        lambda: train_linear_svm(
            encoded.rows.filter(~held_out), encoded.scales, predictors
        ),
    )
    predictions = {
        "boosted_trees": predict_weighted_cases(cases.filter(scored), boosted_models),
        "knn": knn_results,
        "linear_svm": predict_weighted_cases(eval_df, svm_models),
    }
    scores = [
        accuracy(df).withColumn("classifier", lit(name))
        for name, df in predictions.items()
    ]
    report = reduce(DataFrame.unionByName, scores).select(
        "target", "classifier", "train_rows", "classes", "majority_share", "accuracy"
    )
    return Evaluation.of(report, boosted_models)


def compare_models(
    ads: DataFrame,
    targets: Sequence[str] = FEATURES,
    settings: BoostingConfig = COMPARISON_CONFIG,
) -> Evaluation:
    """Compute the training ``accuracy`` of each ``classifier`` on each of the ``targets``."""
    return _compare(
        ads,
        _predictors_for_targets(*targets),
        settings,
        held_out=lit(False),
        scored=lit(True),
    )


def compare_models_held_out(
    ads: DataFrame,
    targets: Sequence[str] = tuple(IMPUTER_PREDICTORS),
    settings: BoostingConfig = COMPARISON_CONFIG,
) -> DataFrame:
    """Compute the ``compare_models`` metrics on the holdout set, so overfitting does not inflate them."""
    comparison = _compare(
        ads,
        _predictors_for_targets(*targets),
        settings,
        held_out=is_held_out(),
        scored=is_held_out(),
    )
    return comparison.scores.withColumnRenamed("train_rows", "held_out_rows")
