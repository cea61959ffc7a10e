"""Impute missing type, drive, cylinders and size values with gradient-boosted trees."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from forecourt.features import (
    CONDITION_PREDICTORS,
    FEATURES,
    IMPUTER_PREDICTORS,
    features_except,
)
from forecourt.functions.fields import parse_hour_and_minute
from forecourt.functions.text import nested_literal
from forecourt.models.boosted_model import Models
from forecourt.models.boosting import train_boosted
from forecourt.models.classifiers import (
    Evaluation,
    accuracy,
    is_held_out,
    predict_weighted_cases,
    predict_rows,
)
from forecourt.models.trees import BoostingConfig
from forecourt.operators.odometer import impute_odometer
from forecourt.operators.profiling import (
    all_not_null,
    complete_cases,
    imputation_target,
)
from forecourt.runtime import materialize, ship_package
from forecourt.schemas import FINAL_ADS

MAX_CHAINED_PASSES = 5

_IMPUTED_COLUMNS = [name for name in FEATURES if name in IMPUTER_PREDICTORS]


def train_imputers(ads: DataFrame, config: BoostingConfig = BoostingConfig()) -> Models:
    """Train the four imputers on the complete cases in ``ads``."""
    return train_boosted(complete_cases(ads), IMPUTER_PREDICTORS, config)


def top_class(classes: Column, scores: Column) -> Column:
    """Return the class with the highest score. Ties go to the first class."""
    return get(classes, array_position(scores, array_max(scores)).cast("int") - 1)


def with_predictions(ads: DataFrame, models: Models) -> DataFrame:
    """Add each ad's imputation ``target``, its ``classes``, their ``scores`` and the ``predicted`` class.

    Ads outside the cohorts of ``models`` get no prediction. There is no shuffle, so this also works on
    streaming DataFrames.
    """
    ship_package(ads.sparkSession)

    @arrow_udf("array<double>")
    def score(inputs: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(inputs)
        row_scores = np.full(len(batch), None, object)
        for target, model in models.items():
            indices = np.flatnonzero(pc.equal(batch["target"], target).fill_null(False))
            row_scores[indices] = np.fromiter(
                model.scores(batch.take(indices)), object, len(indices)
            )
        return pa.array(row_scores, pa.list_(pa.float64()))

    classes = nested_literal(
        {target: model.classes for target, model in models.items()},
        "map<string, array<string>>",
    )
    model_input = when(col("target").isNotNull(), struct("target", *FEATURES))
    return (
        ads.withColumn("target", imputation_target())
        .withColumns({"classes": classes[col("target")], "scores": score(model_input)})
        .withColumn("predicted", top_class(col("classes"), col("scores")))
    )


def predict_missing_values(ads: DataFrame, models: Models) -> DataFrame:
    """Return ``row_id`` and the ``with_predictions`` columns for the ads in the cohorts of ``models``."""
    imputable_df = ads.select("row_id", *FEATURES).where(
        imputation_target().isin(*models)
    )
    return with_predictions(imputable_df, models).drop(*FEATURES)


def _apply_predictions(ads: DataFrame) -> DataFrame:
    filled = {
        name: coalesce(name, when(col("target") == name, col("predicted")))
        for name in IMPUTER_PREDICTORS
    }
    return ads.withColumns(
        {**filled, "filled_column": when(col("predicted").isNotNull(), col("target"))}
    )


def fill_missing_values(ads: DataFrame, models: Models) -> DataFrame:
    """Impute the missing target of each ad in a cohort, and record the column name in ``filled_column``."""
    return _apply_predictions(with_predictions(ads, models)).select(
        *ads.columns, "filled_column"
    )


def impute_column(
    ads: DataFrame, target: str, config: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train and apply one imputer. Return ``row_id``, the ``target`` column and an ``imputed`` flag for each ad."""
    models = train_boosted(
        complete_cases(ads), {target: IMPUTER_PREDICTORS[target]}, config
    )
    return fill_missing_values(ads, models).select(
        "row_id", target, isnotnull("filled_column").alias("imputed")
    )


def merge_predictions(ads: DataFrame, predictions: DataFrame) -> DataFrame:
    """Merge predictions (``row_id``, ``target``, ``predicted``) into ``ads`` and add ``filled_column``.

    A prediction is applied only if it matches the ad's cohort, so observed values are never overwritten.
    """
    predicted_df = predictions.select("row_id", "target", "predicted")
    joined_df = ads.withColumn("target", imputation_target()).join(
        predicted_df, ["row_id", "target"], "left"
    )
    return _apply_predictions(joined_df).select(*ads.columns, "filled_column")


def build_final_listings(
    imputed_df: DataFrame, mean_odometer: float | None
) -> DataFrame:
    """Impute odometer readings, split the posting time into hour and minute, and select the final columns."""
    return (
        impute_odometer(imputed_df, mean_odometer)
        .withColumns(parse_hour_and_minute(col("time")))
        .select(*FINAL_ADS)
    )


def evaluate_condition(
    imputed_df: DataFrame, config: BoostingConfig = BoostingConfig()
) -> Evaluation:
    """Evaluate a ``condition`` classifier on the ads that are complete after imputation, giving one row of metrics."""
    complete_df = materialize(
        imputed_df.where(all_not_null(FEATURES)).select(
            "row_id", *FEATURES, "filled_column"
        )
    )
    train_df = complete_df.select(
        "row_id", "condition", *CONDITION_PREDICTORS["condition"]
    )
    models = train_boosted(train_df, CONDITION_PREDICTORS, config)
    added_df = complete_df.agg(count("filled_column").alias("added_rows"))
    metrics_df = (
        accuracy(predict_weighted_cases(complete_df, models))
        .unionByName(added_df, allowMissingColumns=True)
        .agg(
            *[
                zeroifnull(F.max(name)).alias(name)
                for name in ("train_rows", "added_rows", "classes")
            ],
            *[F.max(name).alias(name) for name in ("majority_share", "accuracy")],
        )
    )
    return Evaluation.of(metrics_df, models)


def most_frequent_classes(complete_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the mode per group and imputation ``target`` as ``predicted``, breaking ties by class name."""
    return (
        complete_df.unpivot(
            list(group_cols), list(IMPUTER_PREDICTORS), "target", "value"
        )
        .groupBy(*group_cols, "target", "value")
        .count()
        .groupBy(*group_cols, "target")
        .agg(min_by("value", struct(-col("count"), "value")).alias("predicted"))
    )


def backtest(ads: DataFrame, config: BoostingConfig = BoostingConfig()) -> DataFrame:
    """Return the ``actual``, ``baseline`` and ``predicted`` values for each held-out complete case and target.

    The imputers and the majority-class baseline are fitted on the remaining complete cases.
    """
    complete_df = complete_cases(ads)
    train_df = complete_df.where(~is_held_out())
    baselines = nested_literal(
        dict(most_frequent_classes(train_df).collect()), "map<string, string>"
    )
    return predict_rows(
        complete_df.where(is_held_out()), train_imputers(train_df, config), "row_id"
    ).select(
        "row_id",
        "target",
        col("label").alias("actual"),
        baselines[col("target")].alias("baseline"),
        "predicted",
    )


def backtest_accuracy(backtest_df: DataFrame) -> DataFrame:
    """Compute imputer and baseline accuracy per target from ``backtest`` results."""

    def compute_accuracy(name: str) -> Column:
        return avg((col(name) == col("actual")).cast("double"))

    return backtest_df.groupBy("target").agg(
        count("*").alias("held_out_rows"),
        compute_accuracy("predicted").alias("accuracy"),
        compute_accuracy("baseline").alias("baseline_accuracy"),
    )


def backtest_by_class(backtest_df: DataFrame) -> DataFrame:
    """Compute actual, predicted and correct counts, precision and recall per target and class of a ``backtest``."""
    is_actual = col("role") == "actual"
    return (
        backtest_df.withColumn("hit", col("actual") == col("predicted"))
        .unpivot(["target", "hit"], ["actual", "predicted"], "role", "value")
        .where(col("value").isNotNull())
        .groupBy("target", "value")
        .agg(
            count_if(is_actual).alias("actual_ads"),
            count_if(~is_actual).alias("predicted_ads"),
            count_if(is_actual & col("hit")).alias("correct"),
        )
        .withColumn("precision", try_divide("correct", "predicted_ads"))
        .withColumn("recall", try_divide("correct", "actual_ads"))
    )


def impute_chained(
    ads: DataFrame, models: Models, max_passes: int = MAX_CHAINED_PASSES
) -> DataFrame:
    """Impute ads with several missing targets by iteratively predicting each one from the others.

    Missing values are initialized to the column's mode. An ad has converged (``settled``) once a pass
    leaves it unchanged. Ads are independent of each other, so all passes run in one scan.
    """
    ship_package(ads.sparkSession)
    modes = dict(most_frequent_classes(complete_cases(ads)).collect())
    null_count = sum(isnull(name).cast("int") for name in IMPUTER_PREDICTORS)
    is_imputable = (
        all_not_null(features_except(*IMPUTER_PREDICTORS, "condition"))
        & (null_count > 1)
        & lit(bool(modes))
    )
    input_df = ads.where(is_imputable).select(
        "row_id",
        *FEATURES,
        null_count.alias("gaps"),
        lit(0).alias("passes"),
        lit(False).alias("settled"),
    )

    def impute_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            is_missing = batch.isna()
            pdf = batch.fillna(modes)
            for _ in range(max_passes):
                unconverged = ~pdf["settled"]
                pdf = pdf.assign(passes=pdf["passes"] + unconverged, settled=True)
                for target in IMPUTER_PREDICTORS:
                    update_mask = unconverged & is_missing[target]
                    predicted = np.asarray(
                        models[target].predict(
                            pa.RecordBatch.from_pandas(pdf[update_mask])
                        )
                    )
                    pdf.loc[update_mask, "settled"] &= (
                        pdf.loc[update_mask, target] == predicted
                    )
                    pdf.loc[update_mask, target] = predicted
            yield pdf

    return input_df.mapInPandas(impute_batches, input_df.schema).select(
        "row_id", "gaps", *_IMPUTED_COLUMNS, "passes", "settled"
    )
