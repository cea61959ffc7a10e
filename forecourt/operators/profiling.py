"""Profile missing values in cleaned ads and identify the rows eligible for training or imputation."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    try_divide,
    when,
    zeroifnull,
)

from forecourt.features import (
    COHORTS,
    CORRECTED_COHORTS,
    FEATURES,
    IMPUTER_PREDICTORS,
    Cohorts,
)
from forecourt.functions.fields import nan_to_null
from forecourt.operators.odometer import valid_odometer
from forecourt.operators.reports import ReportRows, labelled_rows, summarize
from forecourt.runtime import materialize


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null. Empty strings count as present."""
    return reduce(operator.and_, map(isnotnull, columns))


def in_cohort(target: str, cohorts: Cohorts = COHORTS) -> Column:
    """Return whether an ad is missing ``target`` but has the features required to predict it."""
    return isnull(target) & all_not_null(cohorts[target])


def imputation_target() -> Column:
    """Return the name of the column that can be imputed for an ad, or null. The imputers' cohorts are disjoint."""
    return coalesce(*[when(in_cohort(target), target) for target in IMPUTER_PREDICTORS])


def complete_cases(ads: DataFrame) -> DataFrame:
    """Return the training set: ``row_id`` and the features of the ads with no null features."""
    return ads.filter(all_not_null(FEATURES)).select("row_id", *FEATURES)


def _null_counts(df: DataFrame) -> ReportRows:
    row_count = count("*")
    values = {
        name: nan_to_null(col(name)) if dtype == "double" else col(name)
        for name, dtype in df.dtypes
    }
    return {
        name: {"null_count": row_count - count(value), "total_rows": row_count}
        for name, value in values.items()
    }


def null_profile(df: DataFrame) -> DataFrame:
    """Count the nulls in each column. NaN is treated as null."""
    return summarize(df, "column_name", _null_counts(df))


def imputation_cohorts(ads: DataFrame, cohorts: Cohorts = COHORTS) -> DataFrame:
    """Return one (``row_id``, ``target``) row for each cohort that an ad belongs to."""
    targets = array(*[when(in_cohort(target, cohorts), target) for target in cohorts])
    return ads.select("row_id", explode(targets).alias("target")).filter(
        col("target").isNotNull()
    )


def _cohort_counts() -> ReportRows:
    return {
        target: {
            "missing": count_if(isnull(target)),
            "cohort": count_if(in_cohort(target)),
            "cohort_corrected": count_if(in_cohort(target, CORRECTED_COHORTS)),
        }
        for target in COHORTS
    }


def cohort_sizes(ads: DataFrame) -> DataFrame:
    """Count the ads missing each target, and how many of them are in its default and corrected cohorts."""
    return summarize(ads, "target", _cohort_counts())


class Profile(NamedTuple):
    """Dataset-level statistics that imputation uses and reports."""

    null_profile: DataFrame
    cohort_sizes: DataFrame
    mean_odometer: float | None


def profile_ads(ads: DataFrame) -> Profile:
    """Compute the full ``Profile`` in a single pass over ``ads``."""
    stats_df = materialize(
        ads.agg(
            labelled_rows("column_name", _null_counts(ads)).alias("nulls"),
            labelled_rows("target", _cohort_counts()).alias("cohorts"),
            avg(valid_odometer()).alias("mean"),
        )
    )
    return Profile(
        stats_df.select(inline("nulls")),
        stats_df.select(inline("cohorts")),
        stats_df.first()["mean"],
    )


def class_counts(ads: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the exact distinct count of each feature among the complete cases and among all ads."""
    distinct_values_df = (
        ads.withColumn("complete", all_not_null(features))
        .unpivot(
            "complete",
            [col(name).cast("string").alias(name) for name in features],
            "feature",
            "value",
        )
        .filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(bool_or("complete").alias("in_training"))
    )
    counts = {
        name: {
            "training_classes": count_if((col("feature") == name) & col("in_training")),
            "all_classes": count_if(col("feature") == name),
        }
        for name in features
    }
    return summarize(distinct_values_df, "column_name", counts)


def missing_patterns(ads: DataFrame) -> DataFrame:
    """Return each combination of missing features with its count and share of ads, and whether it is imputable."""
    pattern = concat_ws(",", *[when(isnull(name), name) for name in FEATURES])
    null_count = size(array_remove(split("pattern", ","), ""))
    share = col("ads") / ads.agg(count("*")).scalar()
    return (
        ads.groupBy(
            pattern.alias("pattern"), imputation_target().isNotNull().alias("imputable")
        )
        .agg(count("*").alias("ads"))
        .select(
            "pattern",
            null_count.alias("gaps"),
            "ads",
            share.alias("share"),
            "imputable",
        )
    )


def feature_drift(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Measure drift per feature: values in ``new_df`` unseen in ``train_df``, and the total variation ``distance``."""
    string_cols = [col(name).cast("string").alias(name) for name in features]
    combined_df = train_df.select(lit(False).alias("is_new"), *string_cols).union(
        new_df.select(lit(True), *string_cols)
    )
    grouped = combined_df.unpivot("is_new", list(features), "feature", "value").groupBy(
        "feature", "value"
    )
    counts_df = materialize(
        grouped.agg(
            count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
        )
    )
    counts_df = counts_df.filter("value is not null")
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("old").alias("all_old"), F.sum("new").alias("all_new")
    )
    share_diff = F.abs(try_divide("old", "all_old") - try_divide("new", "all_new"))
    is_unseen = col("old") == 0
    count_exprs = {
        "train_rows": col("old"),
        "new_rows": col("new"),
        "unseen_values": is_unseen.cast("int"),
        "unseen_rows": when(is_unseen, col("new")),
    }

    def build_metrics(feature: str) -> dict[str, Column]:
        is_feature = col("feature") == feature
        count_metrics = {
            name: zeroifnull(F.sum(when(is_feature, expr)))
            for name, expr in count_exprs.items()
        }
        return count_metrics | {"distance": F.sum(when(is_feature, share_diff)) / 2}

    with_totals_df = counts_df.join(broadcast(totals_df), "feature")
    return summarize(
        with_totals_df, "column_name", {name: build_metrics(name) for name in features}
    )
