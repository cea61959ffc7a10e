"""Estimate a vehicle's typical asking price with a robust ridge regression on log price.

Asking prices include placeholders such as 1 and typos in the billions. Rather than filtering out these outliers,
the model uses iteratively reweighted least squares: each fit downweights ads that are far from the previous estimate.
"""

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, log, when

from forecourt.features import FEATURES
from forecourt.models.classifiers import is_held_out
from forecourt.operators.odometer import impute_odometer, mean_odometer
from forecourt.operators.ordering import exact_medians
from forecourt.runtime import materialize

# For each fit, the log-price residual from the previous estimate at which an ad's weight drops to one quarter.
_TOLERANCES = (2.0, 0.7)
_ITERATIONS = 30
_MAX_LOG_PRICE = math.log(2**63)


def _with_features(ads: DataFrame) -> DataFrame:
    """Hash each feature as a categorical, and add year and mileage as numeric features on a similar scale."""
    year = least(greatest(coalesce("year", lit(2010)), lit(1990)), lit(2050))
    numeric_features = {
        "decades": (year - 2010) / 10,
        "mileage": greatest("odometer", lit(0)) / 100_000,
    }
    imputed_df = impute_odometer(ads, mean_odometer(ads)).withColumns(numeric_features)
    hasher = FeatureHasher(
        inputCols=[*FEATURES, *numeric_features],
        categoricalCols=["year"],
        numFeatures=1 << 15,
    )
    return (
        hasher.setOutputCol("features")
        .transform(imputed_df)
        .select("row_id", "price", "features")
    )


def estimate_prices(ads: DataFrame) -> DataFrame:
    """Return each ad's ``price``, ``held_out`` flag, ``baseline`` (median training price) and model ``estimate``."""
    is_training = ~is_held_out() & (col("price") > 0)
    log_price = log("price")
    median = exact_medians(
        ads.filter(is_training).groupBy("price").count(), [], "price", "count"
    ).first()["median"]
    baseline = lit(median).cast("double")
    features_df = materialize(_with_features(ads))
    scored_df = features_df.withColumn("prediction", log(baseline))
    if median is not None:
        reg_param = 1 / features_df.filter(is_training).count()
        regression = LinearRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=_ITERATIONS,
        )
        for tolerance in _TOLERANCES:
            weight = (1 + ((log_price - col("prediction")) / tolerance) ** 2) ** -2
            training_df = scored_df.filter(is_training).select(
                "features", log_price.alias("label"), weight.alias("weight")
            )
            scored_df = regression.fit(training_df).transform(features_df)
    estimate = exp(least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_PRICE)))
    return scored_df.select(
        "row_id",
        "price",
        is_held_out().alias("held_out"),
        baseline.alias("baseline"),
        when(baseline.isNotNull(), estimate).alias("estimate"),
    )


def held_out_errors(estimates: DataFrame) -> DataFrame:
    """Return the median absolute error of the baseline and the estimate on held-out ads with a positive price."""
    held_out_df = estimates.filter("held_out and price > 0").unpivot(
        "price", ["baseline", "estimate"], "method", "value"
    )
    grouped_errors = held_out_df.filter("value is not null").groupBy(
        "method", F.abs(col("value") - col("price")).alias("error")
    )
    return exact_medians(
        grouped_errors.count(), ["method"], "error", "count"
    ).withColumnRenamed("median", "median_error")
