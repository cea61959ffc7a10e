"""Impute missing and outlier odometer readings with the mean of the valid readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, when

from forecourt.functions.fields import nan_to_null

MAX_ODOMETER = 500_000


def valid_odometer(limit: float = MAX_ODOMETER) -> Column:
    """Return the odometer reading if it is strictly below ``limit``, otherwise null."""
    return when(col("odometer") < limit, col("odometer"))


def bounded_mean(ads: DataFrame, limit: float = MAX_ODOMETER) -> DataFrame:
    """Return one row with the mean (``mean_odometer``) and count (``readings``) of values strictly below ``limit``."""
    reading = valid_odometer(limit)
    return ads.agg(
        avg(reading).alias("mean_odometer"), count(reading).alias("readings")
    )


def mean_odometer(ads: DataFrame, limit: float = MAX_ODOMETER) -> float | None:
    """Return ``bounded_mean`` as a scalar, or None if there are no valid readings."""
    return bounded_mean(ads, limit).first().mean_odometer


def impute_odometer(
    ads: DataFrame, mean: float | None, limit: float = MAX_ODOMETER
) -> DataFrame:
    """Replace readings that are missing or above ``limit`` with ``mean``.

    Truncates all readings to whole miles and adds the ``imputed`` and ``mean_odometer`` columns.
    """
    reading = nan_to_null(col("odometer"))
    fill_value = lit(mean).cast("double")
    is_imputed = reading.isNull() | (reading > limit)
    miles = when(is_imputed, fill_value).otherwise(reading).try_cast("int")
    return ads.withColumns(
        {"odometer": miles, "imputed": is_imputed, "mean_odometer": fill_value}
    )
