"""Market summaries aggregated from cleaned ads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    grouping,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    log,
    try_divide,
    try_subtract,
    weekday,
    when,
    year,
)

from forecourt.functions.fields import parse_hour_and_minute
from forecourt.operators.odometer import impute_odometer, mean_odometer
from forecourt.operators.ordering import exact_medians
from forecourt.runtime import materialize

_ROLLUP_LEVELS = ("state", "make", "year")
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# KLL sketch size. Keeps the rank error near 0.15%; groups smaller than this are exact.
_SKETCH_SIZE = 2048


def price_by_make_year(ads: DataFrame) -> DataFrame:
    """Compute ad counts and the mean non-null price per make and model year."""
    return ads.groupBy("make", "year").agg(
        count("*").alias("ads"),
        count("price").alias("priced_ads"),
        avg("price").alias("mean_price"),
    )


def market_rollup(ads: DataFrame) -> DataFrame:
    """Roll up ad count, exact median price and mean mileage by state, make and year, with subtotals.

    ``depth`` is the number of those columns that a row is grouped by. Medians are computed from counts per
    distinct price, so no single task has to hold all prices for a state or for the whole market.
    """
    group_cols = ["depth", *_ROLLUP_LEVELS]
    totals = [F.sum(name).alias(name) for name in ("ads", "miles", "readings")]
    base_agg_df = (
        impute_odometer(ads, mean_odometer(ads))
        .groupBy(*_ROLLUP_LEVELS, when(col("price") > 0, col("price")).alias("price"))
        .agg(
            count("*").alias("ads"),
            F.sum("odometer").alias("miles"),
            count("odometer").alias("readings"),
        )
    )
    depth = (len(_ROLLUP_LEVELS) - sum(map(grouping, _ROLLUP_LEVELS))).cast("int")
    grouping_sets = [
        [*_ROLLUP_LEVELS[:size], "price"] for size in range(len(_ROLLUP_LEVELS) + 1)
    ]
    by_price_df = materialize(
        base_agg_df.groupingSets(grouping_sets, *_ROLLUP_LEVELS, "price").agg(
            depth.alias("depth"), *totals
        )
    )
    medians_df = exact_medians(
        by_price_df.select(*group_cols, "price", "ads").dropna(subset="price"),
        group_cols,
        "price",
        "ads",
    )
    return (
        by_price_df.unionByName(medians_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.sum("ads").alias("ads"),
            F.max("median").alias("median_price"),
            try_divide(F.sum("miles"), F.sum("readings")).alias("mean_odometer"),
        )
    )


def depreciation_curves(ads: DataFrame) -> DataFrame:
    """Compute the priced ad count, exact median price and fitted depreciation curve per make, model and age.

    Age is the posting year minus the model year. The curve is exponential, fitted by least squares on the log median
    prices and weighted by ad count. It gives ``fitted_price`` and ``yearly_retention``, the fraction of its price that
    a vehicle retains each year. Both are null for a make and model with only one distinct age.
    """
    group_cols = ["make", "model", "age"]
    with_age_df = ads.withColumn("age", try_subtract(year("date"), "year"))
    priced_df = with_age_df.filter(col("price") > 0).dropna(subset=group_cols)
    by_price_df = materialize(
        priced_df.groupBy(*group_cols, "price").agg(count("*").alias("ads"))
    )
    medians_df = (
        by_price_df.unionByName(
            exact_medians(by_price_df, group_cols, "price", "ads"),
            allowMissingColumns=True,
        )
        .groupBy(*group_cols)
        .agg(F.sum("ads").alias("ads"), F.max("median").alias("median_price"))
    )
    # Window partitions are small: after aggregation, each make and model has one row per age.
    vehicle_window = Window.partitionBy("make", "model")
    age = col("age").cast("double")
    log_price = log("median_price")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("ads")).over(vehicle_window) / F.sum("ads").over(
            vehicle_window
        )

    centered_age = col("older")
    mean_log_price = col("mean_level")
    slope = try_divide(
        weighted_mean(centered_age * (log_price - mean_log_price)),
        weighted_mean(centered_age * centered_age),
    )
    return (
        medians_df.withColumns(
            {"older": age - weighted_mean(age), "mean_level": weighted_mean(log_price)}
        )
        .withColumn("slope", when(count("*").over(vehicle_window) > 1, slope))
        .select(
            *medians_df.columns,
            exp(mean_log_price + col("slope") * centered_age).alias("fitted_price"),
            exp("slope").alias("yearly_retention"),
        )
    )


def posting_activity(ads: DataFrame) -> DataFrame:
    """Compute the count and share of each city's ads by weekday (Monday is 1) and posting hour."""
    city_window = Window.partitionBy("state", "city")
    return (
        ads.withColumns(parse_hour_and_minute(col("time")))
        .filter(
            col("date").isNotNull()
            & (col("posting_hour") < 24)
            & (col("posting_min") < 60)
        )
        .groupBy(
            "state", "city", (weekday("date") + 1).alias("weekday"), "posting_hour"
        )
        .agg(count("*").alias("ads"))
        # Window partitions are small: after aggregation, each city has at most one row per hour of the week.
        .withColumn("share", col("ads") / F.sum("ads").over(city_window))
    )


def approx_price_quantiles(ads: DataFrame) -> DataFrame:
    """Compute approximate quartiles of the positive prices per make and model."""
    quartiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(rank)).alias(name)
        for name, rank in _QUARTILES.items()
    ]
    return (
        ads.filter(
            col("make").isNotNull() & col("model").isNotNull() & (col("price") > 0)
        )
        .groupBy("make", "model")
        .agg(
            count("*").alias("ads"),
            kll_sketch_agg_bigint("price", _SKETCH_SIZE).alias("sketch"),
        )
        .select("make", "model", "ads", *quartiles)
    )
