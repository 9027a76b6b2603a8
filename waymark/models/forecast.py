"""Forecasts of daily message counts per zone."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    get,
    greatest,
    lit,
    sequence,
    to_date,
    try_divide,
)

from waymark.analytics.zones import filter_zoned_messages
from waymark.functions.clock import timestamp_or_now
from waymark.functions.columns import sum_of
from waymark.models.learning import Backtest
from waymark.sources.scratch import stage

BASELINE_DAYS = 28
# Lookback windows, in days, for the moving averages. The longest is also used to estimate weekly seasonality.
LEVEL_SPANS = (7, BASELINE_DAYS, 112)
# Ridge penalty on deviations from the seasonal baseline, equivalent to a prior stddev of about 0.3 on each weight.
SHRINKAGE = 10.0


def count_daily_messages(messages: DataFrame) -> DataFrame:
    return (
        filter_zoned_messages(messages)
        .groupBy("zone_id", to_date("event_time").alias("day"))
        .count()
    )


def forecast_messages(messages: DataFrame, backtest: Backtest) -> DataFrame:
    """Return a ``forecast`` and a flat ``baseline`` (the last four weeks' mean) per zone and day of the horizon.

    The forecast combines the zone's moving averages, scaled by the weekly seasonality of all zones, with the zone's
    own mean for that weekday. One regression over all zones and earlier views fits the weights, which also capture
    the trend. It is regularised toward the seasonal baseline and falls back to it when there is no training history.
    """
    features = [
        *(col(f"level_{days}") * col("pattern") for days in LEVEL_SPANS),
        col("weekday_level"),
    ]
    baseline = col(f"level_{BASELINE_DAYS}")
    seasonal_baseline = baseline * col("pattern")
    examples = stage(
        _build_horizon_features(stage(count_daily_messages(messages)), backtest)
    )
    # Count variance is proportional to the mean; without weighting, the largest zone would dominate the fit.
    weights = fit_ridge(
        examples.filter((col("view") > 0) & (baseline > 0)),
        features,
        col("count") - seasonal_baseline,
        1 + baseline,
    )
    forecast = seasonal_baseline + sum_of(
        feature * weight for feature, weight in zip(features, weights)
    )
    return examples.filter("view = 0").select(
        "zone_id",
        "day",
        greatest(forecast, lit(0.0)).alias("forecast"),
        baseline.alias("baseline"),
    )


def fit_ridge(
    df: DataFrame, features: list[Column], target: Column, variance: Column
) -> list[float]:
    """Fit a ridge regression and return its weights, aggregating the normal equations in a single pass."""
    products = (
        F.sum(left * right / variance)
        for left in features
        for right in (*features, target)
    )
    sums = np.array([value or 0.0 for value in df.agg(*products).first()]).reshape(
        len(features), -1
    )
    return np.linalg.solve(
        sums[:, :-1] + SHRINKAGE * np.eye(len(features)), sums[:, -1]
    ).tolist()


def _build_horizon_features(daily_counts: DataFrame, backtest: Backtest) -> DataFrame:
    """Return point-in-time moving averages and the observed ``count`` per zone, view and day of its horizon."""
    max_span = max(LEVEL_SPANS)

    def moving_average(days: int, condition: str = "true") -> Column:
        return expr(
            f"sum(IF(days_ago BETWEEN 1 AND {days} AND {condition}, count, 0)) / {days}"
        )

    levels = [moving_average(days).alias(f"level_{days}") for days in LEVEL_SPANS]
    weekday_means = array(
        *(
            moving_average(max_span, f"weekday(day) = {weekday}") * 7
            for weekday in range(7)
        )
    )
    horizon_start = date_sub(
        to_date(timestamp_or_now(backtest.cut_off)), col("view") * backtest.horizon_days
    )
    day_window = Window.partitionBy("view", "day")
    seasonal_index = try_divide(
        F.sum("weekday_level").over(day_window),
        F.sum(f"level_{max_span}").over(day_window),
    )
    return (
        backtest.in_views(daily_counts, "day")
        .groupBy("zone_id", "view")
        .agg(*levels, weekday_means.alias("week"))
        .withColumn(
            "day",
            explode(
                sequence(
                    horizon_start, date_add(horizon_start, backtest.horizon_days - 1)
                )
            ),
        )
        .withColumn("weekday_level", get("week", F.weekday("day")))
        .withColumn("pattern", coalesce(seasonal_index, lit(1.0)))
        .join(daily_counts, ["zone_id", "day"], "left")
        .fillna({"count": 0})
    )


def with_actuals(forecast: DataFrame, holdout_messages: DataFrame) -> DataFrame:
    actuals = count_daily_messages(holdout_messages).withColumnRenamed(
        "count", "actual"
    )
    return forecast.join(actuals, ["zone_id", "day"], "left").fillna({"actual": 0})
