"""Hourly change volume forecast: a weekly seasonal profile scaled by a linear trend.

The profile uses medians because outages and spikes of resent records are common in a feed.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelsync.functions.clock import timestamp_literal, seconds_between, window_start
from keelsync.models.store import ModelStore
from keelsync.session import materialize

_HOUR = timedelta(hours=1)
_WEEK_HOURS = 168
_HOUR_OF_WEEK_KEY = ["weekday", "hour"]
_OUTAGE_RATIO = 0.1
# Ridge penalty that halves the slope with one week of history and has little effect with many.
_TREND_DAMPING = sum((24 * day) ** 2 for day in range(-3, 4))


def count_records_by_hour(
    df: DataFrame, time_column: str, cutoff: datetime
) -> DataFrame:
    """Count `records` per hour, zero-filled, from the first record to a week after the cutoff.

    `hour_no` is the offset in hours from the cutoff. Empty weeks are omitted unless adjacent to
    the cutoff, so that one record with a wrong year does not fill the history with zeros.
    """
    hour_no = F.floor(
        seconds_between(timestamp_literal(cutoff), window_start(time_column, _HOUR))
        / _HOUR.seconds
    )
    counts = (
        df.groupBy(hour_no.alias("hour_no"))
        .count()
        .filter(F.col("hour_no") < _WEEK_HOURS)
    )
    counts = materialize(counts)
    active_weeks = counts.select(F.floor(F.col("hour_no") / _WEEK_HOURS))
    weeks = df.sparkSession.range(-1, 1, numPartitions=1).union(active_weeks)
    first_hour = F.col("id") * _WEEK_HOURS
    hours = weeks.distinct().select(
        F.explode(F.sequence(first_hour, first_hour + _WEEK_HOURS - 1)).alias("hour_no")
    )
    hour_start = timestamp_literal(cutoff) + F.col("hour_no") * F.lit(_HOUR)
    return hours.join(counts, "hour_no", "left").select(
        "hour_no",
        hour_start.alias("hour_start"),
        F.weekday(hour_start).alias("weekday"),
        F.hour(hour_start).alias("hour"),
        F.zeroifnull("count").alias("records"),
    )


def fit_volume(hourly_counts: DataFrame) -> DataFrame:
    """Fit the `typical` count per hour of the week, and the trend's `level` and hourly `growth`."""
    past = hourly_counts.filter(F.col("hour_no") < 0)
    first_active_hour = past.filter(F.col("records") > 0).agg(F.min("hour_no")).scalar()
    by_day_type_hour = Window.partitionBy(F.col("weekday") >= 5, "hour")
    by_hour_of_week = Window.partitionBy(*_HOUR_OF_WEEK_KEY)

    # Pool by day type (weekday or weekend), unless an hour of the week deviates in every week.
    pooled_median = F.median("records").over(by_day_type_hour)
    margin = pooled_median / 10 + 2 * F.sqrt(pooled_median + 1)
    always_deviates = (F.count("*").over(by_hour_of_week) > 1) & (
        (F.min("records").over(by_hour_of_week) > pooled_median + margin)
        | (F.max("records").over(by_hour_of_week) < pooled_median - margin)
    )
    typical = F.when(
        always_deviates, F.median("records").over(by_hour_of_week)
    ).otherwise(pooled_median)
    history = past.filter(F.col("hour_no") >= first_active_hour).withColumn(
        "typical", typical
    )

    # Fit the trend to the ratio of actual to typical daily volume, with spikes capped.
    capped_records = F.least("records", 3 * F.col("typical") + 3)
    daily_ratios = history.groupBy(F.floor(F.col("hour_no") / 24)).agg(
        F.avg("hour_no").alias("at"),
        F.try_divide(F.sum(capped_records), F.sum("typical")).alias("ratio"),
    )
    # Exclude near-empty days, which indicate an outage or a record with a wrong date.
    daily_ratios = daily_ratios.filter(F.col("ratio") > _OUTAGE_RATIO)
    penalized_sxx = F.regr_sxx("ratio", "at") + _TREND_DAMPING
    growth = F.zeroifnull(F.regr_sxy("ratio", "at") / penalized_sxx)
    level = F.coalesce(F.avg("ratio") - growth * F.regr_avgx("ratio", "at"), F.lit(1.0))
    trend = daily_ratios.agg(F.struct(level.alias("level"), growth.alias("growth")))
    profile = history.select(*_HOUR_OF_WEEK_KEY, "typical").distinct()
    return profile.withColumn("trend", trend.scalar()).select(
        *_HOUR_OF_WEEK_KEY, "typical", "trend.*"
    )


def forecast_week(
    df: DataFrame, time_column: str, cutoff: datetime, store: ModelStore
) -> DataFrame:
    """Forecast the 168 hours from `cutoff`, training only on the full history before it.

    The stored mean absolute error compares the forecast with a seasonal naive baseline: the same
    hour of the previous week.
    """
    hourly_counts = materialize(count_records_by_hour(df, time_column, cutoff))
    model = store.model.replace(fit_volume(hourly_counts))
    forecast = F.col("typical") * (F.col("level") + F.col("growth") * F.col("hour_no"))
    baseline = F.lag("records").over(
        Window.partitionBy(*_HOUR_OF_WEEK_KEY).orderBy("hour_no")
    )
    predictions = store.predictions.replace(
        hourly_counts.withColumn("baseline_records", baseline)
        .filter(F.col("hour_no") >= 0)
        .join(model, _HOUR_OF_WEEK_KEY, "left")
        .select(
            "hour_start",
            F.col("records").alias("actual_records"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_records"),
            "baseline_records",
        )
    )
    errors = (
        F.avg(F.abs(F.col(f"{name}_records") - F.col("actual_records"))).alias(name)
        for name in ("forecast", "baseline")
    )
    store.quality.replace(
        predictions.agg(*errors).unpivot([], None, "predictor", "mean_absolute_error")
    )
    return predictions.drop("baseline_records")
