"""Forecast next week's hourly query arrivals per cube from recent volume and weekly seasonality."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
)

from runledger.functions.numbers import floor_div
from runledger.functions.times import MICROS_PER_HOUR, epoch_micros
from runledger.models.features import Evaluation
from runledger.operators.history import user_queries
from runledger.operators.relational import zero_if_null
from runledger.scratch import checkpoint
from runledger.sources.history import History

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY


def forecast_load(
    history: History,
    cutoff: datetime,
    output: str,
    half_life_weeks: float = 4,
    prior_queries: int = 5_000,
) -> Evaluation:
    """Forecast the week starting at ``cutoff`` from earlier queries only, and evaluate against ``actual`` arrivals.

    Weights of past weeks decay exponentially with ``half_life_weeks``, so the forecast tracks growth. Each cube's
    weekly profile is blended with the pooled profile of all cubes, and gets half the weight once the cube has
    ``prior_queries`` queries.
    """
    cutoff_us = epoch_micros(cutoff)
    offset_us = unix_micros("planning_started") - cutoff_us
    is_in_scope = col("cube_name").isNotNull() & (
        offset_us < _HOURS_PER_WEEK * MICROS_PER_HOUR
    )
    hourly_counts = checkpoint(
        user_queries(history.where(queries_planned=is_in_scope))
        .groupBy("cube_name", floor_div(offset_us, MICROS_PER_HOUR).alias("hour"))
        .agg(count("*").alias("arrivals"), F.min(offset_us).alias("earliest"))
    )
    past_counts = hourly_counts.where(col("hour") < 0)
    (earliest_offset_us,) = past_counts.agg(F.min("earliest")).first()
    hours_observed = -(earliest_offset_us or -1) / MICROS_PER_HOUR

    actuals = hourly_counts.select("cube_name", "hour", col("arrivals").alias("actual"))
    forecast = (
        _build_weekly_profile(
            _compute_hourly_rates(past_counts, hours_observed, half_life_weeks),
            prior_queries,
        )
        .join(actuals, ["cube_name", "hour"], "left")
        .withColumns(zero_if_null("actual"))
    )
    hour_start = timestamp_micros(col("hour") * MICROS_PER_HOUR + cutoff_us).alias(
        "hour_start"
    )
    metrics = forecast.agg(
        F.sum("actual").alias("queries"),
        _sum_squared_errors(col("forecast")).alias("squared_error"),
        _sum_squared_errors(col("seen") / hours_observed).alias("flat_squared_error"),
    )
    predictions = forecast.select("cube_name", hour_start, "actual", "forecast")
    return Evaluation(predictions, metrics).store(output, "load_forecast")


def _compute_hourly_rates(
    past_counts: DataFrame, hours_observed: float, half_life_weeks: float
) -> DataFrame:
    """Compute exponentially weighted mean arrivals per cube and hour of the week, including weeks with no arrivals."""
    decay = 0.5 ** (1 / half_life_weeks)
    weeks_ago = floor_div(-col("hour") - 1, _HOURS_PER_WEEK)
    totals = past_counts.groupBy(
        "cube_name", pmod("hour", lit(_HOURS_PER_WEEK)).alias("hour")
    ).agg(
        F.sum("arrivals").alias("arrivals"),
        F.sum(col("arrivals") * F.pow(decay, weeks_ago)).alias("faded"),
    )
    weeks_observed = floor_div(col("hour") + math.ceil(hours_observed), _HOURS_PER_WEEK)
    return totals.withColumn(
        "rate", col("faded") * (1 - decay) / (1 - F.pow(decay, weeks_observed))
    )


def _build_weekly_profile(rates: DataFrame, prior_queries: int) -> DataFrame:
    """Return a ``forecast`` for every cube and hour of the week, with the cube's total query count in ``seen``."""
    calendar_columns = {
        "day": floor_div(col("hour"), _HOURS_PER_DAY),
        "time": col("hour") % _HOURS_PER_DAY,
    }
    hour_of_week = explode(
        sequence(lit(0), lit(_HOURS_PER_WEEK - 1)).cast("array<long>")
    ).alias("hour")
    profile = rates.select("cube_name").distinct().select("cube_name", hour_of_week)
    profile = profile.join(rates, ["cube_name", "hour"], "left").withColumns(
        calendar_columns
    )
    for name in calendar_columns:
        pooled_rates = (
            rates.withColumns(calendar_columns)
            .groupBy(name)
            .agg(F.sum("rate").alias(f"{name}_rate"))
        )
        profile = profile.join(pooled_rates, name, "left")

    cube_window = Window.partitionBy("cube_name")
    seasonality = col("day_rate") * col("time_rate")
    prior_rate = (
        F.sum("rate").over(cube_window)
        * seasonality
        / F.sum(seasonality).over(cube_window)
    )
    cube_weight = col("seen") / (col("seen") + prior_queries)
    return (
        profile.withColumns(zero_if_null("rate", "day_rate", "time_rate"))
        .withColumn("seen", F.sum("arrivals").over(cube_window))
        .withColumn(
            "forecast", cube_weight * col("rate") + (1 - cube_weight) * prior_rate
        )
    )


def _sum_squared_errors(forecast: Column) -> Column:
    return F.sum((forecast - col("actual")) ** 2)
