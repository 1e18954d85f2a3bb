"""Demand forecasting for each yard's daily pickups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from yardstar.functions.time import truncate_to_day
from yardstar.model.operational import RENTALS
from yardstar.operators.frames import spill
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source, resolve_extracts

# Trailing window, in days, for the network's demand level (mean daily pickups).
LEVEL_DAYS = 56
# 52 weeks, so that year-over-year comparisons align on the same weekday.
YEAR_DAYS = 364
# Half-life of the exponential decay applied to pickups when computing a yard's share.
SHARE_HALF_LIFE_DAYS = 120
# Pseudo-count, in pickups, that shrinks the seasonal and weekday factors towards 1.
PRIOR_PICKUPS = 20


def forecast_yard_demand(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    days: int = 28,
    months_back: int = 1,
) -> DataFrame:
    """Return each yard's forecast and actual pickups for `days` days, training only on earlier data.

    The forecast starts `months_back` months before the month of `as_of`; use 0 for a forward forecast.
    Individual yards are too noisy to model separately, so network demand is forecast as
    level x season x weekday and allocated top-down by each yard's recent share.
    """
    start_date = lit(settings.month_start(months_back).date())
    rentals = (
        resolve_extracts(spark, source, settings)
        .latest(RENTALS)
        .dropna(subset=["patio_retirada_id", "retirada_real"])
    )
    by_yard_day = rentals.groupBy(
        "patio_retirada_id",
        datediff(truncate_to_day("retirada_real"), start_date).alias("day"),
    )
    daily_pickups = spill(by_yard_day.agg(F.count("*").alias("pickups")))
    decay = F.pow(2.0, col("day") / SHARE_HALF_LIFE_DAYS)
    history = daily_pickups.where("day < 0").withColumn(
        "weight", col("pickups") * decay
    )

    share = try_divide(col("weight"), history.agg(F.sum("weight")).scalar())
    yard_shares = (
        history.groupBy("patio_retirada_id")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("share", share)
    )
    forecast = yard_shares.select(
        "*",
        posexplode(lit(_forecast_network_demand(history, days))).alias(
            "day", "network"
        ),
    )
    return forecast.join(daily_pickups, ["patio_retirada_id", "day"], "left").select(
        "patio_retirada_id",
        date_add(start_date, "day").alias("dia"),
        zeroifnull(col("network") * col("share")).alias("previsto"),
        zeroifnull("pickups").alias("realizado"),
    )


def _forecast_network_demand(history: DataFrame, days: int) -> list[float]:
    """Forecast network-wide pickups for each day of the horizon from a single aggregation of the history."""
    day = col("day")

    def sum_pickups(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("pickups"))))

    (
        first_day,
        recent_total,
        last_year_earlier,
        last_year_recent,
        last_year_horizon,
        weekday_totals,
    ) = history.agg(
        coalesce(F.min(day), lit(-1)),
        sum_pickups(day >= -LEVEL_DAYS),
        sum_pickups((day + YEAR_DAYS).between(-2 * LEVEL_DAYS, -LEVEL_DAYS - 1)),
        sum_pickups((day + YEAR_DAYS).between(-LEVEL_DAYS, -1)),
        sum_pickups((day + YEAR_DAYS).between(0, days - 1)),
        array(*(sum_pickups(pmod(day, 7) == weekday) for weekday in range(7))),
    ).first()

    level = recent_total / min(LEVEL_DAYS, -first_day)
    # Damp the seasonal factor if the network was just launching a year ago, as that period is unreliable.
    baseline_volume = min(last_year_earlier, last_year_recent)
    last_year_ratio = _smoothed_ratio(
        last_year_horizon, last_year_recent * min(days, YEAR_DAYS) / LEVEL_DAYS
    )
    seasonal_factor = last_year_ratio ** (
        baseline_volume / (baseline_volume + PRIOR_PICKUPS)
    )
    weekday_factors = [
        _smoothed_ratio(count, sum(weekday_totals) / 7) for count in weekday_totals
    ]
    return [
        level * seasonal_factor * weekday_factors[offset % 7] for offset in range(days)
    ]


def _smoothed_ratio(observed: float, expected: float) -> float:
    return (observed + PRIOR_PICKUPS) / (expected + PRIOR_PICKUPS)
