"""Daily demand forecasting by make."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    tanh,
    weekday,
    when,
)

from forecourt.defaults import REPORT_DATE
from forecourt.functions.sales import sum_or_zero
from forecourt.models.linear import fit_linear_predictor
from forecourt.reports.sales import aggregate_daily_make_sales
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import materialize, materialize_measured

HORIZON_DAYS = 28

_BASELINE_DAYS = 28
_HALF_LIFE_DAYS = 120
_MONTH_END_DAYS = 3

# Gaps without orders are zero-filled for up to this many days. Beyond that, the shop is assumed closed.
_QUIET_DAYS = 14

# The trend feature saturates at about this age in days, so very old dates can't distort the fit.
_TREND_DAYS = 1000

# Number of days with sales at which the seasonality and trend coefficients are shrunk by half.
_MIN_DAYS_FOR_SEASONALITY = 7
_MIN_DAYS_FOR_TREND = 90


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = REPORT_DATE - timedelta(days=HORIZON_DAYS - 1)
) -> DataFrame:
    """Return a four-week forecast from ``first_day``, with the ``actual`` units and a flat ``baseline``.

    Most makes sell too little to estimate their own weekly seasonality. Seasonality is therefore fitted once
    for the whole shop, and each make only gets a level: its recent units per expected shop order. Data
    dated on or after ``first_day`` is excluded from training.
    """
    order_date = col("order_date")
    sales = materialize(aggregate_daily_make_sales(open_shop(spark, data_dir)))
    train_df = sales.filter(order_date < first_day)
    expected_orders, exposure = _fit_calendar_model(train_df, first_day)

    levels = train_df.groupBy("make").agg(
        (
            greatest(F.sum(col("units") * _recency_weight(first_day)), lit(0.0))
            / exposure
        ).alias("level"),
        (
            sum_or_zero(when(_age_in_days(first_day) <= _BASELINE_DAYS, col("units")))
            / _BASELINE_DAYS
        ).alias("baseline"),
    )
    horizon = sequence(
        lit(first_day), lit(first_day + timedelta(days=HORIZON_DAYS - 1))
    )
    return (
        levels.withColumn("order_date", explode(horizon))
        .join(sales.filter(order_date >= first_day), ["make", "order_date"], "left")
        .select(
            "make",
            order_date.alias("forecast_date"),
            coalesce("units", lit(0)).alias("actual"),
            "baseline",
            (col("level") * expected_orders).alias("forecast"),
        )
    )


def _fit_calendar_model(train_df: DataFrame, first_day: date) -> tuple[Column, float]:
    """Return the shop's expected orders per ``order_date`` and their recency-weighted sum over the training period.

    Fits a Poisson regression on trend, weekday and month end. The target is orders rather than units, so
    fleet orders don't skew the fit. The shorter the history, the more the coefficients shrink toward zero.
    """
    order_date = col("order_date")
    train_end = lit(first_day - timedelta(days=1))
    daily_orders, metrics = materialize_measured(
        train_df.groupBy(order_date).agg(F.sum("order_count").alias("orders")),
        days=count("*"),
    )
    open_days = daily_orders.select(
        explode(sequence(order_date, least(order_date + _QUIET_DAYS, train_end))).alias(
            "order_date"
        )
    )
    calendar_df = (
        open_days.union(train_df.sparkSession.range(1).select(train_end))
        .distinct()
        .join(daily_orders, "order_date", "left")
    )

    def compute_shrinkage(half_weight_days: int) -> float:
        return metrics["days"] ** 2 / (metrics["days"] ** 2 + half_weight_days**2)

    trend = tanh(_age_in_days(first_day) / _TREND_DAYS) * _TREND_DAYS / 20
    seasonality = [
        datediff(last_day(order_date), order_date) < _MONTH_END_DAYS,
        *(weekday(order_date) == n for n in range(1, 7)),
    ]
    shrinkage_factors = [
        compute_shrinkage(_MIN_DAYS_FOR_TREND),
        *[compute_shrinkage(_MIN_DAYS_FOR_SEASONALITY)] * len(seasonality),
    ]
    orders = coalesce("orders", lit(0))
    weight = _recency_weight(first_day)
    expected_orders = exp(
        fit_linear_predictor(
            calendar_df,
            orders,
            [trend, *seasonality],
            "poisson",
            weight,
            shrinkage_factors,
        )
    )
    return expected_orders, calendar_df.agg(F.sum(expected_orders * weight)).first()[0]


def _age_in_days(first_day: date) -> Column:
    return datediff(lit(first_day), "order_date")


def _recency_weight(first_day: date) -> Column:
    return F.pow(0.5, _age_in_days(first_day) / _HALF_LIFE_DAYS)
