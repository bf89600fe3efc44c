"""Propensity model that predicts which sales will be financed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, greatest, lit, log, log1p

from forecourt.defaults import TRAINING_CUTOFF
from forecourt.models.linear import fit_linear_predictor
from forecourt.operators.keyed import join_dimension
from forecourt.operators.sales import (
    get_buyer_countries,
    filter_dated_orders,
    build_sale_lines,
)
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import materialize, materialize_measured

# Number of sales at which a country's or buyer's observed rate has the same weight as the prior rate.
_COUNTRY_PRIOR = 50
_BUYER_PRIOR = 10


def financing_propensity(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the ``probability`` of financing for sale lines on or after ``cutoff``, training on earlier ones.

    Fits a logistic regression on amount, quantity, and the historical financing rates of the buyer and their
    country. The buyer's rate is computed leave-one-out for training rows to avoid target leakage.
    """
    shop = open_shop(spark, data_dir)
    is_training = col("order_date") < cutoff
    financed = col("financed")
    labelled = filter_dated_orders(build_sale_lines(shop)).withColumn(
        "financed", col("payment") == "financing"
    )
    lines, train_counts = materialize_measured(
        labelled.select(
            "detail_id", "order_date", "user_id", "quantity", "total", "financed"
        ),
        sales=count_if(is_training),
        financed=count_if(is_training & financed),
    )
    overall_rate = (train_counts["financed"] + 1) / (train_counts["sales"] + 2)
    if train_counts["financed"] in (0, train_counts["sales"]):
        return lines.filter(~is_training).select(
            "detail_id", financed, lit(overall_rate).alias("probability")
        )

    lines = join_dimension(
        lines,
        _aggregate_financing_history(lines, is_training, get_buyer_countries(shop)),
        "user_id",
    )

    country_rate = _smoothed_rate(
        col("country_financed"), col("country_sales"), lit(overall_rate), _COUNTRY_PRIOR
    )
    other_sales = col("buyer_sales") - is_training.cast("int")
    other_financed = col("buyer_financed") - (is_training & financed).cast("int")
    buyer_rate = _smoothed_rate(other_financed, other_sales, country_rate, _BUYER_PRIOR)
    features = [
        log1p(F.abs(col("total").cast("double"))),
        log(greatest("quantity", lit(1))),
        _log_odds(country_rate),
        _log_odds(buyer_rate) - _log_odds(country_rate),
    ]
    log_odds = fit_linear_predictor(
        lines.filter(is_training), financed, features, "binomial"
    )
    return lines.filter(~is_training).select(
        "detail_id", financed, (1 / (1 + exp(-log_odds))).alias("probability")
    )


def _aggregate_financing_history(
    lines: DataFrame, is_training: Column, countries: DataFrame
) -> DataFrame:
    """Count total and financed training sales for each buyer and for that buyer's country."""
    buyer_counts = materialize(
        lines.groupBy("user_id")
        .agg(
            count_if(is_training).alias("buyer_sales"),
            count_if(is_training & col("financed")).alias("buyer_financed"),
        )
        .join(countries, "user_id", "left")
        .fillna({"country": ""})
    )
    country_counts = buyer_counts.groupBy("country").agg(
        F.sum("buyer_sales").alias("country_sales"),
        F.sum("buyer_financed").alias("country_financed"),
    )
    return join_dimension(buyer_counts, country_counts, "country").drop("country")


def _smoothed_rate(
    financed_count: Column, sale_count: Column, prior_rate: Column, prior_weight: int
) -> Column:
    return (financed_count + prior_rate * prior_weight) / (sale_count + prior_weight)


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
