"""Buyer reports: RFM scores, cohort retention, distinct buyer counts and households."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sha2,
    to_json,
    translate,
    trim,
    trunc,
    unix_date,
    when,
)

from forecourt.defaults import REPORT_DATE
from forecourt.functions.clock import month_number
from forecourt.functions.sales import sum_or_zero
from forecourt.operators.graphs import connected_components
from forecourt.operators.keyed import join_dimension
from forecourt.operators.quantiles import compute_value_ranks
from forecourt.operators.sales import (
    filter_dated_orders,
    enrich_orders_with_product,
    build_sale_lines,
)
from forecourt.schemas import BIGINT, BINARY, DATE, TEXT, columns
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import materialize, create_scratch_folder
from forecourt.sources.shop import Shop
from forecourt.sources.versioned import VersionedTable

BUYER_SKETCH_SCHEMA = columns(make=TEXT, order_date=DATE, details=BIGINT, buyers=BINARY)

# An HLL sketch with 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
_SKETCH_PRECISION = 14
_NUM_SCORE_BUCKETS = 5


def buyer_activity(shop: Shop, as_of: date) -> DataFrame:
    """Compute each buyer's days since last order, order count and total spend."""
    payments = shop.details.groupBy("order_id", "user_id").agg(
        F.sum("total").alias("revenue")
    )
    return (
        build_sale_lines(shop, shop.orders.filter(col("order_date") <= as_of), payments)
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


def buyer_scores(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend (RFM), by the share of buyers ranked below them.

    The exact threshold for each score is computed first, which avoids sorting the buyers.
    """
    activity = materialize(buyer_activity(open_shop(spark, data_dir), as_of))
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "revenue_score": col("revenue"),
    }
    ranks = compute_value_ranks(
        activity.withColumns(measures).unpivot([], list(measures), "measure", "merit"),
        "measure",
        "merit",
    )
    score = expr(f"int(1 + {_NUM_SCORE_BUCKETS} * below div group_rows)").alias("score")
    thresholds = (
        ranks.groupBy("measure", score).agg(F.min("merit").alias("begins_at")).collect()
    )

    def build_score_column(measure: str) -> Column:
        candidate_scores = (
            when(measures[measure] >= row.begins_at, row.score)
            for row in thresholds
            if row.measure == measure
        )
        return array_max(array(lit(1), *candidate_scores))

    return activity.withColumns(
        {measure: build_score_column(measure) for measure in measures}
    )


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for buyer cohorts defined by first purchase month."""
    monthly = (
        filter_dated_orders(build_sale_lines(open_shop(spark, data_dir)))
        .groupBy("user_id", trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("user_id"))
        )
    )
    months_since = (month_number("order_month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohort_activity = monthly.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_buyers"), F.sum("revenue").alias("revenue")
    )

    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_buyers",
        cohort_size.alias("cohort_size"),
        (col("active_buyers") / cohort_size).alias("retention"),
        "revenue",
    )


def build_daily_buyer_sketches(shop: Shop) -> DataFrame:
    """Count sale lines and build a mergeable HLL sketch of their buyers per known make and order date."""
    lines = build_sale_lines(
        shop,
        filter_dated_orders(enrich_orders_with_product(shop, "make")).dropna(
            subset="make"
        ),
    )
    return lines.groupBy("make", "order_date").agg(
        count("*").alias("details"),
        hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("buyers"),
    )


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the daily buyer sketches and use them to estimate distinct buyers per make over the trailing 28 days."""
    table = VersionedTable(
        spark,
        output or create_scratch_folder(spark, "buyer-sketches"),
        BUYER_SKETCH_SCHEMA,
    )
    table.overwrite(build_daily_buyer_sketches(open_shop(spark, data_dir)))

    trailing_window = (
        Window.partitionBy("make")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-27, Window.currentRow)
    )
    return table.read().select(
        "make",
        "order_date",
        "details",
        hll_sketch_estimate("buyers").alias("buyers_day"),
        hll_sketch_estimate(hll_union_agg("buyers").over(trailing_window)).alias(
            "buyers_28d"
        ),
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email or home address, directly or transitively, into households.

    Each account is linked to the lowest user id with the same email or address, so an email shared by
    n accounts produces n edges rather than n^2.
    """
    shop = open_shop(spark, data_dir)
    contacts = materialize(_get_contact_hashes(shop))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("user_id").alias("b"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    components = connected_components(
        join_dimension(contacts, shared_contacts, "contact").withColumnRenamed(
            "user_id", "a"
        )
    )

    members = materialize(
        shop.users.join(components, col("user_id") == col("node"), "left").select(
            "user_id", coalesce("root", "user_id").alias("household_id")
        )
    )
    user_revenue = shop.details.groupBy("user_id").agg(F.sum("total").alias("revenue"))
    households = (
        members.join(user_revenue, "user_id", "left")
        .groupBy("household_id")
        .agg(
            count("*").alias("household_size"),
            sum_or_zero("revenue").alias("household_revenue"),
        )
    )
    return join_dimension(members, households, "household_id").select(
        *members.columns, "household_size", "household_revenue"
    )


def _get_contact_hashes(shop: Shop) -> DataFrame:
    """Return each known user's email and complete home addresses, hashed with SHA-256 to limit shuffle size."""

    def hash_contact(*cols: Column | str) -> Column:
        return sha2(to_json(array(*cols)), 256).alias("contact")

    normalized_email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    emails = shop.users.filter(normalized_email != "").select(
        "user_id", hash_contact(normalized_email)
    )

    address_columns = ["address", "postcode", "country"]
    complete_profiles = shop.profiles.dropna(subset=address_columns).filter(
        ~array_contains(array(*address_columns), "")
    )
    addresses = complete_profiles.select(
        "profile_id", "user_id", hash_contact(*address_columns)
    )
    matched_addresses = join_dimension(
        addresses, shop.users.select("user_id"), "user_id", keys_like=shop.profiles
    )
    return emails.unionByName(matched_addresses.drop("profile_id").distinct())
