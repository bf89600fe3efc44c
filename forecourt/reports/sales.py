"""Sales reports by month, make, category, country and product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from forecourt.defaults import REPORT_DATE, REPORT_YEAR_START
from forecourt.functions.sales import sum_or_zero
from forecourt.operators.keyed import (
    count_by_key,
    join_dimension,
    estimate_num_partitions,
    top_k_per_group,
)
from forecourt.operators.ordered import (
    running_row_number,
    with_running_aggregates,
    total,
)
from forecourt.operators.sales import (
    get_buyer_countries,
    filter_dated_orders,
    enrich_orders_with_product,
    build_sale_lines,
)
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import materialize_measured
from forecourt.sources.shop import Shop

# Quantile sketches have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# The cube's dimensions, and the bit each sets in ``rollup_level`` when it is rolled up.
_CUBE_BITS = {"order_month": 4, "make": 2, "category": 1}
_GRAND_TOTAL_LEVEL = sum(_CUBE_BITS.values())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over month, make and category, with exact distinct counts of orders and buyers.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: month (4), make (2) and category (1). Order counts are
    additive because each order belongs to one cell. Buyers are made additive by counting each in one cell per subtotal.
    """
    shop = open_shop(spark, data_dir)
    dimensions = list(_CUBE_BITS)
    num_partitions = estimate_num_partitions(shop.orders, shop.details)
    orders = enrich_orders_with_product(shop, "make", "category").withColumn(
        "order_month", trunc("order_date", "month")
    )
    # Each line counts as one order, so a multi-line order gets an adjustment row that offsets the overcount.
    adjustments = (
        count_by_key(shop.details, "order_id", num_partitions)
        .filter("rows > 1")
        .selectExpr("order_id", "1 - rows AS orders")
    )
    lines = shop.details.withColumn("orders", lit(1)).unionByName(
        adjustments, allowMissingColumns=True
    )
    per_buyer = (
        build_sale_lines(shop, orders, lines, num_partitions)
        .groupBy(*dimensions, "user_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum(when(col("orders") == 1, col("quantity"))).alias("sold"),
            F.sum("total").alias("revenue"),
        )
    )
    buyers_by_level = array(
        *(count_if(f"first_at_{level}") for level in range(_GRAND_TOTAL_LEVEL + 1))
    )
    cells = (
        _with_first_cell_flags(per_buyer.repartition(num_partitions, "user_id"))
        .groupBy(*dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in ("order_count", "sold", "revenue")),
            buyers_by_level.alias("new_buyers"),
        )
    )
    level = col("rollup_level")
    return (
        cells.select("*", posexplode("new_buyers").alias("rollup_level", "buyers"))
        .withColumns(
            {
                name: when(level.bitwiseAND(bit) == 0, col(name))
                for name, bit in _CUBE_BITS.items()
            }
        )
        .groupBy(level, *dimensions)
        .agg(
            F.sum("order_count").alias("order_count"),
            sum_or_zero("buyers").alias("buyers"),
            sum_or_zero("sold").alias("sold"),
            F.sum("revenue").alias("revenue"),
        )
    )


def country_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share of sale lines per country and month."""
    shop = open_shop(spark, data_dir)
    payment_mix = (
        filter_dated_orders(build_sale_lines(shop))
        .groupBy(
            trunc("order_date", "month").alias("order_month"), "user_id", "payment"
        )
        .agg(count("*").alias("details"), F.sum("total").alias("revenue"))
        .join(get_buyer_countries(shop), "user_id", "left")
        .groupBy("order_month", "country", "payment")
        .agg(F.sum("details").alias("details"), F.sum("revenue").alias("revenue"))
    )
    return payment_mix.withColumn(
        "share",
        col("details")
        / F.sum("details").over(Window.partitionBy("order_month", "country")),
    )


def top_models_by_country(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` models by revenue in each country, breaking ties by make and model name."""
    shop = open_shop(spark, data_dir)
    orders = enrich_orders_with_product(shop, "make", "model").dropna(
        subset=["make", "model"]
    )
    details = join_dimension(
        shop.details, get_buyer_countries(shop).dropna(), "user_id"
    )
    model_sales = (
        build_sale_lines(shop, orders, details)
        .groupBy("country", "make", "model")
        .agg(sum_or_zero("quantity").alias("sold"), F.sum("total").alias("revenue"))
    )
    ranked = top_k_per_group(
        model_sales,
        ["country"],
        [desc("revenue"), "make", "model"],
        k,
        rank="model_rank",
    )
    return ranked.select("country", "model_rank", "make", "model", "sold", "revenue")


def aggregate_daily_make_sales(shop: Shop) -> DataFrame:
    """Aggregate ``order_count`` and ``units`` per known make and order date. Each order counts once, paid or not."""
    return (
        filter_dated_orders(shop.orders)
        .groupBy("product_id", "order_date")
        .agg(count("*").alias("order_count"), F.sum("quantity").alias("units"))
        .join(shop.products.dropna(subset="make"), "product_id")
        .groupBy("make", "order_date")
        .agg(
            F.sum("order_count").alias("order_count"),
            sum_or_zero("units").alias("units"),
        )
    )


def make_sales_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = REPORT_YEAR_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Return each make's units for every calendar day, with a rolling 7-day total and week-over-week growth."""
    sales = aggregate_daily_make_sales(open_shop(spark, data_dir)).filter(
        col("order_date").between(first_day, last_day)
    )
    gap_filled = (
        sales.groupBy("make")
        .agg(
            map_from_entries(collect_list(struct("order_date", "units"))).alias(
                "by_day"
            )
        )
        .withColumn("order_date", explode(sequence(lit(first_day), lit(last_day))))
        .select(
            "make",
            "order_date",
            coalesce(try_element_at("by_day", "order_date"), lit(0)).alias("units"),
        )
    )
    window = Window.partitionBy("make").orderBy("order_date")
    units_7d = when(
        row_number().over(window) >= 7,
        F.sum("units").over(window.rowsBetween(-6, Window.currentRow)),
    )
    previous_units_7d = lag("units_7d", 7).over(window)
    growth = when(
        previous_units_7d > 0, (col("units_7d") - previous_units_7d) / previous_units_7d
    )
    return gap_filled.withColumn("units_7d", units_7d).withColumn("growth", growth)


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes: A covers the first 80%, B the next 15% and C the rest."""
    shop = open_shop(spark, data_dir)
    product_revenue = (
        build_sale_lines(shop)
        .groupBy("product_id")
        .agg(F.sum("total").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    matched_products, metrics = materialize_measured(
        product_revenue.join(shop.products.select("product_id"), "product_id"),
        whole=F.sum("revenue"),
    )
    ranked = with_running_aggregates(
        matched_products,
        [],
        [-col("revenue"), "product_id"],
        revenue_rank=running_row_number(),
        cumulative=total("revenue"),
    )

    # Use decimals to compare against the class thresholds without overflow or rounding errors.
    total_revenue = lit(metrics["whole"]).cast("decimal(20,0)")
    scaled_preceding_revenue = (col("cumulative") - col("revenue")).cast(
        "decimal(20,0)"
    ) * 100
    revenue_class = (
        when(scaled_preceding_revenue < total_revenue * 80, "A")
        .when(scaled_preceding_revenue < total_revenue * 95, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        "revenue_rank",
        (col("cumulative") / total_revenue.cast("double")).alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the amount paid, per category and payment method."""
    shop = open_shop(spark, data_dir)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    aggregated = (
        build_sale_lines(shop, enrich_orders_with_product(shop, "category"))
        .groupBy("category", "payment")
        .agg(
            count("*").alias("details"),
            percentile_approx(
                "total", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    return aggregated.withColumns(
        {name: col("estimates")[index] for index, name in enumerate(quantiles)}
    ).drop("estimates")


def _with_first_cell_flags(per_buyer: DataFrame) -> DataFrame:
    """Add a ``first_at_<level>`` flag for each rollup level, true for exactly one cell per buyer and subtotal.

    The input has at most one row per buyer and cell. Any one or two of the three dimensions form a prefix of one
    of their rotations, so three sorts are enough to make the cells of every subtotal contiguous.
    """
    dimensions = list(_CUBE_BITS)
    is_buyer = col("user_id").isNotNull()
    flags_by_level = {0: lit(True)}
    for sort_columns in zip(dimensions, dimensions[1:] + dimensions[:1]):
        window = Window.partitionBy("user_id").orderBy(*sort_columns)
        level, is_first = _GRAND_TOTAL_LEVEL, row_number().over(window) == 1
        flags_by_level.setdefault(level, is_first)
        for name in sort_columns:
            level, is_first = level - _CUBE_BITS[name], is_first | ~col(
                name
            ).eqNullSafe(lag(name).over(window))
            flags_by_level[level] = is_first
    return per_buyer.withColumns(
        {
            f"first_at_{level}": is_buyer & is_first
            for level, is_first in flags_by_level.items()
        }
    )
