"""Audits of the six tables: constraint violations, id gaps and column profiles."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    arrays_zip,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    sequence,
    struct,
    transform,
    try_subtract,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from forecourt.functions.json_rows import parse_json_row, row_fields
from forecourt.operators.changes import (
    ID_ONLY_SCHEMA,
    INSERT,
    changed_table_name,
    filter_table_changes,
)
from forecourt.operators.keyed import join_dimension
from forecourt.operators.ordered import previous_value, with_running_aggregates
from forecourt.schemas import (
    BIGINT,
    FOREIGN_KEYS,
    INT,
    SHOP_TABLES,
    TEXT,
    ShopTable,
    columns,
)
from forecourt.sources.exports import open_shop, read_change_log
from forecourt.sources.scratch import materialize
from forecourt.sources.shop import Shop

# Every column checked by a constraint, across all tables.
_AUDIT_SCHEMA = columns(
    id=BIGINT,
    inventory_id=BIGINT,
    product_id=BIGINT,
    order_id=BIGINT,
    user_id=BIGINT,
    payment=TEXT,
    total=INT,
)

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_PRECISION = 14


def union_shop_tables(shop: Shop, schema: StructType) -> DataFrame:
    """Union all six tables under ``schema``, adding ``table_name`` and filling missing columns with null."""
    table_dfs = (
        shop.read(table).to(schema).withColumn("table_name", lit(table.name))
        for table in SHOP_TABLES
    )
    return reduce(DataFrame.union, table_dfs)


def find_constraint_violations(df: DataFrame) -> DataFrame:
    """Count duplicate primary keys, nulls in required columns and orphaned foreign keys per violating id.

    ``df`` holds all six tables, identified by ``table_name``. Primary and foreign keys are counted in one
    aggregation, so a heavily referenced parent shuffles only one row per task. Null foreign keys are not orphans.
    """
    table_name = col("table_name")
    foreign_keys = (
        when(
            (table_name == fk.table.name) & col(fk.column).isNotNull(),
            struct(
                lit(fk.parent.name).alias("owner"),
                col(fk.column).alias("key"),
                lit(fk.column).alias("column_name"),
            ),
        )
        for fk in FOREIGN_KEYS
    )
    primary_key = struct(
        table_name.alias("owner"),
        col("id").alias("key"),
        lit("id").alias("column_name"),
    )
    all_keys = df.select(
        "table_name", "id", inline(array(primary_key, *foreign_keys))
    ).dropna(subset="key")
    pk_counts = all_keys.groupBy("owner", "key").agg(
        count_if(col("column_name") == "id").alias("holders")
    )
    invalid_keys = materialize(pk_counts.filter(col("holders") != 1))

    duplicates = invalid_keys.filter(col("holders") > 1).select(
        "owner", lit("duplicate_key"), lit("id"), "key", "holders"
    )
    references = all_keys.filter(col("column_name") != "id")
    orphans = join_dimension(
        references,
        invalid_keys.filter(col("holders") == 0),
        ["owner", "key"],
        "left_semi",
    )
    null_checks = [
        when((table_name == table.name) & col(name).isNull(), name)
        for table in SHOP_TABLES
        for name in table.required
    ]
    null_violations = df.filter(coalesce(*null_checks).isNotNull()).withColumn(
        "column_name", explode(array_compact(array(*null_checks)))
    )

    def count_violations(violations: DataFrame, rule_name: str) -> DataFrame:
        grouped = violations.groupBy(
            "table_name",
            lit(rule_name).alias("rule_name"),
            "column_name",
            col("id").alias("row_id"),
        )
        return grouped.agg(count("*").alias("row_count"))

    return (
        count_violations(null_violations, "null_value")
        .union(count_violations(orphans, "orphan"))
        .union(duplicates)
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_constraint_violations`` on the tables as if every CDC insert had been appended."""
    shop = open_shop(spark, data_dir)
    inserts = filter_table_changes(
        read_change_log(spark, data_dir), *SHOP_TABLES
    ).filter(col("op") == INSERT)
    pending_rows = inserts.select(
        changed_table_name().alias("table_name"),
        parse_json_row(col("after_row"), _AUDIT_SCHEMA).alias("row"),
    )
    pending_rows = materialize(
        pending_rows.select("table_name", *row_fields("row", _AUDIT_SCHEMA))
    )
    return find_constraint_violations(
        union_shop_tables(shop, _AUDIT_SCHEMA).unionByName(pending_rows)
    )


def lake_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing id ranges between each table's minimum and maximum id, for backfilling.

    Ids are packed into 64-bit masks before the shuffle, so a dense table shuffles 1/64 as many rows.
    """
    ids = union_shop_tables(open_shop(spark, data_dir), ID_ONLY_SCHEMA)
    bitmasks = ids.groupBy("table_name", col("id").bitwiseAND(~63).alias("base")).agg(
        bit_or(expr("shiftleft(1L, int(id & 63))")).alias("mask"),
        F.max("id").alias("highest"),
    )
    with_previous = with_running_aggregates(
        materialize(bitmasks),
        ["table_name"],
        ["base"],
        id_before=previous_value("highest"),
    )

    set_bits = F.filter(
        sequence(lit(0), lit(63)), lambda bit: bit_get("mask", bit) == 1
    )
    # A full mask has no internal gaps, so only its first id needs checking.
    present_ids = when(col("mask") == -1, array("base")).otherwise(
        transform(set_bits, lambda bit: col("base") + bit)
    )
    adjacent_ids = with_previous.withColumn("id", present_ids).withColumn(
        "id_before", array_prepend("id", col("id_before"))
    )
    return (
        adjacent_ids.select("table_name", inline(arrays_zip("id_before", "id")))
        .filter(col("id_before") < try_subtract("id", lit(1)))
        .select(
            "table_name",
            (col("id_before") + 1).alias("first_missing"),
            (col("id") - 1).alias("last_missing"),
            (col("id") - 1 - col("id_before")).alias("missing_ids"),
        )
    )


def lake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null, empty-string and approximate distinct counts for every column, in one pass per table."""
    shop = open_shop(spark, data_dir)
    return reduce(
        DataFrame.union,
        (_profile_table(shop.read(table), table) for table in SHOP_TABLES),
    )


def _profile_table(df: DataFrame, table: ShopTable) -> DataFrame:
    def profile_column(name: str, is_string: bool) -> Column:
        value = col(name)
        # Hashing gives the sketch a single input type and ensures empty strings are counted.
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _SKETCH_PRECISION
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(value == "" if is_string else lit(False)).alias("empty_count"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    column_stats = array(
        *(profile_column(field.name, field.dataType == TEXT) for field in table.schema)
    )
    return df.agg(column_stats.alias("figures")).select(
        lit(table.name).alias("table_name"), inline("figures")
    )
