"""Detect schema drift between the schemaless topics and the streaming job's declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    transform,
    when,
)

from forecourt.functions.json_rows import parse_json_members
from forecourt.operators.keyed import latest
from forecourt.operators.messages import decode_messages
from forecourt.schemas import DETAILS, ORDERS, ShopTable
from forecourt.sources.topics import DETAIL_TOPIC, ORDER_TOPIC, read_topic

_TYPE_BY_FIRST_CHARACTER = {
    "n": "null",
    "t": "boolean",
    "f": "boolean",
    '"': "string",
    "[": "array",
    "{": "object",
}


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message count, first and last seen times and a ``declared`` flag per topic, top-level field and JSON type.

    A declared field absent from a message has the type ``missing``. If a message has duplicate keys, the last value
    is used. Messages that aren't a single JSON object are skipped, since the quarantine handles them.
    """
    orders, details = (
        count_field_types(read_topic(spark, data_dir, topic), table).select(
            lit(topic).alias("topic"), "*"
        )
        for topic, table in ((ORDER_TOPIC, ORDERS), (DETAIL_TOPIC, DETAILS))
    )
    return orders.union(details)


def count_field_types(messages: DataFrame, table: ShopTable) -> DataFrame:
    """Compute ``topic_schema_drift`` for one topic, pre-aggregating by schema since nearly all messages share one."""

    def to_typed_field(member: Column) -> Column:
        return _field(member["name"], _json_type(member["value"]))

    def aggregate_stats(df: DataFrame, *keys: str | Column) -> DataFrame:
        aggregations = {"messages": F.sum, "first_seen": F.min, "last_seen": F.max}
        return df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )

    # Placeholders for declared fields come first, so an actual field with the same name overrides them.
    placeholders = array(
        *(_field(lit(name), lit("missing")) for name in table.schema.names)
    )
    shape = concat(
        placeholders,
        transform(parse_json_members(col("msg_value").cast("string")), to_typed_field),
    )
    json_objects = decode_messages(messages, table).filter("is_object")
    stat_cols = {
        "shape": shape,
        "messages": lit(1),
        "first_seen": col("msg_ts"),
        "last_seen": col("msg_ts"),
    }
    shape_stats = aggregate_stats(
        json_objects.withColumns(stat_cols), "shape"
    ).withColumn("shape_id", sha2(to_json("shape"), 256))

    fields = (
        shape_stats.select("*", posexplode("shape"))
        .select("*", "col.*")
        .drop("shape", "col")
    )
    deduped_fields = latest(fields, ["shape_id", "field_name"], ["pos"])
    return aggregate_stats(
        deduped_fields,
        "field_name",
        "json_type",
        col("field_name").isin(table.schema.names).alias("declared"),
    )


def _json_type(value: Column) -> Column:
    type_cases = (
        when(value.startswith(prefix), type_name)
        for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items()
    )
    return coalesce(
        *type_cases, when(value.rlike("[.eE]"), "decimal").otherwise("integer")
    )


def _field(name: Column, json_type: Column) -> Column:
    return struct(name.alias("field_name"), json_type.alias("json_type"))
