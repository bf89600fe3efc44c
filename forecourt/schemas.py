"""Schemas and constraints for the shop's tables, topics, change log and uploads."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def columns(*base_fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema of nullable columns, optionally preceded by existing fields."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


class LoadDatePolicy(Enum):
    """Controls when ingestion overwrites a row's ``created_at`` with the load date."""

    NEVER = "never"
    INCREMENTS = "increments"
    ALWAYS = "always"


@dataclass(frozen=True)
class ShopTable:
    """An operational table with a unique, monotonically increasing ``id`` as its primary key."""

    name: str
    source_name: str
    lake_folder: str
    schema: StructType
    required: tuple[str, ...] = ("id",)
    stamp: LoadDatePolicy = LoadDatePolicy.NEVER


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must reference ids in the parent table."""

    table: ShopTable
    column: str
    parent: ShopTable


INVENTORY = ShopTable(
    name="inventory",
    source_name="Inventory",
    lake_folder="inventory",
    schema=columns(id=BIGINT, quantity=INT),
)
PRODUCTS = ShopTable(
    name="products",
    source_name="Products",
    lake_folder="products",
    schema=columns(
        id=BIGINT,
        category=TEXT,
        created_at=DATE,
        inventory_id=BIGINT,
        make=TEXT,
        model=TEXT,
        model_year=INT,
    ),
    stamp=LoadDatePolicy.INCREMENTS,
)
USERS = ShopTable(
    name="users",
    source_name="Users",
    lake_folder="users",
    schema=columns(id=BIGINT, email=TEXT, firstname=TEXT, lastname=TEXT, username=TEXT),
)
PROFILES = ShopTable(
    name="user_detail",
    source_name="User_detail",
    lake_folder="userDetail",
    schema=columns(
        id=BIGINT, address=TEXT, city=TEXT, country=TEXT, postcode=TEXT, user_id=BIGINT
    ),
)
ORDERS = ShopTable(
    name="car_orders",
    source_name="Orders",
    lake_folder="orders",
    schema=columns(id=BIGINT, created_at=DATE, product_id=BIGINT, quantity=INT),
    required=("id", "product_id"),
    stamp=LoadDatePolicy.ALWAYS,
)
DETAILS = ShopTable(
    name="order_detail",
    source_name="Order_detail",
    lake_folder="orderDetail",
    schema=columns(id=BIGINT, order_id=BIGINT, payment=TEXT, total=INT, user_id=BIGINT),
    required=("id", "order_id", "payment", "total", "user_id"),
)

# In load order: every table comes after the tables it references.
SHOP_TABLES = (INVENTORY, PRODUCTS, USERS, PROFILES, ORDERS, DETAILS)

# The database declares no foreign key from orders to products, so an unknown product violates no constraint.
FOREIGN_KEYS = (
    ForeignKey(PRODUCTS, "inventory_id", INVENTORY),
    ForeignKey(PROFILES, "user_id", USERS),
    ForeignKey(DETAILS, "order_id", ORDERS),
    ForeignKey(DETAILS, "user_id", USERS),
)

MESSAGE_SCHEMA = columns(
    msg_offset=BIGINT, msg_key=BINARY, msg_value=BINARY, msg_ts=TIMESTAMP
)
# An offset is unique only within its partition. A topic stored without partitions uses partition 0.
PARTITIONED_MESSAGE_SCHEMA = columns(*MESSAGE_SCHEMA, msg_partition=INT)
CHANGE_LOG_SCHEMA = columns(
    log_pos=BIGINT,
    source_db=TEXT,
    source_table=TEXT,
    op=TEXT,
    changed_at=TIMESTAMP,
    before_row=TEXT,
    after_row=TEXT,
)
UPLOAD_LINE_SCHEMA = columns(
    load_id=BIGINT, file_name=TEXT, line_no=BIGINT, line_text=TEXT
)
