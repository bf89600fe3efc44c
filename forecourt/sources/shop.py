"""Storage-agnostic interface to the six shop tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.functions.clock import is_in_dates
from forecourt.schemas import (
    DETAILS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    PROFILES,
    USERS,
    ShopTable,
)


class Shop(ABC):
    """Base class for reading shop tables from a storage backend.

    ``read`` returns a table with its declared schema. The properties rename columns to be unambiguous
    across tables, so that join keys share the same name.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: ShopTable) -> DataFrame:
        """Read all current rows of a table with its declared schema."""

    def read_above(self, table: ShopTable, high_water_mark: int | None) -> DataFrame:
        """Read the rows whose id exceeds ``high_water_mark``, or all rows if it is None."""
        df = self.read(table)
        return df if high_water_mark is None else df.filter(col("id") > high_water_mark)

    def highest_id(self, table: ShopTable) -> int | None:
        """Return the table's high-water mark (maximum id), or None if it is empty."""
        return self.read(table).agg(F.max("id")).first()[0]

    def orders_of(self, days: Sequence[date]) -> DataFrame:
        """Return the orders whose ``order_date`` is in ``days``."""
        return self.orders.filter(is_in_dates("order_date", days))

    @property
    def inventory(self) -> DataFrame:
        """Inventory with columns: inventory_id, inv_quantity."""
        return self.read(INVENTORY).withColumnsRenamed(
            {"id": "inventory_id", "quantity": "inv_quantity"}
        )

    @property
    def products(self) -> DataFrame:
        """Products with columns: product_id, category, listed_on, inventory_id, make, model, model_year."""
        return self.read(PRODUCTS).withColumnsRenamed(
            {"id": "product_id", "created_at": "listed_on"}
        )

    @property
    def users(self) -> DataFrame:
        """Users with columns: user_id, email, firstname, lastname, username."""
        return self.read(USERS).withColumnRenamed("id", "user_id")

    @property
    def profiles(self) -> DataFrame:
        """User profiles with columns: profile_id, address, city, country, postcode, user_id."""
        return self.read(PROFILES).withColumnRenamed("id", "profile_id")

    @property
    def orders(self) -> DataFrame:
        """Orders with columns: order_id, order_date, product_id, quantity."""
        return self._as_orders(self.read(ORDERS))

    @property
    def details(self) -> DataFrame:
        """Order details with columns: detail_id, order_id, payment, total, user_id."""
        return self.read(DETAILS).withColumnRenamed("id", "detail_id")

    @staticmethod
    def _as_orders(df: DataFrame) -> DataFrame:
        return df.select(
            col("id").alias("order_id"),
            col("created_at").alias("order_date"),
            "product_id",
            "quantity",
        )


class WritableShop(Shop):
    """A shop backend that supports appending rows."""

    @abstractmethod
    def append(self, table: ShopTable, rows: DataFrame) -> int:
        """Atomically append rows and return the row count. Their ids must exceed the table's maximum id."""

    def require_own_ids(self, table: ShopTable) -> None:
        """Raise ``ValueError`` if this backend is not allowed to assign new ids for the table."""
