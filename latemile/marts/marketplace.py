"""Access the source tables by name from any table store."""

from functools import cached_property
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from latemile import schema
from latemile.sources.warehouse import TableStore, Warehouse


def _table_property(table: schema.Table) -> cached_property:
    return cached_property(lambda marketplace: marketplace.store.read(table.name))


class Marketplace:
    """Source tables, loaded lazily on first access. Assign a DataFrame to an attribute to override that table."""

    customers = _table_property(schema.CUSTOMERS)
    sellers = _table_property(schema.SELLERS)
    translations = _table_property(schema.CATEGORY_TRANSLATION)
    products = _table_property(schema.PRODUCTS)
    orders = _table_property(schema.ORDERS)
    items = _table_property(schema.ITEMS)
    payments = _table_property(schema.PAYMENTS)
    reviews = _table_property(schema.REVIEWS)
    points = _table_property(schema.GEOLOCATION)
    landing_records = _table_property(schema.LANDING_RECORDS)
    order_updates = _table_property(schema.ORDER_UPDATES)

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Marketplace":
        """Create a Marketplace backed by a directory of Parquet tables."""
        return cls(Warehouse(spark, path))

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query with table names in braces, as in `SELECT * FROM {shop_orders}`."""
        table_names = {name for _, name, _, _ in Formatter().parse(query) if name}
        return self.spark.sql(
            query, **{name: self.store.read(name) for name in table_names}
        )
