"""Marketplace table definitions: columns, types, primary keys and foreign keys.

File storage does not enforce schemas or constraints, so readers take their schemas from this module and the
load jobs validate the constraints it declares.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
MONEY = DecimalType(10, 2)
DEGREES = DecimalType(10, 6)
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` is in code points; `parent` names the table that a foreign key references."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.required or field.name in self.key
        ]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


CUSTOMERS = Table(
    "customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", TEXT, 32),
        Field("customer_unique_id", TEXT, 32, required=True),
        Field("customer_zip_code_prefix", TEXT, 5),
        Field("customer_city", TEXT, 100),
        Field("customer_state", TEXT, 2),
    ),
)

SELLERS = Table(
    "sellers",
    key=("seller_id",),
    fields=(
        Field("seller_id", TEXT, 32),
        Field("seller_zip_code_prefix", TEXT, 5),
        Field("seller_city", TEXT, 100),
        Field("seller_state", TEXT, 2),
    ),
)

CATEGORY_TRANSLATION = Table(
    "category_translation",
    key=("product_category_name",),
    fields=(
        Field("product_category_name", TEXT, 100),
        Field("product_category_name_english", TEXT, 100),
    ),
)

PRODUCTS = Table(
    "products",
    key=("product_id",),
    fields=(
        Field("product_id", TEXT, 32),
        Field("product_category_name", TEXT, 100, parent="category_translation"),
        Field("product_name_length", INT),
        Field("product_description_length", INT),
        Field("product_photos_qty", INT),
        Field("product_weight_g", INT),
        Field("product_length_cm", INT),
        Field("product_height_cm", INT),
        Field("product_width_cm", INT),
    ),
)

ORDERS = Table(
    "shop_orders",
    key=("order_id",),
    fields=(
        Field("order_id", TEXT, 32),
        Field("customer_id", TEXT, 32, required=True, parent="customers"),
        Field("order_status", TEXT, 20),
        Field("order_purchase_timestamp", TIME),
        Field("order_approved_at", TIME),
        Field("order_delivered_carrier_date", TIME),
        Field("order_delivered_customer_date", TIME),
        Field("order_estimated_delivery_date", TIME),
    ),
)

ITEMS = Table(
    "order_items",
    key=("order_id", "order_item_id"),
    fields=(
        Field("order_id", TEXT, 32, parent="shop_orders"),
        Field("order_item_id", INT),
        Field("product_id", TEXT, 32, parent="products"),
        Field("seller_id", TEXT, 32, parent="sellers"),
        Field("shipping_limit_date", TIME),
        Field("price", MONEY),
        Field("freight_value", MONEY),
    ),
)

PAYMENTS = Table(
    "order_payments",
    key=("order_id", "payment_sequential"),
    fields=(
        Field("order_id", TEXT, 32, parent="shop_orders"),
        Field("payment_sequential", INT),
        Field("payment_type", TEXT, 20),
        Field("payment_installments", INT),
        Field("payment_value", MONEY),
    ),
)

REVIEWS = Table(
    "order_reviews",
    key=("review_id",),
    fields=(
        Field("review_id", TEXT, 32),
        Field("order_id", TEXT, 32, required=True, parent="shop_orders"),
        Field("review_score", INT),
        Field("review_comment_title", TEXT, 255),
        Field("review_comment_message", TEXT),
        Field("review_creation_date", TIME),
        Field("review_answer_timestamp", TIME),
    ),
)

GEOLOCATION = Table(
    "geolocation",
    key=(),
    fields=(
        Field("geolocation_zip_code_prefix", TEXT, 5),
        Field("geolocation_lat", DEGREES),
        Field("geolocation_lng", DEGREES),
        Field("geolocation_city", TEXT, 100),
        Field("geolocation_state", TEXT, 2),
    ),
)

# Raw CSV records from incremental loads, each tagged with the source table it belongs to.
LANDING_RECORDS = Table(
    "landing_records",
    key=("record_id",),
    fields=(
        Field("record_id", BIGINT),
        Field("table_name", TEXT, required=True),
        Field("file_name", TEXT, required=True),
        Field("csv_text", TEXT),
    ),
)

# Change data capture (CDC) log for orders. Each row is the full order after a change; a higher update_id is newer.
ORDER_UPDATES = Table(
    "order_updates",
    key=(),
    fields=(
        Field("update_id", BIGINT, required=True),
        Field("changed_at", TIME, required=True),
        Field("received_at", TIME, required=True),
        *ORDERS.fields,
    ),
)

# In dependency order: parent tables come before the tables that reference them.
SOURCE_TABLES = (
    CUSTOMERS,
    SELLERS,
    CATEGORY_TRANSLATION,
    PRODUCTS,
    ORDERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    GEOLOCATION,
)

PARENT_TABLES = tuple(
    table
    for table in SOURCE_TABLES
    if any(
        field.parent == table.name for child in SOURCE_TABLES for field in child.fields
    )
)

DECLARED_TABLES = {
    table.name: table for table in (*SOURCE_TABLES, LANDING_RECORDS, ORDER_UPDATES)
}
