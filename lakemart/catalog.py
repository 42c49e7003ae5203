"""Source catalog: the columns, column types and keys of each data lake source."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum


class ColumnType(StrEnum):
    """Logical type that determines how a raw string column is parsed."""

    TEXT = "text"
    NUMBER = "number"
    WHOLE = "whole"
    TIME = "time"
    FREE = "free"


# Increases monotonically with the row's position in its source file.
ROW_ID_COLUMN = "row_id"

# Ingestion metadata, stored as the last columns of every Bronze and Silver table.
LINEAGE_COLUMNS = {
    "ingestion_timestamp": "timestamp_ntz",
    "ingestion_date": "date",
    "source_file": "string",
    "data_source": "string",
}

# Sort key for arrival order. It is stored in the rows, so it survives any shuffle.
ARRIVAL_ORDER_COLUMNS = ("ingestion_timestamp", "source_file", ROW_ID_COLUMN)


@dataclass(frozen=True)
class Source:
    """A CSV feed and its corresponding Bronze and Silver tables.

    Attributes:
        columns: The expected columns. Files may have missing or extra columns.
        file_pattern: Glob that matches this source's files in its domain folder.
        business_key: Columns that identify an entity after type casting.
        snapshot_key: Raw columns used to deduplicate the Silver snapshot, keeping the first row.
        open_schema: Whether columns are stored as received, without an expected schema.
    """

    name: str
    columns: Mapping[str, ColumnType]
    file_pattern: str
    business_key: tuple[str, ...] = ()
    snapshot_key: tuple[str, ...] = ()
    domain: str = "ecommerce"
    open_schema: bool = False

    @property
    def folder(self) -> str:
        """The table's relative path within a layer. Not nested if the name equals the domain."""
        return self.domain if self.domain == self.name else f"{self.domain}/{self.name}"

    @property
    def bronze_schema(self) -> str:
        """The expected Bronze schema as DDL: row ID, raw string columns and lineage columns."""
        types = {
            ROW_ID_COLUMN: "bigint",
            **dict.fromkeys(self.columns, "string"),
            **LINEAGE_COLUMNS,
        }
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


ORDERS = Source(
    name="orders",
    columns={
        "order_id": ColumnType.TEXT,
        "customer_id": ColumnType.TEXT,
        "order_status": ColumnType.TEXT,
        "order_purchase_timestamp": ColumnType.TIME,
        "order_approved_at": ColumnType.TIME,
        "order_delivered_carrier_date": ColumnType.TIME,
        "order_delivered_customer_date": ColumnType.TIME,
        "order_estimated_delivery_date": ColumnType.TIME,
    },
    file_pattern="*orders*",
    business_key=("order_id",),
    snapshot_key=("order_id",),
)

CUSTOMERS = Source(
    name="customers",
    columns={
        "customer_id": ColumnType.TEXT,
        "customer_unique_id": ColumnType.TEXT,
        "customer_zip_code_prefix": ColumnType.TEXT,
        "customer_city": ColumnType.TEXT,
        "customer_state": ColumnType.TEXT,
    },
    file_pattern="*customers*",
    business_key=("customer_id",),
)

PRODUCTS = Source(
    name="products",
    # The "lenght" misspelling in two column names comes from the source feed.
    columns={
        "product_id": ColumnType.TEXT,
        "product_category_name": ColumnType.TEXT,
        "product_name_lenght": ColumnType.NUMBER,
        "product_description_lenght": ColumnType.NUMBER,
        "product_photos_qty": ColumnType.NUMBER,
        "product_weight_g": ColumnType.NUMBER,
        "product_length_cm": ColumnType.NUMBER,
        "product_height_cm": ColumnType.NUMBER,
        "product_width_cm": ColumnType.NUMBER,
    },
    file_pattern="*products*",
    business_key=("product_id",),
)

SELLERS = Source(
    name="sellers",
    columns={
        "seller_id": ColumnType.TEXT,
        "seller_zip_code_prefix": ColumnType.TEXT,
        "seller_city": ColumnType.TEXT,
        "seller_state": ColumnType.TEXT,
    },
    file_pattern="*sellers*",
    business_key=("seller_id",),
)

MARKETING = Source(
    name="marketing",
    columns={
        "campaign_id": ColumnType.FREE,
        "campaign_date": ColumnType.FREE,
        "channel": ColumnType.FREE,
        "target_state": ColumnType.FREE,
        "impressions": ColumnType.FREE,
        "click_count": ColumnType.FREE,
        "spend": ColumnType.FREE,
        "notes": ColumnType.FREE,
    },
    file_pattern="*marketing*",
    domain="marketing",
    open_schema=True,
)

GEOLOCATION = Source(
    name="geolocation",
    columns={
        "geolocation_zip_code_prefix": ColumnType.TEXT,
        "geolocation_lat": ColumnType.NUMBER,
        "geolocation_lng": ColumnType.NUMBER,
        "geolocation_city": ColumnType.TEXT,
        "geolocation_state": ColumnType.TEXT,
    },
    file_pattern="*geolocation*",
)

ITEMS = Source(
    name="items",
    columns={
        "order_id": ColumnType.TEXT,
        "order_item_id": ColumnType.WHOLE,
        "product_id": ColumnType.TEXT,
        "seller_id": ColumnType.TEXT,
        "shipping_limit_date": ColumnType.FREE,
        "price": ColumnType.NUMBER,
        "freight_value": ColumnType.NUMBER,
    },
    file_pattern="*items*",
    business_key=("order_id", "order_item_id"),
)

PAYMENTS = Source(
    name="payments",
    columns={
        "order_id": ColumnType.TEXT,
        "payment_sequential": ColumnType.WHOLE,
        "payment_type": ColumnType.TEXT,
        "payment_installments": ColumnType.WHOLE,
        "payment_value": ColumnType.NUMBER,
    },
    file_pattern="*payments*",
    business_key=("order_id", "payment_sequential"),
)

REVIEWS = Source(
    name="reviews",
    columns={
        "review_id": ColumnType.TEXT,
        "order_id": ColumnType.TEXT,
        "review_score": ColumnType.NUMBER,
        "review_comment_title": ColumnType.FREE,
        "review_comment_message": ColumnType.FREE,
        "review_creation_date": ColumnType.TIME,
        "review_answer_timestamp": ColumnType.TIME,
    },
    file_pattern="*reviews*",
    business_key=("review_id", "order_id"),
)

CATEGORIES = Source(
    name="categories",
    columns={
        "product_category_name": ColumnType.TEXT,
        "product_category_name_english": ColumnType.TEXT,
    },
    file_pattern="*categor*",
    business_key=("product_category_name",),
)

# All sources, in load order.
SOURCES = (
    ORDERS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    MARKETING,
    GEOLOCATION,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    CATEGORIES,
)

SOURCES_BY_NAME = {source.name: source for source in SOURCES}
