"""Table schemas for the three layers.

``raw`` holds the exports as strings, ``clean`` holds typed rows deduplicated by key, and ``dwh``
holds the star schema.
"""

from collections.abc import Mapping

RAW, CLEAN, DWH = "raw", "clean", "dwh"

# A record's position in its export. It is unique per table and determines which duplicate is kept.
SOURCE_ROW_COLUMN = "source_row"

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_SIZE_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PRODUCT_MEASURE_COLUMNS = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    *PRODUCT_SIZE_COLUMNS,
)
ITEM_KEY = ("order_id", "order_item_id")

EXPORT_COLUMNS = {
    "orders": ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "products": ("product_id", "product_category_name", *PRODUCT_MEASURE_COLUMNS),
    "product_category_translation": (
        "product_category_name",
        "product_category_name_english",
    ),
}

RAW_TABLES = {
    table: {SOURCE_ROW_COLUMN: "bigint", **dict.fromkeys(columns, "string")}
    for table, columns in EXPORT_COLUMNS.items()
}

CLEAN_TABLES = {
    "orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, "timestamp_ntz"),
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_creation_date": "timestamp_ntz",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "customers": dict.fromkeys(EXPORT_COLUMNS["customers"], "string"),
    "sellers": dict.fromkeys(EXPORT_COLUMNS["sellers"], "string"),
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_category_name_english": "string",
        **dict.fromkeys(PRODUCT_SIZE_COLUMNS, "double"),
        "product_photos_qty": "bigint",
    },
}

DWH_TABLES = {
    "dim_date": {
        "date_id": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    "dim_customer": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_city": "string",
        "customer_state": "string",
        "customer_zip_code_prefix": "string",
    },
    "dim_product": {
        "product_id": "string",
        "product_category_name": "string",
        "product_category_name_english": "string",
        "product_weight_g": "double",
        "product_volume_cm3": "double",
    },
    "dim_seller": {
        "seller_id": "string",
        "seller_city": "string",
        "seller_state": "string",
        "seller_zip_code_prefix": "string",
    },
    "dim_order": {
        "order_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
        "delivery_days": "bigint",
        "delivery_delay_days": "bigint",
        "review_score": "bigint",
    },
    "fact_sales": {
        "order_id": "string",
        "order_item_id": "bigint",
        "date_id": "date",
        "customer_id": "string",
        "product_id": "string",
        "seller_id": "string",
        "item_price": "double",
        "freight_value": "double",
        "payment_value_allocated": "double",
        "is_delivered": "boolean",
        "is_canceled": "boolean",
        "is_on_time": "boolean",
        "order_item_count": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
    },
}

LAYERS = {RAW: RAW_TABLES, CLEAN: CLEAN_TABLES, DWH: DWH_TABLES}
FACT_COLUMNS = DWH_TABLES["fact_sales"]

# Incremental feeds that arrive between full exports.
ORDER_UPDATES_SCHEMA = {
    SOURCE_ROW_COLUMN: "bigint",
    "updated_at": "timestamp_ntz",
    **RAW_TABLES["orders"],
}
LANDING_FILES_SCHEMA = {
    "file_id": "bigint",
    "feed": "string",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "content": "string",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
