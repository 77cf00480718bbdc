"""Declared schemas, as ordered mappings from column name to Spark SQL type."""

Schema = dict[str, str]

ORDERS: Schema = {
    "order_id": "bigint",
    "product": "string",
    "quantity_ordered": "int",
    "price_each": "decimal(10,2)",
    "order_date": "timestamp_ntz",
    "purchase_address": "string",
}
ORDER_FIELDS = tuple(ORDERS)
RAW_ORDERS: Schema = dict.fromkeys(ORDER_FIELDS, "string")

FILES: Schema = {
    "file_id": "bigint",
    "upload_no": "int",
    "file_name": "string",
    "file_size": "bigint",
}
INBOX_FILES: Schema = FILES | {"csv_text": "string"}
LOADED_FILES: Schema = {
    "path": "string",
    "file_id": "bigint",
    "file_name": "string",
    "file_size": "bigint",
    "seq_offset": "bigint",
}

SEQUENCED_RAW_ORDERS: Schema = {"src_seq": "bigint"} | RAW_ORDERS
LANDING_ROWS: Schema = {
    "src_seq": "bigint",
    "upload_no": "int",
    "file_name": "string",
} | RAW_ORDERS
SOURCE_METADATA: Schema = {
    "upload_no": "int",
    "file_id": "bigint",
    "file_name": "string",
    "record_no": "bigint",
}
LANDING: Schema = (
    {"src_seq": "bigint"}
    | SOURCE_METADATA
    | RAW_ORDERS
    | {"is_malformed": "boolean", "raw_text": "string"}
)
REJECTS: Schema = SEQUENCED_RAW_ORDERS | {"reason": "string", "copies": "bigint"}
QUARANTINE: Schema = REJECTS | SOURCE_METADATA | {"raw_text": "string"}
SEQUENCED_ORDERS: Schema = {"src_seq": "bigint"} | ORDERS
CLEANED: Schema = SEQUENCED_ORDERS | {"source_order_id": "bigint", "rekeyed": "boolean"}

CALENDAR_PARTS = ("month", "day", "year", "halfyear", "quarter")
ADDRESS_PARTS = ("street", "city", "state", "zip_code")
NORMALIZED: Schema = {name: ORDERS[name] for name in ORDER_FIELDS[:5]} | dict.fromkeys(
    CALENDAR_PARTS + ADDRESS_PARTS, "string"
)

PRODUCTS: Schema = {
    "product_key": "string",
    "product_id": "string",
    "product_name": "string",
    "price_each": "decimal(10,2)",
    "last_update_date": "timestamp_ntz",
    "active_status": "string",
    "action_flag": "string",
}
LOCATIONS: Schema = {
    "location_id": "string",
    "location_name": "string",
    "location_level": "int",
    "parent_id": "string",
}
PERIODS: Schema = {
    "time_id": "string",
    "time_desc": "string",
    "time_level": "int",
    "parent_id": "string",
}

FACTS: Schema = {
    "order_id": "bigint",
    "product_id": "string",
    "location_id": "string",
    "time_id": "string",
    "quantity_ordered": "int",
    "total_sales": "decimal(21,2)",
}
SALE_KEY = ("order_id", "product_id", "location_id", "time_id")

MONEY_SUM_TYPE = "decimal(31,2)"
CUBE_KEY = ("product_id", "time_id", "location_id")
CUBE: Schema = dict.fromkeys(CUBE_KEY, "string") | {"total_sales_sum": MONEY_SUM_TYPE}

CATALOG_EDITS: Schema = {
    "edit_id": "bigint",
    "edit_kind": "string",
    "product_name": "string",
    "product_key": "string",
    "price_each": "decimal(10,2)",
    "requested_at": "timestamp_ntz",
}
REJECTED_EDITS: Schema = CATALOG_EDITS | {"reason": "string"}
EDIT_LOG: Schema = {
    "edit_id": "bigint",
    "edit_kind": "string",
    "name_key": "string",
    "outcome": "string",
    "price_before": "decimal(10,2)",
    "price_after": "decimal(10,2)",
}
LOAD_LOG: Schema = {
    "logged_at": "timestamp",
    "measure": "string",
    "row_count": "bigint",
}

SLICE_REQUESTS: Schema = {
    "request_id": "bigint",
    "time_node": "string",
    "location_node": "string",
    "product_id": "string",
}
MEMBER_REQUESTS: Schema = {
    "request_id": "bigint",
    "hierarchy_name": "string",
    "grain": "int",
    "top_node": "string",
}


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string accepted by Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
