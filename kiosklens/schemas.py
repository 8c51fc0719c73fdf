"""Explicit schemas for the feeds, their JSON payloads and the warehouse.

Avoiding schema inference saves a pass over the data and keeps empty inputs typed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas`` followed by the nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Field names match the payloads from the session service and the image host.
SESSION_DOCUMENT = build_struct(
    _id=STRING,
    id=STRING,
    page=STRING,
    payment=build_struct(
        paid=BOOLEAN, amount=LONG, orderId=STRING, discount=LONG, expiryTime=STRING
    ),
    progress=MapType(STRING, STRING),
    options=build_struct(
        lang=STRING, filterFn=STRING, copies=LONG, useRetryMode=BOOLEAN, retryCount=LONG
    ),
    result=build_struct(uploadedImageUrls=ArrayType(STRING)),
)
IMAGE_RECORD = build_struct(
    asset_id=STRING,
    public_id=STRING,
    resource_type=STRING,
    secure_url=STRING,
    bytes=LONG,
    width=LONG,
    height=LONG,
    aspect_ratio=DOUBLE,
    pixels=LONG,
    created_at=STRING,
)
SESSION_BODY = build_struct(appStates=ArrayType(SESSION_DOCUMENT))
PAGE_BODY = build_struct(resources=ArrayType(IMAGE_RECORD), next_cursor=STRING)
ENVELOPE_BODY = build_struct(
    mongodb_data=SESSION_BODY,
    cloudinary_data=ArrayType(IMAGE_RECORD),
    date=DATE,
    date_range=build_struct(start=DATE, end=DATE),
)

# Columns of a paid session, in warehouse order.
SESSION_ATTRIBUTES = build_struct(
    id=STRING,
    session_id=STRING,
    app_start_time=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    duration=DOUBLE,
    lang=STRING,
    copies=LONG,
    filter_fn=STRING,
    transaction_amount=LONG,
    order_id=STRING,
    discount=LONG,
    expiry_time=STRING,
    use_retry=BOOLEAN,
    retry_attempts=LONG,
)
FLAT_SESSION = build_struct(SESSION_ATTRIBUTES, uploaded_images=ArrayType(STRING))
WAREHOUSE_ROW = build_struct(
    SESSION_ATTRIBUTES,
    uploaded_images=STRING,
    total_images=DOUBLE,
    total_bytes=DOUBLE,
    avg_bytes=DOUBLE,
    total_pixels=DOUBLE,
    avg_pixels=DOUBLE,
)
DAILY_SUMMARY = build_struct(
    date=DATE,
    transaction_amount=LONG,
    total_discount=LONG,
    total_transactions=LONG,
    total_duration=DOUBLE,
    avg_duration=DOUBLE,
    total_copies=LONG,
    avg_copies=DOUBLE,
    total_bytes=DOUBLE,
    avg_bytes=DOUBLE,
    total_pixels=DOUBLE,
    avg_pixels=DOUBLE,
)

# Schemas of the raw input tables, keyed by table name.
_REQUEST_FIELDS = build_struct(response_id=LONG, pull_id=LONG)
_RESPONSE_FIELDS = build_struct(
    fetched_at=TIMESTAMP, status_code=IntegerType(), body=STRING
)
TABLES = {
    "app_states": build_struct(SESSION_DOCUMENT, fetched_at=TIMESTAMP),
    "image_assets": build_struct(IMAGE_RECORD, fetched_at=TIMESTAMP),
    "session_responses": build_struct(
        _REQUEST_FIELDS, build_struct(start_date=DATE, end_date=DATE), _RESPONSE_FIELDS
    ),
    "image_pages": build_struct(
        _REQUEST_FIELDS, build_struct(request_cursor=STRING), _RESPONSE_FIELDS
    ),
    "feed_snapshots": build_struct(snapshot_id=LONG, written_at=TIMESTAMP, body=STRING),
    "load_lines": build_struct(
        line_id=LONG, file_id=LONG, written_at=TIMESTAMP, line_text=STRING
    ),
}
