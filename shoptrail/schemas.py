"""Table schemas and the valid event types and product categories."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The event types and product categories that the shop is expected to send.
EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")
CATEGORIES = ("electronics", "apparel", "home", "beauty", "sports", "books")

VIEW, CART, REMOVAL, PURCHASE = EVENT_TYPES


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct type in which every field is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT_SCHEMA = nullable_struct(
    event_id=StringType(),
    event_time=TimestampType(),
    event_type=StringType(),
    user_id=StringType(),
    session_id=StringType(),
    product_id=StringType(),
    category=StringType(),
    price=DoubleType(),
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)

# Wire format used by producers: event_time is an ISO-8601 string.
WIRE_EVENT_SCHEMA = nullable_struct(
    **{field.name: field.dataType for field in EVENT_SCHEMA}
    | {"event_time": StringType()}
)

TOPIC_RECORD_SCHEMA = nullable_struct(
    msg_offset=LongType(),
    msg_partition=LongType(),
    topic=StringType(),
    msg_time=TimestampType(),
    msg_time_type=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

SILVER_SCHEMA = nullable_struct(
    time_window=nullable_struct(start_time=TimestampType(), end_time=TimestampType()),
    category=StringType(),
    event_count=LongType(),
    avg_price=DoubleType(),
)

# Silver schema variant for writers that keep the default field names of Spark's window function.
SPARK_WINDOW_SILVER_SCHEMA = nullable_struct(
    window=nullable_struct(start=TimestampType(), end=TimestampType()),
    **{field.name: field.dataType for field in SILVER_SCHEMA[1:]},
)

REVIEW_SCHEMA = nullable_struct(
    review_id=LongType(),
    session_id=StringType(),
    reviewed_at=TimestampType(),
    verdict=StringType(),
)

GOLD_SCHEMA = nullable_struct(category=StringType(), total_events=LongType())
