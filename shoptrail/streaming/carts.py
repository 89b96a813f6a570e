"""Streaming jobs that track cart contents and cart-to-purchase conversion."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import has, is_event_type
from shoptrail.functions.messages import decode_events, may_contain_keywords
from shoptrail.functions.time import (
    MINUTE,
    to_interval_string,
    to_micros,
    micros_between,
    period_index,
)
from shoptrail.operators.repeats import select_with_fingerprint
from shoptrail.operators.windows import DEFAULT_WINDOWING, to_watermark_time
from shoptrail.schemas import CART, PURCHASE, REMOVAL
from shoptrail.sources import dataset
from shoptrail.sources.sinks import AppendSink
from shoptrail.sources.workspace import new_workspace
from shoptrail.streaming.balances import build_balance_feed
from shoptrail.streaming.feed import Feed

CART_KEYS = ("user_id", "product_id")
# Like the number of state stores, this must stay the same for the life of a checkpoint.
CART_SALT_BUCKETS = 8


def match_carts_to_purchases(
    records: DataFrame,
    match_window: timedelta = 30 * MINUTE,
    delay: timedelta = DEFAULT_WINDOWING.delay,
    num_salts: int = CART_SALT_BUCKETS,
) -> DataFrame:
    """Join cart events to purchases of the same session and product within ``match_window``.

    An unmatched cart is emitted with a null ``purchased_at`` once the watermark rules out a match.
    The join key includes a time bucket, so a purchase is compared with recent carts only. To reduce
    skew, carts are salted into ``num_salts`` buckets by topic partition and offset, and purchases
    are replicated to every salt.
    """
    period = period_index("event_time", match_window)
    carts = _extract_session_events(records, CART).select(
        F.col("msg_partition").alias("cart_partition"),
        F.col("msg_offset").alias("cart_offset"),
        "session_id",
        "product_id",
        F.col("event_time").alias("carted_at"),
        to_watermark_time("event_time").alias("cart_clock"),
        period.alias("cart_period"),
        F.pmod(F.hash("msg_partition", "msg_offset"), F.lit(num_salts)).alias(
            "cart_salt"
        ),
    )
    purchases = _extract_session_events(records, PURCHASE).select(
        F.col("session_id").alias("purchase_session"),
        F.col("product_id").alias("purchase_product"),
        F.col("event_time").alias("purchased_at"),
        to_watermark_time("event_time").alias("purchase_clock"),
        F.explode(F.array(period - 1, period)).alias("matching_period"),
        F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("matching_salt"),
    )
    cart_clock = F.col("cart_clock")
    join_conditions = [
        F.col("session_id") == F.col("purchase_session"),
        F.col("product_id") == F.col("purchase_product"),
        F.col("cart_period") == F.col("matching_period"),
        F.col("cart_salt") == F.col("matching_salt"),
        micros_between("carted_at", "purchased_at").between(0, to_micros(match_window)),
        # Implied by the line above, but Spark needs a range on the watermark columns to evict state.
        F.col("purchase_clock").between(cart_clock, cart_clock + F.lit(match_window)),
    ]
    return (
        carts.withWatermark("cart_clock", to_interval_string(delay))
        .join(
            purchases.withWatermark("purchase_clock", to_interval_string(delay)),
            join_conditions,
            "left",
        )
        .select(
            "cart_partition",
            "cart_offset",
            "session_id",
            "product_id",
            "carted_at",
            "purchased_at",
        )
    )


def _extract_session_events(records: DataFrame, event_type: str) -> DataFrame:
    fields = ("event_time", "event_type", "session_id", "product_id")
    candidates = records.filter(may_contain_keywords(event_type))
    events = decode_events(candidates, fields, keep=("msg_partition", "msg_offset"))
    return events.filter(has(*fields) & is_event_type(event_type))


def cart_match_feed(records: DataFrame, root: str) -> Feed:
    """Build a feed of cart events left-joined to purchases in the next 30 minutes."""
    return Feed(match_carts_to_purchases(records), AppendSink.under(root))


def extract_cart_events(records: DataFrame) -> DataFrame:
    """Return the events that add a product to a user's cart or remove it, with fingerprints."""
    event_types = (CART, REMOVAL, PURCHASE)
    events = decode_events(records.filter(may_contain_keywords(*event_types)))
    valid_events = events.filter(
        is_event_type(*event_types) & has(*CART_KEYS, "event_time")
    )
    change = F.when(is_event_type(CART), 1).otherwise(-1).alias("change")
    return select_with_fingerprint(valid_events, *CART_KEYS, "event_time", change)


def cart_contents_feed(records: DataFrame, root: str) -> Feed:
    """Build a feed of each user's cart contents, deleting items whose quantity reaches zero."""
    return build_balance_feed(extract_cart_events(records), CART_KEYS, root)


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's cart events left-joined to purchases in the next 30 minutes."""
    records = dataset.topic(data_dir).stream(spark)
    return cart_match_feed(records, new_workspace(spark, "cart-matches")).run()


def stream_cart_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cart contents after processing the topic's backlog."""
    records = dataset.topic(data_dir).stream(spark)
    return cart_contents_feed(records, new_workspace(spark, "carts")).run()
