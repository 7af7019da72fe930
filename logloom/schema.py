"""The fixed schemas of the log pipeline, defined once.

The producer, the stream parser and the warehouse declaration all derive from
these, so they cannot drift apart.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column names of one log row, in stored order.
LOG_COLUMNS = ("event_time", "user_id", "action", "device", "location")

# What a producer sends: event_time is fractional epoch seconds.
WIRE_SCHEMA = StructType(
    [
        StructField("event_time", DoubleType()),
        StructField("user_id", StringType()),
        StructField("action", StringType()),
        StructField("device", StringType()),
        StructField("location", StringType()),
    ]
)

# What the log table stores: event_time is a whole-second instant.
LOG_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("user_id", StringType()),
        StructField("action", StringType()),
        StructField("device", StringType()),
        StructField("location", StringType()),
    ]
)

# A topic record as a broker connector delivers it.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The topic the application logs are published to.
LOG_TOPIC = "app-logs"

# Action values as the first producer version spells them ("purcharse" sic).
VIEW = "view"
ADD_TO_CART = "add_to_cart"
CLICK = "click"
PURCHASE = "purcharse"
# The second version spells it right.
PURCHASES = (PURCHASE, "purchase")
ERROR = "error"
