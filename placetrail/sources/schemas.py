"""Declared schemas of the inputs.  Jobs never infer a schema from file footers."""

from pyspark.sql import types as T

# Payload of one feed row, in stored order.
EVENT_PAYLOAD_FIELDS = [
    ("user", T.StringType()),
    ("reaction_from", T.StringType()),
    ("subscription_user", T.StringType()),
    ("message_from", T.LongType()),
    ("message_to", T.LongType()),
    ("datetime", T.StringType()),
    ("channel_id", T.LongType()),
    ("subscription_channel", T.LongType()),
    ("message_id", T.LongType()),
    ("message", T.StringType()),
    ("reaction_type", T.StringType()),
]

RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("event", T.StructType(
        [T.StructField(name, dtype) for name, dtype in EVENT_PAYLOAD_FIELDS])),
])

# The raw feed with its payload lifted to ``ev_<field>`` columns.
RAW_FLAT_COLUMNS = ["event_type", "lat", "lon", "date"] + [
    f"ev_{name}" for name, _ in EVENT_PAYLOAD_FIELDS]

# Every cell of the city list is text, as it is delivered.
RAW_CITY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lng", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

CITY_COLUMNS = ["city_id", "city_name", "city_lat", "city_lon", "city_timezone"]
