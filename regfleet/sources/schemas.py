"""Explicit schemas of the input logs, so no job relies on inference."""

from pyspark.sql import types as T

BLOCK = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("read_ms", T.LongType()),
    T.StructField("error", T.BooleanType()),
    T.StructField("words", T.ArrayType(T.IntegerType())),
    T.StructField("bits", T.ArrayType(T.BooleanType())),
])

POLLS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("poll_ms", T.LongType()),
    T.StructField("blocks", T.ArrayType(BLOCK)),
])

CATALOG_DOCS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("doc", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("request_ms", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("can_write", T.BooleanType()),
])

ACKS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("ack_ms", T.LongType()),
    T.StructField("is_error", T.BooleanType()),
    T.StructField("message", T.StringType()),
])

SYNC_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("profile", T.StringType()),
    T.StructField("started_ms", T.LongType()),
])

PROFILES = T.StructType([
    T.StructField("profile", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

ASSIGNMENTS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("profile", T.StringType()),
    T.StructField("assigned_ms", T.LongType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# Logs with a fixed layout. History tables are wide and their value columns
# follow the catalog, so they are read with the schema stored in the files.
FIXED = {
    "polls": POLLS,
    "catalog_docs": CATALOG_DOCS,
    "requests": REQUESTS,
    "acks": ACKS,
    "sync_runs": SYNC_RUNS,
    "profiles": PROFILES,
    "assignments": ASSIGNMENTS,
    "events": EVENTS,
}
